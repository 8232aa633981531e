"""The two end-to-end fleet jobs and the entry point that chains them.

Warehouse job: create the fleet database and the driver, timesheet and
truck-event Parquet tables (if absent), load the three source files into
them by column name, and report every matched driver timesheet row.

Event job: load the dangerous-driving export as a keyed table, add the
extra events under fresh consecutive keys, reroute the first added event
and list the events whose route contains a search text.

The entry point runs the warehouse job and starts the event job only when
the warehouse job succeeded; errors propagate, nothing is only printed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import keyed
from fleetlake.plans import keyed_events as ke
from fleetlake.plans.loading import keyed_csv_load
from fleetlake.plans.timesheets import report_driver_timesheets
from fleetlake.sources import catalog
from fleetlake.sources.csv import normalize_headers, read_source_csv
from fleetlake.sources.parquet import read_table
from fleetlake.sources.sinks import append_to_table
from fleetlake.workspace import new_work_dir, unique_name


@dataclass(frozen=True)
class Warehouse:
    """Names and folders of the warehouse tables."""

    database: str
    driver_dir: str
    timesheet_dir: str
    truck_event_dir: str

    @property
    def driver(self) -> str:
        return f"{self.database}.driver"

    @property
    def timesheet(self) -> str:
        return f"{self.database}.timesheet"

    @property
    def truck_events(self) -> str:
        return f"{self.database}.truck_event"


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse with a unique database name and fresh table folders."""
    return Warehouse(
        database=unique_name("fleet"),
        driver_dir=new_work_dir(spark, "driver"),
        timesheet_dir=new_work_dir(spark, "timesheet"),
        truck_event_dir=new_work_dir(spark, "truck-events"),
    )


def create_warehouse_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create the database and the three Parquet tables, each only if absent."""
    catalog.create_database(spark, wh.database)
    catalog.create_driver_table(spark, wh.driver, wh.driver_dir)
    catalog.create_timesheet_table(spark, wh.timesheet, wh.timesheet_dir)
    catalog.create_truck_event_table(spark, wh.truck_events, wh.truck_event_dir)


def warehouse_job(spark: SparkSession, wh: Warehouse, drivers: DataFrame,
                  timesheets: DataFrame, truck_events: DataFrame) -> DataFrame:
    """Create tables, append the three sources by column name, report the stored join.

    Sources are raw text frames (for example from ``read_source_csv``);
    header names are normalized ('-' to '_').  A second run appends again.
    """
    create_warehouse_tables(spark, wh)
    append_to_table(normalize_headers(drivers), wh.driver)
    append_to_table(normalize_headers(timesheets), wh.timesheet)
    append_to_table(normalize_headers(truck_events), wh.truck_events)
    return report_driver_timesheets(spark.table(wh.driver), spark.table(wh.timesheet))


def warehouse_job_from_csv(spark: SparkSession, wh: Warehouse, driver_csv: str, timesheet_csv: str,
                           truck_event_csv: str, multi_line: bool = True) -> DataFrame:
    """The warehouse job over header CSV source files.

    ``multi_line`` allows line breaks inside quoted values, which makes each
    file a single task; deliver large tables as folders of many files.
    """
    return warehouse_job(spark, wh, *[
        read_source_csv(spark, path, multi_line) for path in (driver_csv, timesheet_csv, truck_event_csv)])


def warehouse_load_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse job over drivers.csv, timesheets.csv and truck_events.csv of a folder."""
    return warehouse_job_from_csv(spark, new_warehouse(spark), f"{data_dir}/drivers.csv",
                                  f"{data_dir}/timesheets.csv", f"{data_dir}/truck_events.csv")


def warehouse_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse job over the roster, timesheet and truck event tables of a folder."""
    return warehouse_job(
        spark, new_warehouse(spark),
        read_table(spark, data_dir, "drivers"),
        read_table(spark, data_dir, "timesheets"),
        read_table(spark, data_dir, "truck_events"),
    )


WAREHOUSE_LOAD_AND_REPORT_SQL = """
SELECT d.driverId, d.name, t.hours_logged, t.miles_logged
FROM drivers d JOIN timesheets t ON d.driverId = t.driverId
"""


def event_job(spark: SparkSession, events: DataFrame, extra: DataFrame, new_route: str,
              search: str, table: keyed.KeyedTable | None = None) -> DataFrame:
    """Load, add extras under fresh keys, reroute the first added key, search routes.

    The keyed table stays written for later jobs: its catalog name and
    current location are in ``table`` and in the session catalog.
    """
    table = ke.load_event_table(spark, events, table)
    return extend_and_search(spark, table, extra, new_route, search)


def extend_and_search(spark: SparkSession, table: keyed.KeyedTable, extra: DataFrame,
                      new_route: str, search: str) -> DataFrame:
    """Add extras to a loaded event table, reroute the first added key, search routes."""
    added = ke.add_extra_events(spark, table, extra)
    first_key = added.agg(
        F.min(F.col(ke.EVENT_KEY).cast("decimal(38,0)")).cast("string").alias("k")
    ).first()["k"]
    if first_key is not None:
        keyed.update_by_key(spark, table, first_key, "routeName", new_route)
    return ke.search_routes(keyed.keyed_scan(spark, table), search)


def event_keyed_load_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event job over the dangerous-driving and extra tables of a folder."""
    return event_job(spark, read_table(spark, data_dir, "dangerous_driving"),
                     read_table(spark, data_dir, "extra_driving"),
                     ke.NEW_ROUTE, ke.SEARCH_CITY)


def event_job_from_csv(spark: SparkSession, event_csv: str, extra_csv: str, new_route: str, search: str,
                       multi_line: bool = True) -> DataFrame:
    """The event job over header CSV files; a key that is twice in ``event_csv`` is an error."""
    rows = read_source_csv(spark, event_csv, multi_line).count()
    table = ke.event_table(spark, buckets=ke.buckets_for(rows))
    keyed_csv_load(spark, event_csv, table, multi_line)
    return extend_and_search(spark, table, read_source_csv(spark, extra_csv, multi_line), new_route, search)


def event_load_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event job over dangerous_driving.csv and extra_driving.csv of a folder."""
    return event_job_from_csv(spark, f"{data_dir}/dangerous_driving.csv", f"{data_dir}/extra_driving.csv",
                              ke.NEW_ROUTE, ke.SEARCH_CITY)


def fleet_jobs_from_csv(spark: SparkSession, csv_dir: str, new_route: str, search: str,
                        search_output: str) -> DataFrame:
    """Warehouse job, then event job, from the five CSV files of a folder alone.

    Returns the driver timesheet report; the events found by the event job are
    written to ``search_output``.  A missing file ends the run before anything
    is loaded, and the event job starts only when the warehouse report has been
    computed in full.
    """
    drivers, timesheets, truck_events, events, extra = (
        f"{csv_dir}/{name}.csv" for name in ("drivers", "timesheets", "truck_events", "dangerous_driving", "extra_driving"))
    for path in (events, extra):
        read_source_csv(spark, path, multi_line=True)
    report = warehouse_job_from_csv(spark, new_warehouse(spark), drivers, timesheets, truck_events)
    path = new_work_dir(spark, "timesheet-report")
    report.write.parquet(path)
    event_job_from_csv(spark, events, extra, new_route, search).write.parquet(search_output)
    return spark.read.parquet(path)


def fleet_report_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both jobs over the CSV files of a folder; the route search goes to the shared work folder."""
    return fleet_jobs_from_csv(spark, data_dir, ke.UPDATE_ROUTE, "Los Angeles", new_work_dir(spark, "route-search"))


EVENT_KEYED_LOAD_AND_SEARCH_SQL = f"""
WITH m AS ({ke.MAX_KEY_SQL.strip()[1:-1]}),
n AS (
  SELECT * REPLACE (CAST(CAST((SELECT * FROM m) + row_number() OVER (ORDER BY {ke.NEXT_KEY_ORDER_SQL})
                    AS DECIMAL(38,0)) AS VARCHAR) AS eventId)
  FROM (SELECT DISTINCT * FROM extra_driving)),
a AS (SELECT * FROM dangerous_driving UNION ALL SELECT * FROM n),
u AS (SELECT * REPLACE (CASE WHEN eventId = CAST(CAST((SELECT * FROM m) + 1 AS DECIMAL(38,0)) AS VARCHAR)
                             THEN '{ke.NEW_ROUTE}' ELSE routeName END AS routeName) FROM a)
SELECT * FROM u WHERE contains(routeName, '{ke.SEARCH_CITY}')
"""


def fleet_job(spark: SparkSession, wh: Warehouse, drivers: DataFrame, timesheets: DataFrame,
              truck_events: DataFrame, events: DataFrame, extra: DataFrame,
              new_route: str, search: str) -> DataFrame:
    """Warehouse job, then the event job only if the warehouse job succeeded.

    The warehouse report is computed in full (so its failures surface here)
    but not returned; the event job's search result is.
    """
    report = warehouse_job(spark, wh, drivers, timesheets, truck_events)
    report.write.format("noop").mode("overwrite").save()
    return event_job(spark, events, extra, new_route, search)


def fleet_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs over the tables of a folder and return the event search result."""
    return fleet_job(
        spark, new_warehouse(spark),
        read_table(spark, data_dir, "drivers"),
        read_table(spark, data_dir, "timesheets"),
        read_table(spark, data_dir, "truck_events"),
        read_table(spark, data_dir, "dangerous_driving"),
        read_table(spark, data_dir, "extra_driving"),
        ke.NEW_ROUTE, ke.SEARCH_CITY,
    )
