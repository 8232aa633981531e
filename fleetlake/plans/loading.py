"""Loading jobs: catalog tables, header CSV ingest, appends and replaceable loads.

Every table is a Parquet table declared over a caller-given folder.  Loads
match columns by name (after turning '-' into '_' in header names) and never
infer types: every column stays text, exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import keyed
from fleetlake.operators.basic import filter_contains, row_count, select_columns
from fleetlake.sources import catalog
from fleetlake.sources.csv import normalize_headers, read_source_csv
from fleetlake.sources.parquet import read_table, table_path
from fleetlake.sources.sinks import append_to_table, replace_load, replace_partitions
from fleetlake.schemas import TIMESHEET_COLUMNS, TRUCK_EVENT_COLUMNS
from fleetlake.workspace import new_work_dir, unique_name

DRIVERS_SQL = "SELECT * FROM drivers"
TIMESHEETS_SQL = "SELECT * FROM timesheets"
TRUCK_EVENTS_SQL = "SELECT * FROM truck_events"


# ---------------------------------------------------------------- catalog reads

def register_parquet_table(spark: SparkSession, name: str, path: str) -> str:
    """Register existing Parquet data at ``path`` as catalog table ``name`` (no copy)."""
    spark.catalog.createTable(name, path=path, source="parquet")
    return name


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the roster as a catalog table and read it back by name."""
    name = register_parquet_table(spark, unique_name("drivers"), table_path(data_dir, "drivers"))
    return catalog.table_scan(spark, name)


def view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the roster as a temporary view and select all of it with SQL."""
    view = unique_name("drivers_view")
    return catalog.view_sql(read_table(spark, data_dir, "drivers"), view,
                            f"SELECT * FROM {catalog.quote_ident(view)}")


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of roster rows, repeats and nulls included."""
    return row_count(read_table(spark, data_dir, "drivers"))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM drivers"


def roster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """driverId and name of every roster row."""
    return select_columns(read_table(spark, data_dir, "drivers"), "driverId", "name")


SELECT_COLUMNS_SQL = "SELECT driverId, name FROM drivers"


def locations_containing(spark: SparkSession, data_dir: str, text: str = "#1") -> DataFrame:
    """Roster rows whose location contains ``text`` (literal, case-sensitive)."""
    return filter_contains(read_table(spark, data_dir, "drivers"), "location", text)


FILTER_CONTAINS_SQL = "SELECT * FROM drivers WHERE contains(location, '#1')"


# ---------------------------------------------------------------- appends and DDL

def parquet_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the roster twice to an empty Parquet table; every row is stored twice."""
    table = unique_name("driver")
    catalog.create_driver_table(spark, table, new_work_dir(spark, "driver"))
    rows = normalize_headers(read_table(spark, data_dir, "drivers"))
    append_to_table(rows, table)
    append_to_table(rows, table)
    return spark.table(table)


PARQUET_APPEND_SQL = "SELECT * FROM drivers UNION ALL SELECT * FROM drivers"


def create_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database, load the roster into it, create the database again, read back."""
    database = unique_name("fleet")
    catalog.create_database(spark, database)
    table = f"{database}.driver"
    catalog.create_driver_table(spark, table, new_work_dir(spark, "driver"))
    append_to_table(normalize_headers(read_table(spark, data_dir, "drivers")), table)
    catalog.create_database(spark, database)
    return spark.table(table)


def create_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare driver and timesheet tables over folders, load, redeclare, read timesheets.

    The timesheet definition is also dropped and declared again over the same
    folder, which shows the same rows: the data lives in the folder.
    """
    database = unique_name("fleet")
    catalog.create_database(spark, database)
    driver_dir = new_work_dir(spark, "driver")
    timesheet_dir = new_work_dir(spark, "timesheet")
    _, timesheet = catalog.create_external_tables(spark, database, driver_dir, timesheet_dir)
    append_to_table(normalize_headers(read_table(spark, data_dir, "timesheets")), timesheet)
    catalog.create_external_tables(spark, database, driver_dir, timesheet_dir)
    catalog.drop_table_definition(spark, timesheet)
    catalog.create_external_tables(spark, database, driver_dir, timesheet_dir)
    return spark.table(timesheet)


def create_located_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the truck event table at a folder, load the feed by name, redeclare, read."""
    table = unique_name("truck_event")
    location = new_work_dir(spark, "truck-events")
    catalog.create_truck_event_table(spark, table, location)
    append_to_table(normalize_headers(read_table(spark, data_dir, "truck_events")), table)
    catalog.create_truck_event_table(spark, table, location)
    return spark.table(table)


# ---------------------------------------------------------------- csv

def csv_ingest(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> None:
    """Load a header CSV file into a Parquet catalog table.

    Every column is read as text, '-' in header names becomes '_', and rows
    are appended by column name whatever their order in the file.  A missing
    file fails at read time, before anything is written.
    """
    append_to_table(read_source_csv(spark, path, multi_line), table)


def csv_ingest_timesheets(spark: SparkSession, csv_path: str) -> DataFrame:
    """Ingest a timesheet CSV file into a fresh timesheet table and read it back."""
    table = unique_name("timesheet")
    catalog.create_timesheet_table(spark, table, new_work_dir(spark, "timesheet"))
    csv_ingest(spark, csv_path, table)
    return spark.table(table)


def keyed_csv_load(spark: SparkSession, path: str, table: keyed.KeyedTable,
                   multi_line: bool = False) -> str:
    """Upsert an event CSV file into a keyed table (created on first load).

    A null key, a key twice in the file or an undeclared column rejects the
    whole file before anything is written.  Loading the same file again
    changes nothing.
    """
    rows = read_source_csv(spark, path, multi_line)
    if not rows.groupBy(table.key).count().where("count > 1").isEmpty():
        raise ValueError(f"{path} holds a key of {table.name} more than once")
    return keyed.upsert(spark, table, rows, on_repeat="error")


# ---------------------------------------------------------------- replaceable loads

def week_parity_batches(timesheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """('even', 'odd') batches: even numeric weeks, and every other row."""
    even = F.coalesce(F.trim("week").rlike(r"^[0-9]*[02468]\z"), F.lit(False))
    return timesheets.where(even), timesheets.where(~even)


def rerunnable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timesheets as batches 'even', 'odd', then 'even' again; nothing doubles."""
    table = unique_name("timesheet_loads")
    catalog.create_table(spark, table, [*TIMESHEET_COLUMNS, "load_id"],
                         new_work_dir(spark, "timesheet-loads"), partition_by=["load_id"])
    even, odd = week_parity_batches(normalize_headers(read_table(spark, data_dir, "timesheets")))
    replace_load(even, table, "even")
    replace_load(odd, table, "odd")
    replace_load(even, table, "even")
    return spark.table(table).select(*TIMESHEET_COLUMNS, "load_id")


RERUNNABLE_LOAD_SQL = """
SELECT driverId, week, hours_logged, miles_logged,
       CASE WHEN coalesce(regexp_full_match(trim(week), '[0-9]+')
                          AND TRY_CAST(trim(week) AS HUGEINT) % 2 = 0, false)
            THEN 'even' ELSE 'odd' END AS load_id
FROM timesheets
"""


def load_events_by_date(spark: SparkSession, table: str, events: DataFrame) -> None:
    """Replace exactly the eventDate partitions present in ``events``.

    Rows are dealt out by date first, so a small date becomes one file and a
    large one is split among tasks.  An empty date is stored, and replaced,
    as null.
    """
    dated = normalize_headers(events).withColumn("eventDate", F.nullif("eventDate", F.lit("")))
    replace_partitions(dated.hint("rebalance", "eventDate"), table)


def truck_event_load_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed partitioned by eventDate, then reload its earliest date."""
    table = unique_name("truck_events_by_date")
    catalog.create_truck_event_table(spark, table, new_work_dir(spark, "truck-events-by-date"),
                                     partition_by=["eventDate"])
    feed = read_table(spark, data_dir, "truck_events")
    load_events_by_date(spark, table, feed)
    first_date = feed.where(F.col("eventDate") != "").agg(F.min("eventDate")).first()[0]
    if first_date is not None:
        load_events_by_date(spark, table, feed.where(F.col("eventDate") == F.lit(first_date)))
    return spark.table(table).select(*TRUCK_EVENT_COLUMNS)
