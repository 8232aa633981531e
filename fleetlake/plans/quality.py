"""Typing, validation and quarantine of raw deliveries, plus roster-side reports.

Validation jobs compute every check once, then write a single Parquet
output partitioned by ``outcome``: the ``valid`` partition holds the typed
rows, the ``quarantined`` partition holds the raw text of rejected rows with
the reasons.  One scan and one write per job; the two tables are read back
from their partition folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import clean_name, digits_number
from fleetlake.functions.time import parse_event_time
from fleetlake.operators import keyed
from fleetlake.operators.dedup import collapse_copies
from fleetlake.operators.keyed import KeyedTable
from fleetlake.schemas import DRIVER_COLUMNS, TRUCK_EVENT_COLUMNS
from fleetlake.sources.parquet import read_in_arrival_order, read_table
from fleetlake.workspace import new_work_dir, unique_name

_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def split_valid(rows: DataFrame, checks: dict[str, Column], typed: dict[str, Column],
                raw: list[str], location: str) -> tuple[DataFrame, DataFrame]:
    """Write typed valid rows and quarantined raw rows with reasons; return both.

    ``checks`` maps a reason to a condition that is true when the row is
    fine (null counts as failed).  ``typed`` maps output names to typed
    expressions, in output order.  The quarantine keeps the ``raw`` columns
    and ``reasons``, the failed checks in the order given.
    """
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason))
                  for reason, ok in checks.items()]),
        lambda r: r.isNotNull(),
    )
    ok = F.size(failed) == 0
    staged = rows.select(
        *[F.when(~ok, F.col(c)).alias(f"_raw_{c}") for c in raw],
        *[expr.alias(name) for name, expr in typed.items()],
        failed.alias("reasons"),
        F.when(ok, "valid").otherwise("quarantined").alias("outcome"),
    )
    staged.write.partitionBy("outcome").parquet(location)
    # The schema is given, as an empty delivery writes no file that would show it.
    out = rows.sparkSession.read.schema(staged.schema).parquet(location)
    valid = out.where(F.col("outcome") == "valid").select(*typed)
    quarantined = out.where(F.col("outcome") == "quarantined").select(
        *[F.col(f"_raw_{c}").alias(c) for c in raw], "reasons"
    )
    return valid, quarantined


# ---------------------------------------------------------------- truck events

def validate_truck_events(feed: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Typed valid events (one per CorrelationId) and quarantined rows with reasons."""
    events = collapse_copies(feed.select(*TRUCK_EVENT_COLUMNS))
    ts = parse_event_time("eventTime")
    lat, lon = F.col("latitude"), F.col("longitude")
    lat_num = F.when(lat.rlike(_DECIMAL), lat.try_cast("double"))
    lon_num = F.when(lon.rlike(_DECIMAL), lon.try_cast("double"))
    checks = {
        "event_time": ts.isNotNull(),
        "latitude": lat.isNull() | lat_num.between(-90.0, 90.0),
        "longitude": lon.isNull() | lon_num.between(-180.0, 180.0),
    }
    typed = {
        "CorrelationId": F.col("CorrelationId"),
        "driverId": F.col("driverId"),
        "truckId": F.col("truckId"),
        "eventTime": ts,
        "eventType": F.trim("eventType"),
        "longitude": lon_num,
        "latitude": lat_num,
        "eventKey": F.col("eventKey"),
        "driverName": F.col("driverName"),
        "routeId": F.col("routeId"),
        "routeName": F.col("routeName"),
        "eventDate": F.to_date(ts),
    }
    return split_valid(events, checks, typed, TRUCK_EVENT_COLUMNS, location)


def truck_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid truck events; invalid rows go to the quarantine partition."""
    valid, _ = validate_truck_events(read_table(spark, data_dir, "truck_events"),
                                     new_work_dir(spark, "truck-events-validated"))
    return valid


TRUCK_EVENT_VALIDATION_SQL = """
WITH e AS (SELECT DISTINCT ON (CorrelationId) * FROM truck_events),
t AS (
  SELECT *, CASE WHEN regexp_full_match(eventTime,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{3}')
            THEN try_strptime(eventTime, '%Y-%m-%d %H:%M:%S.%g') END AS ts,
         CASE WHEN regexp_full_match(latitude, '-?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(latitude AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(longitude, '-?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(longitude AS DOUBLE) END AS lon
  FROM e)
SELECT CorrelationId, driverId, truckId, ts AS eventTime, trim(eventType) AS eventType,
       lon AS longitude, lat AS latitude, eventKey, driverName, routeId, routeName,
       CAST(ts AS DATE) AS eventDate
FROM t
WHERE ts IS NOT NULL
  AND (latitude IS NULL OR lat BETWEEN -90 AND 90)
  AND (longitude IS NULL OR lon BETWEEN -180 AND 180)
"""


def truck_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct CorrelationId of the feed, all twelve columns."""
    return collapse_copies(read_table(spark, data_dir, "truck_events").select(*TRUCK_EVENT_COLUMNS))


TRUCK_EVENT_DEDUP_SQL = "SELECT DISTINCT ON (CorrelationId) * FROM truck_events"


# ---------------------------------------------------------------- timesheets

def validate_timesheets(sheets: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Typed valid timesheet rows (repeats kept) and quarantined rows with reasons."""
    week = digits_number("week")
    hours = digits_number("hours_logged")
    miles = digits_number("miles_logged")
    checks = {
        "week": week.between(1, 53),
        "hours_logged": hours.isNotNull(),
        "miles_logged": miles.isNotNull(),
    }
    typed = {
        "driverId": F.col("driverId"),
        "week": week.try_cast("int"),
        "hours_logged": hours,
        "miles_logged": miles,
    }
    return split_valid(sheets, checks, typed,
                       ["driverId", "week", "hours_logged", "miles_logged"], location)


def timesheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid timesheet rows; rows with bad weeks or measures are quarantined."""
    valid, _ = validate_timesheets(read_table(spark, data_dir, "timesheets"),
                                   new_work_dir(spark, "timesheets-validated"))
    return valid


_DIGITS = "CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

TIMESHEET_VALIDATION_SQL = f"""
WITH v AS (SELECT driverId, {_DIGITS.format(c='week')} AS wk, {_DIGITS.format(c='hours_logged')} AS h,
                  {_DIGITS.format(c='miles_logged')} AS m FROM timesheets)
SELECT driverId, CAST(wk AS INTEGER) AS week, h AS hours_logged, m AS miles_logged
FROM v WHERE wk BETWEEN 1 AND 53 AND h IS NOT NULL AND m IS NOT NULL
"""


# ---------------------------------------------------------------- roster

def validate_roster(drivers: DataFrame, location: str) -> tuple[DataFrame, DataFrame]:
    """Normalized valid roster rows (distinct raw rows) and quarantined rows with reasons."""
    rows = drivers.select(*DRIVER_COLUMNS).distinct()
    ssn = F.col("ssn")
    ssn_digits = F.when(ssn.rlike(r"^[0-9]{9}\z"), ssn).when(
        ssn.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"), F.regexp_replace(ssn, "-", "")
    )
    flag = F.upper(F.trim("certified"))
    plan = F.lower(F.trim("wage_plan"))
    checks = {
        "ssn": ssn.isNull() | ssn_digits.isNotNull(),
        "certified": F.col("certified").isNull() | flag.isin("Y", "N"),
        "wage_plan": F.col("wage_plan").isNull() | plan.isin("hours", "miles"),
    }
    typed = {
        "driverId": F.col("driverId"),
        "name": clean_name("name"),
        "ssn": ssn_digits,
        "location": F.col("location"),
        "certified": F.when(flag == "Y", True).when(flag == "N", False),
        "wage_plan": F.when(plan.isin("hours", "miles"), plan),
    }
    return split_valid(rows, checks, typed, DRIVER_COLUMNS, location)


def driver_roster_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized valid roster rows; unreadable rows are quarantined."""
    valid, _ = validate_roster(read_table(spark, data_dir, "drivers"),
                               new_work_dir(spark, "drivers-validated"))
    return valid


DRIVER_ROSTER_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM drivers),
v AS (
  SELECT *, CASE WHEN regexp_full_match(ssn, '[0-9]{9}') THEN ssn
                 WHEN regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN replace(ssn, '-', '')
            END AS ssn9,
         upper(trim(certified)) AS flag, lower(trim(wage_plan)) AS plan
  FROM d)
SELECT driverId, nfc_normalize(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS name,
       ssn9 AS ssn, location,
       CASE flag WHEN 'Y' THEN true WHEN 'N' THEN false END AS certified,
       CASE WHEN plan IN ('hours', 'miles') THEN plan END AS wage_plan
FROM v
WHERE (ssn IS NULL OR ssn9 IS NOT NULL)
  AND (certified IS NULL OR flag IN ('Y', 'N'))
  AND (wage_plan IS NULL OR plan IN ('hours', 'miles'))
"""


def latest_roster_rows(drivers_in_order: DataFrame) -> DataFrame:
    """The last delivered row of each driverId (by storage position), driver columns only.

    A max over (file, row) positions is a plain aggregate with map-side
    partial maxima, so a driver delivered very often is combined per task.
    """
    last = F.max(F.struct("_file", "_row", *DRIVER_COLUMNS)).alias("r")
    return drivers_in_order.groupBy("driverId").agg(last).select(
        *[F.col(f"r.{c}").alias(c) for c in DRIVER_COLUMNS]
    )


def driver_table(spark: SparkSession) -> KeyedTable:
    """A (not yet created) keyed driver table with a unique name and a fresh home."""
    return KeyedTable(name=unique_name("driver_current"), key="driverId",
                      columns=tuple(DRIVER_COLUMNS), home=new_work_dir(spark, "drivers-keyed"))


def apply_roster_delivery(spark: SparkSession, table: KeyedTable,
                          delivery_in_order: DataFrame) -> str:
    """Upsert a roster delivery: the last row per driverId wins within the delivery.

    Across deliveries a later delivery wins column by column; a null value
    keeps the value already stored.
    """
    return keyed.upsert(spark, table, latest_roster_rows(delivery_in_order))


def driver_roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed driver table kept from the roster delivery, one row per driverId."""
    table = driver_table(spark)
    apply_roster_delivery(spark, table, read_in_arrival_order(spark, data_dir, "drivers"))
    return keyed.keyed_scan(spark, table)


# ---------------------------------------------------------------- keyed events per driver

def dangerous_events_per_driver(drivers: DataFrame, events: DataFrame) -> DataFrame:
    """events and abnormal keyed events per distinct roster driverId (0 when none)."""
    counts = events.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.lower(F.trim("eventType")) == "abnormal", 1).otherwise(0))
        .cast("bigint").alias("abnormal"),
    )
    return drivers.select("driverId").distinct().join(counts, "driverId", "left").select(
        "driverId",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("abnormal", F.lit(0)).cast("bigint").alias("abnormal"),
    )


def dangerous_event_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster driver, keyed dangerous-driving events and abnormal ones."""
    return dangerous_events_per_driver(read_table(spark, data_dir, "drivers"),
                                       read_table(spark, data_dir, "dangerous_driving"))


DANGEROUS_EVENT_DRIVER_REPORT_SQL = """
WITH c AS (SELECT driverId, count(*) AS events,
                  CAST(sum(CASE WHEN lower(trim(eventType)) = 'abnormal' THEN 1 ELSE 0 END)
                       AS BIGINT) AS abnormal
           FROM dangerous_driving GROUP BY driverId)
SELECT d.driverId, coalesce(c.events, 0) AS events, coalesce(c.abnormal, 0) AS abnormal
FROM (SELECT DISTINCT driverId FROM drivers) d LEFT JOIN c ON d.driverId = c.driverId
"""
