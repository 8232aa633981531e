"""Roster and timesheet reports: joins, totals, weekly sums and conflicts.

Measures arrive as text.  A measure counts only when, trimmed of spaces, it
is digits only (``driver_totals`` also accepts a leading '-'); anything else
is left out of sums rather than failing the job.  Aggregations pre-aggregate
map-side before any join or shuffle, so a driver or week holding a large
share of rows is combined inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import digits_number, signed_digits_number
from fleetlake.operators.basic import inner_join
from fleetlake.sources.parquet import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def valid_week(col: str = "week"):
    """Week number 1 to 53 from text that, trimmed, is digits only; else null."""
    w = digits_number(col)
    return F.when((w >= 1) & (w <= 53), w.cast("int"))


# ---------------------------------------------------------------- join report

def report_driver_timesheets(drivers: DataFrame, timesheets: DataFrame) -> DataFrame:
    """driverId, name, hours_logged, miles_logged for every matched timesheet row.

    No aggregation, deduplication or order; week is dropped.  Only the five
    needed columns are read from the two scans.
    """
    return inner_join(
        drivers.select("driverId", "name"),
        timesheets.select("driverId", "hours_logged", "miles_logged"),
        "driverId",
    )


DRIVER_TIMESHEET_REPORT_SQL = """
SELECT d.driverId, d.name, t.hours_logged, t.miles_logged
FROM drivers d JOIN timesheets t ON d.driverId = t.driverId
"""


def driver_timesheet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timesheet row of a known driver: id, name, hours and miles as text."""
    drivers, timesheets = _tables(spark, data_dir, "drivers", "timesheets")
    return report_driver_timesheets(drivers, timesheets)


INNER_JOIN_SQL = """
SELECT d.driverId, d.name, d.ssn, d.location, d.certified, d.wage_plan,
       t.week, t.hours_logged, t.miles_logged
FROM drivers d JOIN timesheets t ON d.driverId = t.driverId
"""


def roster_timesheet_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join of roster and timesheets on exact driverId."""
    drivers, timesheets = _tables(spark, data_dir, "drivers", "timesheets")
    return inner_join(drivers, timesheets, "driverId")


# ---------------------------------------------------------------- totals

def totals_per_driver(drivers: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Total hours and miles per distinct (driverId, name) over all timesheet rows.

    Timesheets are summed per driverId first (map-side partial aggregation),
    and only the per-driver totals meet the roster pairs in the join.
    """
    sums = timesheets.groupBy("driverId").agg(
        F.sum(signed_digits_number("hours_logged")).alias("total_hours"),
        F.sum(signed_digits_number("miles_logged")).alias("total_miles"),
    )
    pairs = drivers.select("driverId", "name").distinct()
    return pairs.join(sums, "driverId", "inner").select(
        "driverId", "name", "total_hours", "total_miles"
    )


DRIVER_TOTALS_SQL = """
WITH t AS (
  SELECT driverId,
         CASE WHEN regexp_full_match(trim(hours_logged), '-?[0-9]+')
              THEN TRY_CAST(trim(hours_logged) AS BIGINT) END AS h,
         CASE WHEN regexp_full_match(trim(miles_logged), '-?[0-9]+')
              THEN TRY_CAST(trim(miles_logged) AS BIGINT) END AS m
  FROM timesheets)
SELECT d.driverId, d.name, CAST(sum(t.h) AS BIGINT) AS total_hours,
       CAST(sum(t.m) AS BIGINT) AS total_miles
FROM (SELECT DISTINCT driverId, name FROM drivers) d JOIN t ON d.driverId = t.driverId
GROUP BY d.driverId, d.name
"""


def driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours and miles logged per roster driver."""
    drivers, timesheets = _tables(spark, data_dir, "drivers", "timesheets")
    return totals_per_driver(drivers, timesheets)


# ---------------------------------------------------------------- weekly sums

def weekly_hours_per_driver(timesheets: DataFrame) -> DataFrame:
    """rows, hours and miles per driverId and week, repeated deliveries counted once."""
    distinct_rows = timesheets.select("driverId", "week", "hours_logged", "miles_logged").distinct()
    return (
        distinct_rows.withColumn("wk", valid_week())
        .where(F.col("wk").isNotNull())
        .groupBy("driverId", F.col("wk").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(digits_number("hours_logged")).alias("hours"),
            F.sum(digits_number("miles_logged")).alias("miles"),
        )
    )


_VALID_TIMESHEETS_CTE = """
WITH d AS (SELECT DISTINCT driverId, week, hours_logged, miles_logged FROM timesheets),
v AS (
  SELECT driverId,
         CASE WHEN regexp_full_match(trim(week), '[0-9]+')
              THEN TRY_CAST(trim(week) AS BIGINT) END AS wk,
         CASE WHEN regexp_full_match(trim(hours_logged), '[0-9]+')
              THEN TRY_CAST(trim(hours_logged) AS BIGINT) END AS h,
         CASE WHEN regexp_full_match(trim(miles_logged), '[0-9]+')
              THEN TRY_CAST(trim(miles_logged) AS BIGINT) END AS m
  FROM d)
"""

DRIVER_WEEKLY_HOURS_SQL = _VALID_TIMESHEETS_CTE + """
SELECT driverId, CAST(wk AS INTEGER) AS week, count(*) AS rows,
       CAST(sum(h) AS BIGINT) AS hours, CAST(sum(m) AS BIGINT) AS miles
FROM v WHERE wk BETWEEN 1 AND 53
GROUP BY driverId, wk
"""


def driver_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and miles per driver and week from the timesheets."""
    (timesheets,) = _tables(spark, data_dir, "timesheets")
    return weekly_hours_per_driver(timesheets)


def fleet_totals_per_week(timesheets: DataFrame) -> DataFrame:
    """Distinct drivers, hours and miles per valid week over distinct rows."""
    distinct_rows = timesheets.select("driverId", "week", "hours_logged", "miles_logged").distinct()
    return (
        distinct_rows.withColumn("wk", valid_week())
        .where(F.col("wk").isNotNull())
        .groupBy(F.col("wk").alias("week"))
        .agg(
            F.countDistinct("driverId").alias("drivers"),
            F.sum(digits_number("hours_logged")).alias("hours"),
            F.sum(digits_number("miles_logged")).alias("miles"),
        )
    )


WEEKLY_FLEET_TOTALS_SQL = _VALID_TIMESHEETS_CTE + """
SELECT CAST(wk AS INTEGER) AS week, count(DISTINCT driverId) AS drivers,
       CAST(sum(h) AS BIGINT) AS hours, CAST(sum(m) AS BIGINT) AS miles
FROM v WHERE wk BETWEEN 1 AND 53
GROUP BY wk
"""


def weekly_fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide drivers, hours and miles per week of the year."""
    (timesheets,) = _tables(spark, data_dir, "timesheets")
    return fleet_totals_per_week(timesheets)


def ranked_top(df: DataFrame, measure: str, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest ``measure`` (ties by ``key`` ascending), ranked 1..n.

    The limit runs as a bounded top-k in every task; only the ``n`` survivors
    are numbered.
    """
    order = [F.col(measure).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_miles(timesheets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` drivers with the most valid miles over distinct timesheet rows."""
    distinct_rows = timesheets.select("driverId", "week", "hours_logged", "miles_logged").distinct()
    totals = (
        distinct_rows.groupBy("driverId")
        .agg(F.sum(digits_number("miles_logged")).alias("total_miles"))
        .where(F.col("total_miles").isNotNull())
    )
    return ranked_top(totals, "total_miles", "driverId", n)


TOP_DRIVERS_BY_MILES_SQL = _VALID_TIMESHEETS_CTE + """
SELECT driverId, total_miles,
       CAST(row_number() OVER (ORDER BY total_miles DESC, driverId) AS INTEGER) AS rank
FROM (SELECT driverId, CAST(sum(m) AS BIGINT) AS total_miles FROM v
      GROUP BY driverId HAVING sum(m) IS NOT NULL)
ORDER BY total_miles DESC, driverId LIMIT 10
"""


def top_drivers_by_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten drivers with the most miles logged."""
    (timesheets,) = _tables(spark, data_dir, "timesheets")
    return top_miles(timesheets)


# ---------------------------------------------------------------- coverage

def roster_without_timesheets(drivers: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Distinct roster driverIds with no timesheet row (exact match), as an anti-join."""
    return (
        drivers.select("driverId").distinct()
        .join(timesheets.select("driverId").distinct(), "driverId", "left_anti")
    )


DRIVERS_WITHOUT_TIMESHEETS_SQL = """
SELECT DISTINCT driverId FROM drivers
WHERE driverId NOT IN (SELECT driverId FROM timesheets WHERE driverId IS NOT NULL)
"""


def drivers_without_timesheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster drivers who have no timesheet row at all."""
    drivers, timesheets = _tables(spark, data_dir, "drivers", "timesheets")
    return roster_without_timesheets(drivers, timesheets)


def orphan_timesheets(drivers: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Timesheet driverIds matching no roster driver, with their row counts."""
    counts = timesheets.groupBy("driverId").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(drivers.select("driverId").distinct(), "driverId", "left_anti")


TIMESHEETS_WITHOUT_DRIVER_SQL = """
SELECT driverId, count(*) AS rows FROM timesheets
WHERE driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
GROUP BY driverId
"""


def timesheets_without_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timesheet driver ids that match no roster driver."""
    drivers, timesheets = _tables(spark, data_dir, "drivers", "timesheets")
    return orphan_timesheets(drivers, timesheets)


# ---------------------------------------------------------------- wage plans

def totals_per_wage_plan(drivers: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Drivers, hours and miles per wage plan (trimmed, lower-cased; null is a plan).

    A driver listed under two plans counts under both.  Timesheets are summed
    per driver over distinct rows before meeting the plans.
    """
    plans = drivers.select(
        "driverId", F.lower(F.trim("wage_plan")).alias("wage_plan")
    ).distinct()
    per_driver = (
        timesheets.select("driverId", "week", "hours_logged", "miles_logged").distinct()
        .groupBy("driverId")
        .agg(
            F.sum(digits_number("hours_logged")).alias("hours"),
            F.sum(digits_number("miles_logged")).alias("miles"),
        )
    )
    return (
        plans.join(per_driver, "driverId", "left")
        .groupBy("wage_plan")
        .agg(
            F.count(F.lit(1)).alias("drivers"),
            F.sum("hours").alias("hours"),
            F.sum("miles").alias("miles"),
        )
    )


WAGE_PLAN_TOTALS_SQL = _VALID_TIMESHEETS_CTE + """
, p AS (SELECT DISTINCT driverId, lower(trim(wage_plan)) AS wage_plan FROM drivers),
s AS (SELECT driverId, sum(h) AS h, sum(m) AS m FROM v GROUP BY driverId)
SELECT p.wage_plan, count(*) AS drivers, CAST(sum(s.h) AS BIGINT) AS hours,
       CAST(sum(s.m) AS BIGINT) AS miles
FROM p LEFT JOIN s ON p.driverId = s.driverId
GROUP BY p.wage_plan
"""


def wage_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers, hours and miles per wage plan."""
    drivers, timesheets = _tables(spark, data_dir, "drivers", "timesheets")
    return totals_per_wage_plan(drivers, timesheets)


# ---------------------------------------------------------------- conflicts

def conflicting_weeks(timesheets: DataFrame) -> DataFrame:
    """Driver weeks listed with at least two distinct (hours, miles) text pairs."""
    wk = digits_number("week").try_cast("int")
    return (
        timesheets.withColumn("wk", wk)
        .where(F.col("wk").isNotNull())
        .groupBy("driverId", F.col("wk").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct("hours_logged", "miles_logged")).alias("versions"),
        )
        .where(F.col("versions") >= 2)
    )


TIMESHEET_CONFLICTS_SQL = """
WITH v AS (
  SELECT driverId, TRY_CAST(trim(week) AS INTEGER) AS wk, hours_logged, miles_logged
  FROM timesheets WHERE regexp_full_match(trim(week), '[0-9]+'))
SELECT driverId, wk AS week, count(*) AS rows,
       count(DISTINCT struct_pack(h := hours_logged, m := miles_logged)) AS versions
FROM v WHERE wk IS NOT NULL
GROUP BY driverId, wk
HAVING versions >= 2
"""


def timesheet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver weeks listed with conflicting hours or miles."""
    (timesheets,) = _tables(spark, data_dir, "timesheets")
    return conflicting_weeks(timesheets)


def roster_key_conflicts(drivers: DataFrame) -> DataFrame:
    """driverIds listed with at least two distinct rows (all six columns, nulls equal)."""
    return (
        drivers.groupBy("driverId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.struct(*drivers.columns)).alias("versions"),
        )
        .where(F.col("versions") >= 2)
    )


DRIVER_KEY_CONFLICTS_SQL = """
SELECT driverId, count(*) AS rows,
       count(DISTINCT struct_pack(driverId, name, ssn, location, certified, wage_plan)) AS versions
FROM drivers GROUP BY driverId HAVING versions >= 2
"""


def driver_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver ids that the roster lists with more than one distinct row."""
    (drivers,) = _tables(spark, data_dir, "drivers")
    return roster_key_conflicts(drivers)


# ---------------------------------------------------------------- quantiles

def hours_quantiles(timesheets: DataFrame, probabilities=(0.5, 0.9, 0.99),
                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of valid hours over distinct timesheet rows.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per task,
    so memory is bounded whatever the row count; its rank error is at most
    ``n / accuracy``.
    """
    values = (
        timesheets.select("driverId", "week", "hours_logged", "miles_logged").distinct()
        .select(digits_number("hours_logged").alias("h"))
        .where(F.col("h").isNotNull())
    )
    probs = list(probabilities)
    q = values.agg(F.percentile_approx("h", probs, accuracy).alias("q"))
    return q.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                  F.col("q").alias("hours")))
    ).select(F.col("col.p").alias("p"), F.col("col.hours").cast("bigint").alias("hours"))


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of weekly hours logged."""
    (timesheets,) = _tables(spark, data_dir, "timesheets")
    return hours_quantiles(timesheets)
