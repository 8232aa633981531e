"""The weekly basis of pay: hours or miles by each driver's wage plan, unclear cases held back.

A driver week is paid or held back as a whole: one bad or contradicting row
holds back all rows of that week.  Numbers are 1 to 18 digits, surrounding
spaces aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.parquet import read_table
from fleetlake.workspace import new_work_dir


def _number(col: Column | str) -> Column:
    text = F.trim(col)
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


def clear_wage_plans(drivers: DataFrame) -> DataFrame:
    """driverId and wage_plan ('hours' or 'miles') of the drivers whose rows name one plan only."""
    plan = F.lower(F.trim("wage_plan"))
    named = drivers.groupBy("driverId").agg(
        F.count(F.when(plan == "hours", 1)).alias("hours"), F.count(F.when(plan == "miles", 1)).alias("miles"),
        F.count(F.when(~plan.isin("hours", "miles"), 1)).alias("other"),
    ).where("other = 0 AND (hours = 0) != (miles = 0)")
    return named.select("driverId", F.when(F.col("hours") > 0, "hours").otherwise("miles").alias("wage_plan"))


def weekly_pay_units(drivers: DataFrame, timesheets: DataFrame, held_back: str) -> tuple[DataFrame, DataFrame]:
    """Payable driver weeks, and the timesheet rows held back with a reason, written to ``held_back``.

    Reasons, the first that applies: ``week`` (no week from 1 to 53),
    ``wage_plan`` (none, or several), ``number`` (a row of the driver week has
    no valid number as its paid measure), ``conflict`` (different numbers).
    """
    paid = F.when(F.col("wage_plan") == "hours", F.col("hours_logged")).when(
        F.col("wage_plan") == "miles", F.col("miles_logged"))
    week = _number("week")
    rows = timesheets.join(clear_wage_plans(drivers), "driverId", "left").select(
        *timesheets.columns, "wage_plan", F.when(week.between(1, 53), week.cast("int")).alias("_week"),
        _number(paid).alias("_units"),
    )
    weeks = rows.where("_week IS NOT NULL AND wage_plan IS NOT NULL").groupBy("driverId", "_week", "wage_plan").agg(
        F.min("_units").alias("least"), F.max("_units").alias("most"),
        F.count(F.when(F.col("_units").isNull(), 1)).alias("bad"),
    )
    payable = weeks.where("bad = 0 AND least = most").select(
        "driverId", F.col("_week").alias("week"), "wage_plan", F.col("least").alias("units"))
    unclear = weeks.where("bad > 0 OR least != most").select("driverId", "_week", "bad")
    reason = F.when(F.col("_week").isNull(), "week").when(F.col("wage_plan").isNull(), "wage_plan").when(
        F.col("bad") > 0, "number").when(F.col("bad") == 0, "conflict")
    rows.join(unclear, ["driverId", "_week"], "left").withColumn("reason", reason).where("reason IS NOT NULL").select(
        *timesheets.columns, "reason").write.parquet(held_back)
    return payable, timesheets.sparkSession.read.parquet(held_back)


def payroll_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours or miles to pay per driver and week; rows held back are written apart with a reason."""
    payable, _ = weekly_pay_units(read_table(spark, data_dir, "drivers"), read_table(spark, data_dir, "timesheets"),
                                  new_work_dir(spark, "timesheets-held-back"))
    return payable


PAYROLL_BASIS_SQL = """
WITH plans AS (
  SELECT driverId, min(lower(trim(wage_plan))) AS wage_plan FROM drivers WHERE wage_plan IS NOT NULL GROUP BY driverId
  HAVING count(DISTINCT lower(trim(wage_plan))) = 1 AND min(lower(trim(wage_plan))) IN ('hours', 'miles')),
rows AS (
  SELECT t.driverId, wage_plan,
         CASE WHEN regexp_full_match(trim(week), '[0-9]{1,18}') THEN TRY_CAST(trim(week) AS BIGINT) END AS week,
         trim(CASE wage_plan WHEN 'hours' THEN hours_logged ELSE miles_logged END) AS paid
  FROM timesheets t JOIN plans ON t.driverId = plans.driverId)
SELECT driverId, CAST(week AS INTEGER) AS week, wage_plan, min(CAST(paid AS BIGINT)) AS units
FROM (SELECT *, bool_and(coalesce(regexp_full_match(paid, '[0-9]{1,18}'), false)) OVER (PARTITION BY driverId, week) AS fine
      FROM rows WHERE week BETWEEN 1 AND 53)
WHERE fine GROUP BY driverId, week, wage_plan HAVING count(DISTINCT CAST(paid AS BIGINT)) = 1
"""
