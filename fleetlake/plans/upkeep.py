"""Stored event reports that late arrivals bring up to date, date by date.

Events are stored once, slim and partitioned by date, beside a daily and an
hourly report over them.  A late batch is compared with the stored event ids;
only the dates that new events fall on are read again and replaced in the
reports.  The reports are replaced before the new events are stored, so a run
that stopped midway is completed by running it again, and repeating a finished
one finds no new event and changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import event_type_key
from fleetlake.functions.time import parse_event_time
from fleetlake.operators.dedup import collapse_copies
from fleetlake.plans.telematics import DISTINCT_EVENTS_CTE
from fleetlake.sources.parquet import read_table
from fleetlake.workspace import new_work_dir

EVENTS = "CorrelationId STRING, ts TIMESTAMP_NTZ, event_type STRING, event_date DATE"
REPORTS = ("grain STRING, period_start TIMESTAMP_NTZ, event_type STRING, events BIGINT, backfilled BOOLEAN, "
           "event_date DATE")


@dataclass(frozen=True)
class EventReports:
    """Folders that hold the events and the reports over them, partitioned by date."""

    events: str
    reports: str


def _dated(feed: DataFrame) -> DataFrame:
    """One row for each event; those whose time doesn't parse have no date and count in no report."""
    ts = parse_event_time("eventTime")
    return collapse_copies(feed.select(
        "CorrelationId", ts.alias("ts"), event_type_key("eventType").alias("event_type"), F.to_date(ts).alias("event_date")))


def _report_rows(events: DataFrame, backfilled: bool) -> DataFrame:
    """Events per day and type and per hour and type; days are summed up from the hours."""
    hours = events.where("ts IS NOT NULL").groupBy(
        "event_date", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"))
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("event_date").cast("timestamp_ntz").alias("period_start")),
        F.struct(F.lit("hour").alias("grain"), F.col("hour").alias("period_start")),
    )
    return hours.select("event_date", "event_type", "events", F.inline(periods)).groupBy(
        "event_date", "grain", "period_start", "event_type"
    ).agg(F.sum("events").alias("events")).withColumn("backfilled", F.lit(backfilled))


def _store(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``rows`` by date; ``overwrite`` replaces the dates that they cover and no others."""
    rows.hint("rebalance", "event_date").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(
        "event_date").parquet(path)


def create_reports(spark: SparkSession, feed: DataFrame) -> EventReports:
    """Store the events of ``feed`` and both reports over them in new folders."""
    stored = EventReports(new_work_dir(spark, "event-times"), new_work_dir(spark, "event-reports"))
    _store(_dated(feed), stored.events, "errorifexists")
    _store(_report_rows(spark.read.schema(EVENTS).parquet(stored.events), False), stored.reports, "errorifexists")
    return stored


def backfill(spark: SparkSession, stored: EventReports, late: DataFrame) -> list:
    """Add late events to the stored reports; returns the dates that were recomputed.

    Late events whose id is stored already are ignored, even if they differ.
    """
    events = spark.read.schema(EVENTS).parquet(stored.events)
    path = new_work_dir(spark, "late-events")
    _dated(late).join(events.select("CorrelationId"), "CorrelationId", "left_anti").write.parquet(path)
    fresh = spark.read.parquet(path)
    # At most one row for each calendar date.
    dates = [r.event_date for r in fresh.select("event_date").where("event_date IS NOT NULL").distinct().collect()]
    if dates:
        touched = events.where(F.col("event_date").isin(dates)).unionByName(fresh.where("event_date IS NOT NULL"))
        _store(_report_rows(touched, True), stored.reports)
    _store(fresh, stored.events, "append")
    return sorted(dates)


def stored_reports(spark: SparkSession, stored: EventReports) -> DataFrame:
    """Both reports as they are stored."""
    return spark.read.schema(REPORTS).parquet(stored.reports).select("grain", "period_start", "event_type", "events", "backfilled")


def late_event_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and hourly event counts after late arrivals, only the dates they touch recomputed."""
    stored = create_reports(spark, read_table(spark, data_dir, "truck_events"))
    backfill(spark, stored, read_table(spark, data_dir, "late_truck_events"))
    return stored_reports(spark, stored)


LATE_EVENT_BACKFILL_SQL = DISTINCT_EVENTS_CTE.replace(
    "FROM truck_events", "FROM (SELECT *, false AS late FROM truck_events UNION ALL BY NAME "
    "SELECT *, true AS late FROM late_truck_events WHERE CorrelationId NOT IN (SELECT CorrelationId FROM truck_events))"
) + """
, touched AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM t WHERE late AND ts IS NOT NULL),
p AS (SELECT unnest(['day', 'hour']) AS grain, unnest([date_trunc('day', ts), date_trunc('hour', ts)]) AS period_start,
             lower(trim(eventType)) AS event_type FROM t WHERE ts IS NOT NULL)
SELECT grain, period_start, event_type, count(*) AS events,
       CAST(period_start AS DATE) IN (SELECT day FROM touched) AS backfilled
FROM p GROUP BY grain, period_start, event_type
"""
