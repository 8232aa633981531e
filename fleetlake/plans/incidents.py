"""What led to dangerous driving: the events before an incident, and patterns of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.events import event_type_key, is_abnormal
from fleetlake.functions.time import hour_number, parse_event_time, seconds_between
from fleetlake.operators.sequence import join_latest, last_before
from fleetlake.plans.telematics import DISTINCT_EVENTS_CTE, timed_events
from fleetlake.sources.parquet import read_table

HISTORY = 5
LEAST_PERCENT = 1
# A truck's events are scanned by weeks: few enough for a busy truck, and far fewer weeks than events.
HOURS_AT_ONCE = 7 * 24


def events_before_incidents(keyed_events: DataFrame, feed: DataFrame) -> DataFrame:
    """Each abnormal keyed event with its truck's last telematics event up to that moment.

    Incidents need a truck and a time that parses.  Of several events at one
    time, the greatest CorrelationId counts; without any, the columns of the
    previous event are null.  Repeated deliveries need not be collapsed first,
    as copies of an event never change which one is the latest.
    """
    incidents = keyed_events.where((event_type_key("eventType") == "abnormal") & F.col("truckId").isNotNull()).select(
        "eventId", "truckId", parse_event_time("eventTime").alias("ts")).where("ts IS NOT NULL")
    events = feed.select("truckId", parse_event_time("eventTime").alias("ts"), "CorrelationId", "driverId", "eventType")
    found = join_latest(incidents, events, ["truckId"], "ts", F.floor(hour_number("ts") / HOURS_AT_ONCE), "previous")
    return found.select(
        "eventId", "truckId", F.col("ts").alias("incident_time"),
        F.col("previous.CorrelationId").alias("previous_id"), F.col("previous.ts").alias("previous_time"),
        F.col("previous.driverId").alias("previous_driver"), F.col("previous.eventType").alias("previous_type"),
        seconds_between("previous.ts", "ts").alias("seconds_between"),
    )


def incident_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each abnormal keyed event, the truck's last telematics event up to that moment."""
    return events_before_incidents(read_table(spark, data_dir, "dangerous_driving"),
                                   read_table(spark, data_dir, "truck_events"))


INCIDENT_CONTEXT_SQL = DISTINCT_EVENTS_CTE + """
, i AS (
  SELECT eventId, truckId, CASE WHEN regexp_full_match(eventTime,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{3}')
            THEN try_strptime(eventTime, '%Y-%m-%d %H:%M:%S.%g') END AS its
  FROM dangerous_driving WHERE lower(trim(eventType)) = 'abnormal' AND truckId IS NOT NULL)
SELECT i.eventId, i.truckId, its AS incident_time, CorrelationId AS previous_id, ts AS previous_time,
       driverId AS previous_driver, eventType AS previous_type,
       (epoch_us(its) - epoch_us(ts)) / 1e6 AS seconds_between
FROM i LEFT JOIN t ON i.truckId = t.truckId AND ts <= its
WHERE its IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.eventId ORDER BY ts DESC NULLS LAST, CorrelationId DESC) = 1
"""


def patterns_before_abnormal(feed: DataFrame, least_percent: float = LEAST_PERCENT) -> DataFrame:
    """Sequences of event types that precede at least ``least_percent`` of all abnormal events.

    A driver's history before an event is the types of up to ``HISTORY``
    events, and every selection of them, in order, is a pattern.  Equal
    histories are counted together before their patterns are listed, so the
    listing works on as many rows as there are different histories.
    """
    events = timed_events(feed, "driverId", "eventType").where("eventType IS NOT NULL").select(
        "driverId", "ts", "CorrelationId", event_type_key("eventType").alias("type"), is_abnormal("eventType").alias("abnormal"))
    seen = last_before(events, ["driverId"], ["ts", "CorrelationId"], "type", HISTORY, F.to_date("ts"), "history")
    histories = seen.groupBy("history", "abnormal").agg(F.count(F.lit(1)).alias("events"))
    chosen = F.transform(
        F.sequence(F.lit(1), F.lit(2**HISTORY - 1)),
        lambda choice: F.filter("history", lambda _, i: F.call_function("shiftright", choice, i).bitwiseAND(1) == 1),
    )
    listed = histories.select("abnormal", "events", F.explode(F.array_distinct(chosen)).alias("pattern")).where(
        F.size("pattern") > 0)
    counts = listed.groupBy("pattern").agg(
        F.sum(F.when(F.col("abnormal"), F.col("events")).otherwise(0)).alias("abnormal_events"),
        F.sum(F.when(~F.col("abnormal"), F.col("events")).otherwise(0)).alias("normal_events"),
    )
    # One row: how many events of either kind there are.
    total = histories.agg(
        F.sum(F.when(F.col("abnormal"), F.col("events"))).alias("abnormal"),
        F.sum(F.when(~F.col("abnormal"), F.col("events"))).alias("normal")).first()
    often = 100 * F.col("abnormal_events") >= least_percent * F.lit(total["abnormal"])
    return counts.where(often).select(
        "pattern", "abnormal_events", (F.col("abnormal_events") / F.lit(total["abnormal"])).alias("abnormal_share"),
        (F.col("normal_events") / F.lit(total["normal"]).cast("long")).alias("normal_share"),
    )


def abnormal_event_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of event types that often precede a driver's abnormal event."""
    return patterns_before_abnormal(read_table(spark, data_dir, "truck_events"))
