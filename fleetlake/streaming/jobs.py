"""Streaming fleet jobs.

* Ingest: the telematics feed, repeated deliveries dropped by CorrelationId
  (state keeps every id seen, so a repeat is dropped however late), appended
  to a Parquet table.
* Hourly counts: distinct events per hour window and event type; late rows
  are never dropped (no watermark), so the result is kept in complete mode.
* Driver sessions: session windows per driver and week with a 30-minute gap
  (so the busiest driver is spread over its weeks), joined across week
  boundaries per micro-batch; late rows may join or merge sessions, so the
  result is kept in complete mode.
* Keyed upserts: every micro-batch of extra events is collapsed in table
  order and upserted into the keyed event table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.events import event_type_key
from fleetlake.functions.time import parse_event_time, seconds_between
from fleetlake.operators import keyed
from fleetlake.operators.dedup import dedupe_by_key
from fleetlake.operators.keyed import KeyedTable
from fleetlake.plans import keyed_events as ke
from fleetlake.schemas import TRUCK_EVENT_COLUMNS, string_schema
from fleetlake.streaming.feeds import (
    append_parquet, for_each_batch, parquet_feed, prefer_rocksdb_state, read_snapshot,
    run_to_end, snapshot_sink,
)
from fleetlake.workspace import new_work_dir


SESSION_GAP = "30 minutes"
SESSION_GAP_SECONDS = 30 * 60


# ---------------------------------------------------------------- plans

def distinct_feed(stream: DataFrame) -> DataFrame:
    """The feed with repeated deliveries (equal CorrelationId) dropped, however late.

    State is keyed by the event id alone (not the whole row), which keeps
    the de-duplication state as small as it can be without a watermark.
    """
    return dedupe_by_key(stream, "CorrelationId")


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct parsed events per one-hour window (on the hour) and event type."""
    events = (
        distinct_feed(stream.select("CorrelationId", "eventTime", "eventType"))
        .withColumn("ts", parse_event_time("eventTime"))
        .where(F.col("ts").isNotNull())
    )
    return (
        events.groupBy(F.window("ts", "1 hour").alias("w"),
                       event_type_key("eventType").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "event_type", "events")
    )


def week_start(ts: str) -> Column:
    """Monday of the week of a zone-less timestamp, as a date."""
    day = F.to_date(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def driver_week_sessions(stream: DataFrame) -> DataFrame:
    """Session pieces per driver and week: events at most SESSION_GAP apart belong together.

    Keying the session state by (driver, week) spreads a driver holding a
    large share of the feed over the weeks it drives instead of one task.
    A session crossing midnight between Sunday and Monday comes out as two
    pieces, which ``join_across_weeks`` puts back together.
    """
    events = (
        distinct_feed(stream.select("CorrelationId", "driverId", "eventTime"))
        .withColumn("ts", parse_event_time("eventTime"))
        .where(F.col("ts").isNotNull())
    )
    return (
        events.groupBy("driverId", week_start("ts").alias("week"),
                       F.session_window("ts", SESSION_GAP).alias("s"))
        .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
             F.count(F.lit(1)).alias("events"))
        .select("driverId", "week", "session_start", "session_end", "events")
    )


def join_across_weeks(pieces: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Whole sessions from per-week session pieces.

    Only a week's last piece and the next week's first piece can belong to
    one session (when at most ``gap_seconds`` apart); a chain can run
    through weeks holding a single piece.  A per-(driver, week) summary
    finds each week's link to the week before and, with a running maximum
    over the driver's weeks (about fifty rows per driver per year), the
    start of the session each first piece continues.  Pieces then group by
    that start.
    """
    week = Window.partitionBy("driverId").orderBy("week")
    weeks = (
        pieces.groupBy("driverId", "week")
        .agg(F.min("session_start").alias("first_start"),
             F.max("session_start").alias("last_start"),
             F.max("session_end").alias("last_end"))
        .withColumn(
            "linked",
            F.coalesce(
                (F.lag("week").over(week) == F.date_sub("week", 7))
                & (seconds_between(F.lag("last_end").over(week), F.col("first_start"))
                   <= gap_seconds),
                F.lit(False),
            ),
        )
    )
    through = F.col("linked") & (F.col("first_start") == F.col("last_start"))
    heads = (
        weeks.withColumn("_anchor", F.when(~through, F.col("last_start")))
        .withColumn("last_head", F.max("_anchor").over(
            week.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("first_head", F.when(F.col("linked"), F.lag("last_head").over(week))
                    .otherwise(F.col("first_start")))
        .select("driverId", "week", "first_start", "first_head")
    )
    return (
        pieces.join(heads, ["driverId", "week"])
        .withColumn("head", F.when(F.col("session_start") == F.col("first_start"),
                                   F.col("first_head")).otherwise(F.col("session_start")))
        .groupBy("driverId", "head")
        .agg(F.min("session_start").alias("session_start"),
             F.max("session_end").alias("session_end"),
             F.sum("events").alias("events"))
        .select("driverId", "session_start", "session_end", "events")
    )


def collapse_in_order(batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key equal to applying the batch rows one by one in table order.

    Each column takes its last non-null value in (``_file``, ``_row``) order;
    a column null in every row stays null, so the stored value is kept.  A
    plain aggregate: partial results per task, one row per key shuffled.
    """
    pos = F.struct("_file", "_row")
    return batch.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(c)
          for c in columns if c != key]
    ).select(*columns)


# ---------------------------------------------------------------- runs

def table_source(data_dir: str, name: str) -> str:
    """The path of a stored table as a stream source, be it one file or a folder of files.

    A stream reads folders; as a pattern, the path may also match a file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def ingest_feed(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed into the deduplicated Parquet sink; returns the sink table."""
    prefer_rocksdb_state(spark)
    stream = parquet_feed(spark, source_dir, string_schema(TRUCK_EVENT_COLUMNS), file_glob,
                          max_files_per_trigger)
    run_to_end(append_parquet(distinct_feed(stream), sink, checkpoint))
    return spark.read.parquet(sink)


def streaming_truck_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of a data folder ingested as a stream into a Parquet table."""
    work = new_work_dir(spark, "truck-event-ingest")
    return ingest_feed(spark, table_source(data_dir, "truck_events"), f"{work}/table", f"{work}/checkpoint")


def count_hourly(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed into hourly counts kept in a snapshot sink; returns the newest result."""
    prefer_rocksdb_state(spark)
    stream = parquet_feed(spark, source_dir, string_schema(TRUCK_EVENT_COLUMNS), file_glob,
                          max_files_per_trigger)
    run_to_end(snapshot_sink(hourly_counts(stream), sink, checkpoint))
    return read_snapshot(spark, sink)


def streaming_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event counts per event type from the feed of a data folder."""
    work = new_work_dir(spark, "hourly-counts")
    return count_hourly(spark, table_source(data_dir, "truck_events"), f"{work}/table", f"{work}/checkpoint")


STREAMING_HOURLY_EVENT_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON (CorrelationId) * FROM truck_events),
t AS (SELECT eventType, CASE WHEN regexp_full_match(eventTime,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{3}')
            THEN try_strptime(eventTime, '%Y-%m-%d %H:%M:%S.%g') END AS ts FROM e)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       lower(trim(eventType)) AS event_type, count(*) AS events
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def sessionize(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
               file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the feed into driver sessions kept in a snapshot sink; returns the newest result.

    The stream keeps per-week session pieces in state (complete mode); every
    micro-batch joins the pieces across week boundaries and writes whole
    sessions as that batch's snapshot.
    """
    prefer_rocksdb_state(spark)
    stream = parquet_feed(spark, source_dir, string_schema(TRUCK_EVENT_COLUMNS), file_glob,
                          max_files_per_trigger)

    def write(pieces: DataFrame, batch_id: int) -> None:
        # The pieces are read twice (summary and join); keep them rather than
        # re-running the micro-batch's stateful plan.
        pieces.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            join_across_weeks(pieces).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        finally:
            pieces.unpersist()

    query = (
        driver_week_sessions(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return read_snapshot(spark, sink)


def streaming_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving sessions per driver from the feed of a data folder."""
    work = new_work_dir(spark, "driver-sessions")
    return sessionize(spark, table_source(data_dir, "truck_events"), f"{work}/table", f"{work}/checkpoint")


STREAMING_DRIVER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (CorrelationId) * FROM truck_events),
t AS (SELECT driverId, CASE WHEN regexp_full_match(eventTime,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{3}')
            THEN try_strptime(eventTime, '%Y-%m-%d %H:%M:%S.%g') END AS ts FROM e),
g AS (SELECT driverId, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY driverId ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY driverId ORDER BY ts) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS starts
      FROM t WHERE ts IS NOT NULL),
s AS (SELECT driverId, ts, sum(starts) OVER (PARTITION BY driverId ORDER BY ts
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g)
SELECT driverId, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM s GROUP BY driverId, sid
"""


def stream_upserts(spark: SparkSession, table: KeyedTable, source_dir: str, checkpoint: str,
                   file_glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Apply a feed of keyed rows as upserts, micro-batch by micro-batch.

    Rows of one batch are collapsed in table order first, so a later row
    for a key is applied after an earlier one.  Re-running a batch after a
    failure applies the same collapsed rows again, which changes nothing.
    """
    stream = parquet_feed(spark, source_dir, string_schema(list(table.columns)), file_glob,
                          max_files_per_trigger, with_position=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed.upsert(spark, table, collapse_in_order(batch, table.key, list(table.columns)))

    run_to_end(for_each_batch(stream, apply, checkpoint))


def streaming_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed event table after streaming the extra events into it as upserts."""
    table = ke.load_event_table(spark, ke.read_events(spark, data_dir))
    work = new_work_dir(spark, "keyed-upsert-stream")
    stream_upserts(spark, table, table_source(data_dir, "extra_driving"), f"{work}/checkpoint")
    return keyed.keyed_scan(spark, table)
