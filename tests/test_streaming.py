"""Streaming jobs: drained results against SQL statements, restarts and table order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import keyed
from fleetlake.plans import keyed_events as ke
from fleetlake.plans.quality import TRUCK_EVENT_DEDUP_SQL
from fleetlake.schemas import KEYED_EVENT_COLUMNS
from fleetlake.streaming import jobs as sj
from tests.oracle import assert_same


def _split_feed(src_file: str, folder: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files in table order, oldest first."""
    table = pq.read_table(src_file)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


@pytest.mark.parametrize("query,sql", [
    (sj.streaming_truck_event_ingest, TRUCK_EVENT_DEDUP_SQL),
    (sj.streaming_hourly_event_counts, sj.STREAMING_HOURLY_EVENT_COUNTS_SQL),
    (sj.streaming_driver_sessions, sj.STREAMING_DRIVER_SESSIONS_SQL),
], ids=["ingest", "hourly", "sessions"])
def test_drained_stream_matches_sql(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_restart_resumes_without_loss_or_doubling(spark, odd_dir, scratch_dir):
    src = os.path.join(odd_dir, "truck_events.parquet")
    staged = os.path.join(scratch_dir, "staged")
    paths = _split_feed(src, staged, 4)
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    hsink, hckpt = os.path.join(scratch_dir, "hsink"), os.path.join(scratch_dir, "hckpt")
    for i, p in enumerate(paths):
        os.link(p, os.path.join(feed, os.path.basename(p)))
        if i in (1, 3):
            sj.ingest_feed(spark, feed, sink, ckpt, max_files_per_trigger=1)
            sj.count_hourly(spark, feed, hsink, hckpt, max_files_per_trigger=1)
    assert_same(spark.read.parquet(sink), TRUCK_EVENT_DEDUP_SQL, odd_dir)
    assert_same(sj.count_hourly(spark, feed, hsink, hckpt), sj.STREAMING_HOURLY_EVENT_COUNTS_SQL,
                odd_dir)


def _sequential_upserts(base_rows, incoming_rows):
    state = {r["eventId"]: dict(r) for r in base_rows}
    for r in incoming_rows:
        cur = state.setdefault(r["eventId"], {c: None for c in KEYED_EVENT_COLUMNS})
        for c in KEYED_EVENT_COLUMNS:
            if r[c] is not None:
                cur[c] = r[c]
    return state


def test_stream_upserts_follow_table_order(spark, odd_dir, scratch_dir):
    base = pq.read_table(os.path.join(odd_dir, "dangerous_driving.parquet")).to_pylist()
    extra_file = os.path.join(odd_dir, "extra_driving.parquet")
    extra = pq.read_table(extra_file).to_pylist()
    expected = _sequential_upserts(base, extra)
    feed = os.path.join(scratch_dir, "extra")
    _split_feed(extra_file, feed, 3)
    table = ke.load_event_table(spark, ke.read_events(spark, odd_dir))
    sj.stream_upserts(spark, table, feed, os.path.join(scratch_dir, "ckpt"),
                      max_files_per_trigger=2)
    got = {r.eventId: r.asDict() for r in keyed.keyed_scan(spark, table).collect()}
    assert got == expected


def test_registered_stream_upsert(spark, odd_dir):
    base = pq.read_table(os.path.join(odd_dir, "dangerous_driving.parquet")).to_pylist()
    extra = pq.read_table(os.path.join(odd_dir, "extra_driving.parquet")).to_pylist()
    got = {r.eventId: r.asDict() for r in sj.streaming_keyed_upsert(spark, odd_dir).collect()}
    assert got == _sequential_upserts(base, extra)


def test_sessions_merge_late_rows(spark, scratch_dir):
    from fleetlake.schemas import TRUCK_EVENT_COLUMNS
    import pyarrow as pa
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)

    def batch(i, rows):
        cols = {c: [r.get(c) for r in rows] for c in TRUCK_EVENT_COLUMNS}
        path = os.path.join(feed, f"b{i}.parquet")
        pq.write_table(pa.table(cols), path)
        os.utime(path, (2_000_000 + i, 2_000_000 + i))

    batch(0, [{"CorrelationId": "1", "driverId": "d", "eventTime": "2026-01-01 10:00:00.000"},
              {"CorrelationId": "2", "driverId": "d", "eventTime": "2026-01-01 11:00:00.000"}])
    batch(1, [{"CorrelationId": "3", "driverId": "d", "eventTime": "2026-01-01 10:30:00.000"},
              {"CorrelationId": "1", "driverId": "d", "eventTime": "2026-01-01 10:00:00.000"}])
    out = sj.sessionize(spark, feed, os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "c"),
                        max_files_per_trigger=1).collect()
    assert [(r.events, str(r.session_start), str(r.session_end)) for r in out] == [
        (3, "2026-01-01 10:00:00", "2026-01-01 11:00:00")]


def test_sessions_join_across_week_boundaries(spark, scratch_dir):
    from fleetlake.schemas import TRUCK_EVENT_COLUMNS
    import pyarrow as pa
    times = [
        # d1: 2026-03-01 is a Sunday, so sessions cross the week boundary.
        "2026-03-01 23:50:00.000", "2026-03-02 00:10:00.000", "2026-03-02 00:35:00.000",
        "2026-03-02 23:45:00.000", "2026-03-03 00:05:00.000",
        # d1: a separate session on 03-03 (gap > 30 minutes).
        "2026-03-03 02:00:00.000",
        # d1: exactly 30 minutes across a week boundary joins; 30 min + 1 ms does not.
        "2026-03-08 23:45:00.000", "2026-03-09 00:15:00.000",
        "2026-03-15 23:50:00.000", "2026-03-16 00:20:00.001",
    ]
    rows = [dict.fromkeys(TRUCK_EVENT_COLUMNS) | {"CorrelationId": str(i), "driverId": "d1",
                                                   "eventTime": t} for i, t in enumerate(times)]
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    pq.write_table(pa.table({c: [r[c] for r in rows] for c in TRUCK_EVENT_COLUMNS}),
                   os.path.join(feed, "a.parquet"))
    out = sj.sessionize(spark, feed, os.path.join(scratch_dir, "s"), os.path.join(scratch_dir, "c"))
    got = sorted((str(r.session_start), str(r.session_end), r.events) for r in out.collect())
    assert got == [
        ("2026-03-01 23:50:00", "2026-03-02 00:35:00", 3),
        ("2026-03-02 23:45:00", "2026-03-03 00:05:00", 2),
        ("2026-03-03 02:00:00", "2026-03-03 02:00:00", 1),
        ("2026-03-08 23:45:00", "2026-03-09 00:15:00", 2),
        ("2026-03-15 23:50:00", "2026-03-15 23:50:00", 1),
        ("2026-03-16 00:20:00.001000", "2026-03-16 00:20:00.001000", 1),
    ]


def test_sessions_chain_through_whole_weeks(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    rows = []
    # Made-up continuous driving: an event every 20 minutes for three weeks.
    t0 = dt.datetime(2026, 5, 3, 22, 0)
    for i in range(21 * 72):
        t = t0 + dt.timedelta(minutes=20 * i)
        rows.append(("d", t, t, 1))
    events = spark.createDataFrame(
        rows, "driverId string, session_start timestamp_ntz, session_end timestamp_ntz, "
              "events bigint")
    pieces = events.withColumn("week", sj.week_start("session_start")).groupBy(
        "driverId", "week").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"))
    assert pieces.count() == 4
    out = sj.join_across_weeks(pieces).collect()
    assert len(out) == 1 and out[0].events == 21 * 72


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([("2026-03-01 10:00:00",), ("2026-03-02 00:00:00",),
                                ("2026-03-08 23:59:59",)], "t string")
    got = [str(r.w) for r in df.select(
        sj.week_start(F.col("t").cast("timestamp_ntz")).alias("w")).collect()]
    assert got == ["2026-02-23", "2026-03-02", "2026-03-02"]


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch_dir):
    for name in ("truck_events", "dangerous_driving", "extra_driving"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (sj.streaming_truck_event_ingest, sj.streaming_driver_sessions):
        whole, parts = job(spark, small_dir), job(spark, scratch_dir)
        assert whole.count() == parts.count() > 0
