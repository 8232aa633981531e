"""Telematics feed reports against SQL statements of their results, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.plans import telematics as tm
from fleetlake.schemas import TRUCK_EVENT_COLUMNS
from tests.oracle import assert_same, duck_rows

CASES = [
    (tm.events_per_driver_day, tm.EVENTS_PER_DRIVER_DAY_SQL),
    (tm.event_type_daily_counts, tm.EVENT_TYPE_DAILY_COUNTS_SQL),
    (tm.events_by_hour_of_day, tm.EVENTS_BY_HOUR_OF_DAY_SQL),
    (tm.abnormal_events_by_route, tm.ABNORMAL_EVENTS_BY_ROUTE_SQL),
    (tm.city_event_counts, tm.CITY_EVENT_COUNTS_SQL),
    (tm.route_heavy_hitters, tm.ROUTE_HEAVY_HITTERS_SQL),
    (tm.latest_event_per_truck, tm.LATEST_EVENT_PER_TRUCK_SQL),
    (tm.event_gaps_per_truck, tm.EVENT_GAPS_PER_TRUCK_SQL),
    (tm.driver_first_last_event, tm.DRIVER_FIRST_LAST_EVENT_SQL),
    (tm.driver_abnormal_ranking, tm.DRIVER_ABNORMAL_RANKING_SQL),
    (tm.driver_week_activity, tm.DRIVER_WEEK_ACTIVITY_SQL),
    (tm.uncertified_driver_events, tm.UNCERTIFIED_DRIVER_EVENTS_SQL),
    (tm.event_name_mismatch, tm.EVENT_NAME_MISMATCH_SQL),
    (tm.truck_sharing_report, tm.TRUCK_SHARING_REPORT_SQL),
    (tm.abnormal_event_map, tm.ABNORMAL_EVENT_MAP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def _feed(spark, rows):
    full = [dict(zip(TRUCK_EVENT_COLUMNS, [None] * 12)) | r for r in rows]
    return spark.createDataFrame(
        [tuple(r[c] for c in TRUCK_EVENT_COLUMNS) for r in full],
        ", ".join(f"{c} string" for c in TRUCK_EVENT_COLUMNS),
    )


def test_gaps_span_bucket_boundaries(spark):
    feed = _feed(spark, [
        {"CorrelationId": "1", "truckId": "7", "eventTime": "2026-01-01 10:59:59.000"},
        {"CorrelationId": "2", "truckId": "7", "eventTime": "2026-01-01 13:00:00.000"},
        {"CorrelationId": "2", "truckId": "7", "eventTime": "2026-01-01 13:00:00.000"},
        {"CorrelationId": "3", "truckId": "7", "eventTime": "2026-01-01 13:00:00.000"},
        {"CorrelationId": "4", "truckId": "7", "eventTime": "01/01/2026 14:00:00"},
        {"CorrelationId": "5", "truckId": "8", "eventTime": "2026-02-30 10:00:00.000"},
        {"CorrelationId": "6", "truckId": "9", "eventTime": "2026-03-01 10:00:00.000"},
    ])
    out = {r.truckId: r for r in tm.gaps_per_truck(feed).collect()}
    assert set(out) == {"7", "9"}
    assert out["7"].events == 3
    assert out["7"].max_gap_seconds == pytest.approx(7201.0)
    assert out["7"].mean_gap_seconds == pytest.approx(7201.0 / 2)
    assert out["9"].max_gap_seconds is None and out["9"].mean_gap_seconds is None


def test_city_counts_keep_prefix_cities_apart(spark):
    feed = _feed(spark, [
        {"CorrelationId": "1", "routeName": "X to X Falls"},
        {"CorrelationId": "2", "routeName": "X  to X"},
        {"CorrelationId": "3", "routeName": "Yard transfer"},
        {"CorrelationId": "4", "routeName": None},
        {"CorrelationId": "5", "routeName": "x to Y "},
    ])
    out = {r.city: r.events for r in tm.events_per_city(feed).collect()}
    assert out == {"X": 2, "X Falls": 1, "Yard transfer": 1, "x": 1, "Y": 1}


def test_late_arrivals_match_brute_force(spark, mid_dir):
    from fleetlake.sources.parquet import read_in_arrival_order
    feed = read_in_arrival_order(spark, mid_dir, "truck_events")
    got = {r.CorrelationId: (r.eventTime, round(r.lag_seconds, 3))
           for r in tm.late_arrivals(feed, 3600).collect()}
    rows = feed.select("_row", "CorrelationId", "eventTime").orderBy("_row").collect()
    expected = {}
    newest = None
    import re
    pat = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\.\d{3}$")
    for r in rows:
        ts = None
        if r.eventTime and pat.match(r.eventTime):
            try:
                ts = dt.datetime.strptime(r.eventTime, "%Y-%m-%d %H:%M:%S.%f")
            except ValueError:
                ts = None
        if ts is not None and newest is not None:
            lag = (newest - ts).total_seconds()
            if lag > 3600 and r.CorrelationId not in expected:
                expected[r.CorrelationId] = (ts, round(lag, 3))
        if ts is not None and (newest is None or ts > newest):
            newest = ts
    assert got == expected
    assert len(got) > 0


def test_late_arrivals_span_blocks(spark):
    feed = _feed(spark, [
        {"CorrelationId": str(i), "eventTime": t}
        for i, t in enumerate([
            "2026-01-01 10:00:00.000", "2026-01-01 12:00:00.000", "2026-01-01 12:30:00.000",
            "2026-01-01 10:30:00.000", "bad", "2026-01-01 11:29:59.999", "2026-01-01 11:30:00.000",
        ])
    ]).withColumn("_file", F.lit("f"))
    feed = feed.withColumn("_row", F.col("CorrelationId").cast("long"))
    rows = feed.select("_file", "_row", "CorrelationId", "driverId", "eventTime")
    from fleetlake.operators.sequence import running_max_before
    from fleetlake.functions.time import parse_event_time
    parsed = rows.withColumn("t", parse_event_time("eventTime"))
    small_blocks = running_max_before(parsed, ["_file", "_row"], "t", block_rows=2)
    one_block = running_max_before(parsed, ["_file", "_row"], "t", block_rows=100)
    a = sorted((r._row, r.max_before) for r in small_blocks.collect())
    b = sorted((r._row, r.max_before) for r in one_block.collect())
    assert a == b
    late = {r.CorrelationId for r in tm.late_arrivals(feed, 3600).collect()}
    assert late == {"3", "5"}


def test_approx_distinct_drivers_within_error(spark, mid_dir):
    got = {r.routeId: r.drivers for r in tm.approx_distinct_drivers_per_route(spark, mid_dir).collect()}
    _, rows = duck_rows(
        "SELECT routeId, count(DISTINCT driverId) FROM truck_events WHERE routeId IS NOT NULL "
        "GROUP BY routeId", mid_dir)
    exact = dict(rows)
    assert set(got) == set(exact)
    errs = [abs(got[k] - v) / v for k, v in exact.items() if v]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_route_top_k_within_bounds(spark, mid_dir):
    got = {r.routeId: r.events for r in tm.approx_route_top_k(spark, mid_dir).collect()}
    _, rows = duck_rows(
        "SELECT routeId, count(*) FROM (SELECT DISTINCT ON (CorrelationId) * FROM truck_events) "
        "WHERE routeId IS NOT NULL GROUP BY routeId", mid_dir)
    exact = dict(rows)
    n_total = sum(exact.values())
    t = sorted(exact.values(), reverse=True)[9]
    slack = 0.001 * n_total
    assert len(got) <= 10
    for k, est in got.items():
        assert exact[k] >= t - slack and abs(est - exact[k]) <= slack
    for k, v in exact.items():
        if v > t + slack:
            assert k in got


def test_busiest_routes_among_more_routes_than_counters(spark):
    busy = spark.range(40_000).selectExpr("concat('busy', id % 4) AS routeId")
    rare = spark.range(3 * tm.TRACKED_ROUTES).selectExpr("concat('rare', id) AS routeId")
    feed = busy.unionByName(rare).selectExpr("routeId", "uuid() AS CorrelationId")
    got = {r.routeId: r.events for r in tm.route_top_k(feed, 4).collect()}
    assert set(got) == {f"busy{i}" for i in range(4)}
    assert all(abs(n - 10_000) <= 0.001 * 70_000 for n in got.values())


def test_reports_over_stored_feed_skip_the_dedupe_shuffle(spark, odd_dir, scratch_dir):
    from fleetlake.sources.parquet import read_table
    from fleetlake.workspace import unique_name
    feed = read_table(spark, odd_dir, "truck_events")
    stored = tm.store_distinct_feed(feed, unique_name("events"), scratch_dir + "/events", 8)
    for report in (tm.daily_events_per_driver, tm.hourly_profile, tm.route_abnormal_shares):
        a = sorted(tuple(r) for r in report(stored).collect())
        b = sorted(tuple(r) for r in report(feed).collect())
        assert a == b
    plan = tm.distinct_events(stored, "driverId")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_map_cells_follow_exact_decimals(spark):
    places = {"40.3": "40.3", "-96.05": None, "-6.05": "-6.1", "-0": "0.0", "0": "0.0", "-0.000000000000000000000001": "-0.1",
              "90": "90.0", "90.000000000000000000000000000001": None, "007.99": "7.9", "-90.0": "-90.0", "1.": None, ".5": None,
              "+1": None, "1e1": None, " 1": None, "": None, None: None, "99999999999999999999999999999999999999999": None}
    feed = _feed(spark, [{"CorrelationId": str(i), "latitude": p, "longitude": "180.0"} for i, p in enumerate(places)])
    got = sorted(str(r.cell_latitude) for r in tm.events_per_map_cell(feed).collect())
    assert got == sorted({p for p in places.values() if p})
    assert tm.events_per_map_cell(feed).agg(F.sum("events")).first()[0] == len([p for p in places.values() if p])
