"""The events before incidents, against SQL and by brute force."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from fleetlake.plans import incidents
from fleetlake.schemas import KEYED_EVENT_COLUMNS, TRUCK_EVENT_COLUMNS
from tests.oracle import assert_same, duck_rows


def table(spark, columns, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_context_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(incidents.incident_context(spark, data_dir), incidents.INCIDENT_CONTEXT_SQL, data_dir) > 10


def test_latest_event_across_days_and_ties(spark):
    event = lambda i, truck, time, kind="x": {"CorrelationId": i, "truckId": truck, "eventTime": time, "eventType": kind}
    feed = table(spark, TRUCK_EVENT_COLUMNS, [
        event("1", "7", "2026-01-01 10:00:00.000"), event("1", "7", "2026-01-01 10:00:00.000"),
        event("2", "7", "2026-03-01 10:00:00.000"), event("10", "7", "2026-03-01 10:00:00.000", None),
        event("3", None, "2026-03-01 10:00:00.000"), event("4", "8", None), event("5", "7", "2026-03-01 10:00:00.001")])
    incident = lambda i, truck, time: {"eventId": i, "truckId": truck, "eventTime": time, "eventType": " ABNORMAL"}
    keyed = table(spark, KEYED_EVENT_COLUMNS, [
        incident("a", "7", "2026-03-01 10:00:00.000"), incident("b", "7", "2026-02-01 10:00:00.500"),
        incident("c", "7", "2025-12-01 10:00:00.000"), incident("d", "8", "2026-03-01 10:00:00.000"),
        incident("e", None, "2026-03-01 10:00:00.000"), incident("f", "7", "never")])
    got = {r.eventId: (r.previous_id, r.seconds_between) for r in incidents.events_before_incidents(keyed, feed).collect()}
    assert got == {"a": ("2", 0.0), "b": ("1", 31 * 86400 + 0.5), "c": (None, None), "d": (None, None)}


def brute_force_patterns(rows):
    """Patterns and counts from (driver, time, id, type), by going through each driver's events."""
    drivers = defaultdict(list)
    for driver, time, event, kind in sorted(rows, key=lambda r: (r[1], r[2])):
        drivers[driver].append(kind)
    counts, totals = {True: Counter(), False: Counter()}, Counter()
    for kinds in drivers.values():
        for i, kind in enumerate(kinds):
            totals[kind != "normal"] += 1
            before = kinds[max(0, i - 5):i]
            counts[kind != "normal"].update({p for n in range(1, 6) for p in itertools.combinations(before, n)})
    return {p: (n, n / totals[True], counts[False][p] / totals[False] if totals[False] else None)
            for p, n in counts[True].items() if 100 * n >= totals[True]}


def patterns(df):
    return {tuple(r.pattern): (r.abnormal_events, r.abnormal_share, r.normal_share) for r in df.collect()}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_patterns_equal_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = duck_rows(incidents.DISTINCT_EVENTS_CTE + """
        SELECT driverId, ts, CorrelationId, lower(trim(eventType)) FROM t WHERE ts IS NOT NULL AND eventType IS NOT NULL
    """, data_dir)
    got = patterns(incidents.abnormal_event_patterns(spark, data_dir))
    assert got == brute_force_patterns(rows) and len(got) > 20


def test_patterns_without_normal_or_any_events(spark):
    rows = [{"CorrelationId": str(i), "driverId": "d", "eventTime": f"2026-01-0{i} 00:00:00.000", "eventType": "Overspeed"}
            for i in range(1, 9)]
    got = patterns(incidents.patterns_before_abnormal(table(spark, TRUCK_EVENT_COLUMNS, rows)))
    assert got == {("overspeed",) * n: (8 - n, (8 - n) / 8, None) for n in range(1, 6)}
    assert patterns(incidents.patterns_before_abnormal(table(spark, TRUCK_EVENT_COLUMNS, []))) == {}


def test_feed_is_scanned_once(spark, small_dir):
    plan = incidents.incident_context(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
