"""Bucketed order operators against a plain Python model."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.functions.time import hour_number
from fleetlake.operators.sequence import previous_in_order, sessions

T0 = dt.datetime(2026, 1, 1)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=600)),
    min_size=1, max_size=40,
)


def _frame(spark, rows):
    data = [(k, T0 + dt.timedelta(minutes=7 * m)) for k, m in rows]
    return spark.createDataFrame(data, "k string, ts timestamp_ntz")


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy)
def test_previous_in_order_matches_model(spark, rows):
    df = _frame(spark, rows)
    def key(x):
        return x[0], x[1], x[2] or dt.datetime.min

    got = sorted(((r.k, r.ts, r.prev_ts) for r in
                  previous_in_order(df, ["k"], "ts", hour_number("ts")).collect()), key=key)
    expected = []
    for k in {k for k, _ in rows}:
        times = sorted(T0 + dt.timedelta(minutes=7 * m) for kk, m in rows if kk == k)
        for i, t in enumerate(times):
            expected.append((k, t, times[i - 1] if i else None))
    assert got == sorted(expected, key=key)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy, st.sampled_from([0, 600, 1800, 3600]))
def test_sessions_match_model(spark, rows, gap):
    df = _frame(spark, rows)
    got = sorted((r.k, r.ts, r.session_start) for r in
                 sessions(df, ["k"], "ts", gap, hour_number("ts")).collect())
    expected = []
    for k in {k for k, _ in rows}:
        times = sorted(T0 + dt.timedelta(minutes=7 * m) for kk, m in rows if kk == k)
        start = None
        for i, t in enumerate(times):
            if i == 0 or (t - times[i - 1]).total_seconds() > gap:
                start = t
            expected.append((k, t, start))
    assert got == sorted(expected)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=50)), min_size=1,
                max_size=40),
       st.integers(min_value=1, max_value=7))
def test_running_max_before_matches_model(spark, values, block_rows):
    from fleetlake.operators.sequence import running_max_before
    data = [("f1" if i < len(values) // 2 else "f2", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "file string, row long, v long")
    got = {r.row: r.max_before for r in
           running_max_before(df, ["file", "row"], "v", block_rows=block_rows).collect()}
    best = None
    for _, i, v in data:
        assert got[i] == best
        if v is not None and (best is None or v > best):
            best = v
