"""Reports kept current after late arrivals, against SQL over all events at once."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetlake.plans import upkeep
from fleetlake.schemas import TRUCK_EVENT_COLUMNS
from fleetlake.sources.parquet import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(upkeep.late_event_backfill(spark, data_dir), upkeep.LATE_EVENT_BACKFILL_SQL, data_dir) > 100


def test_repeating_changes_nothing_and_other_dates_stay(spark, small_dir):
    feed, late = read_table(spark, small_dir, "truck_events"), read_table(spark, small_dir, "late_truck_events")
    stored = upkeep.create_reports(spark, feed)
    files = set(upkeep.stored_reports(spark, stored).inputFiles())
    dates = upkeep.backfill(spark, stored, late)
    kept = files & set(upkeep.stored_reports(spark, stored).inputFiles())
    assert 0 < len(dates) < 40 and kept and not [f for f in kept if any(f"event_date={d}" in f for d in dates)]
    once = sorted(map(str, upkeep.stored_reports(spark, stored).collect()))
    assert upkeep.backfill(spark, stored, late) == []
    assert sorted(map(str, upkeep.stored_reports(spark, stored).collect())) == once


def test_known_ids_are_ignored_even_without_a_time(spark):
    def rows(*events):
        full = [tuple({"CorrelationId": i, "eventTime": t, "eventType": k}.get(c) for c in TRUCK_EVENT_COLUMNS) for i, t, k in events]
        return spark.createDataFrame(full, ", ".join(f"{c} string" for c in TRUCK_EVENT_COLUMNS))

    stored = upkeep.create_reports(spark, rows(("1", "2026-01-01 10:00:00.000", "Normal"), ("2", None, "Normal")))
    late = rows(("1", "2026-01-02 10:00:00.000", "x"), ("2", "2026-01-02 10:00:00.000", "x"), ("3", "soon", "x"),
                ("4", "2026-01-01 10:59:59.999", None), ("4", "2026-01-01 10:59:59.999", None))
    assert upkeep.backfill(spark, stored, late) == [dt.date(2026, 1, 1)]
    day, hour = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 10)
    assert {tuple(r) for r in upkeep.stored_reports(spark, stored).collect()} == {
        ("day", day, "normal", 1, True), ("day", day, None, 1, True), ("hour", hour, "normal", 1, True), ("hour", hour, None, 1, True)}
    assert upkeep.backfill(spark, stored, late) == []
