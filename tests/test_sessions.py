"""Batch driving sessions and recorded driving time."""

from __future__ import annotations

import pytest

from fleetlake.plans import sessions as se
from fleetlake.schemas import TRUCK_EVENT_COLUMNS
from tests.oracle import assert_same


@pytest.mark.parametrize("query,sql", [
    (se.driver_sessions, se.DRIVER_SESSIONS_SQL),
    (se.driver_driving_hours, se.DRIVER_DRIVING_HOURS_SQL),
], ids=["sessions", "driving_hours"])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_sessions_across_hours_and_ties(spark):
    times = ["2026-01-01 09:50:00.000", "2026-01-01 10:20:00.000", "2026-01-01 10:20:00.000",
             "2026-01-01 10:50:00.001", "2026-01-01 13:00:00.000", "2026-01-01 13:00:00.000",
             "2026-01-02 00:10:00.000"]
    rows = [dict.fromkeys(TRUCK_EVENT_COLUMNS) | {"CorrelationId": str(i), "driverId": "d",
                                                   "eventTime": t} for i, t in enumerate(times)]
    feed = spark.createDataFrame([tuple(r[c] for c in TRUCK_EVENT_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in TRUCK_EVENT_COLUMNS))
    got = sorted((str(r.session_start), str(r.session_end), r.events)
                 for r in se.sessions_per_driver(feed).collect())
    assert got == [("2026-01-01 09:50:00", "2026-01-01 10:20:00", 3),
                   ("2026-01-01 10:50:00.001000", "2026-01-01 10:50:00.001000", 1),
                   ("2026-01-01 13:00:00", "2026-01-01 13:00:00", 2),
                   ("2026-01-02 00:10:00", "2026-01-02 00:10:00", 1)]
