"""Roster and timesheet reports against their SQL statements of the result."""

from __future__ import annotations

import pytest

from fleetlake.plans import timesheets as ts
from tests.oracle import assert_same

CASES = [
    (ts.driver_timesheet_report, ts.DRIVER_TIMESHEET_REPORT_SQL),
    (ts.roster_timesheet_join, ts.INNER_JOIN_SQL),
    (ts.driver_totals, ts.DRIVER_TOTALS_SQL),
    (ts.driver_weekly_hours, ts.DRIVER_WEEKLY_HOURS_SQL),
    (ts.weekly_fleet_totals, ts.WEEKLY_FLEET_TOTALS_SQL),
    (ts.top_drivers_by_miles, ts.TOP_DRIVERS_BY_MILES_SQL),
    (ts.drivers_without_timesheets, ts.DRIVERS_WITHOUT_TIMESHEETS_SQL),
    (ts.timesheets_without_driver, ts.TIMESHEETS_WITHOUT_DRIVER_SQL),
    (ts.wage_plan_totals, ts.WAGE_PLAN_TOTALS_SQL),
    (ts.timesheet_conflicts, ts.TIMESHEET_CONFLICTS_SQL),
    (ts.driver_key_conflicts, ts.DRIVER_KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_join_multiplies_repeated_keys(spark):
    drivers = spark.createDataFrame(
        [("1", "A"), ("1", "A"), ("2", "B"), (None, "N")], "driverId string, name string"
    )
    sheets = spark.createDataFrame(
        [("1", "1", "8", "100"), ("1", "2", "8", "100"), (" 2", "1", "5", "5"),
         (None, "1", "1", "1")],
        "driverId string, week string, hours_logged string, miles_logged string",
    )
    out = ts.report_driver_timesheets(drivers, sheets).collect()
    assert len(out) == 4
    assert {r.driverId for r in out} == {"1"}


def test_totals_skip_unreadable_measures(spark):
    drivers = spark.createDataFrame([("1", "A")], "driverId string, name string")
    sheets = spark.createDataFrame(
        [("1", "1", " 40 ", "n/a"), ("1", "2", "4O", "1,250"), ("1", "3", "-2", None)],
        "driverId string, week string, hours_logged string, miles_logged string",
    )
    (row,) = ts.totals_per_driver(drivers, sheets).collect()
    assert (row.total_hours, row.total_miles) == (38, None)


def test_quantiles_within_rank_error(spark, mid_dir):
    from tests.oracle import duck_rows
    out = {r.p: r.hours for r in ts.approx_hours_quantiles(spark, mid_dir).collect()}
    _, rows = duck_rows(
        "SELECT TRY_CAST(trim(hours_logged) AS BIGINT) FROM (SELECT DISTINCT * FROM timesheets) "
        "WHERE regexp_full_match(trim(hours_logged), '[0-9]+')", mid_dir)
    values = sorted(r[0] for r in rows)
    n = len(values)
    for p in (0.5, 0.9, 0.99):
        h = out[p]
        assert h in set(values)
        below = sum(1 for v in values if v < h)
        at_most = sum(1 for v in values if v <= h)
        assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n
