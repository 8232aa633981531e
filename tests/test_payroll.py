"""Pay units against SQL, and the reasons for rows held back."""

from __future__ import annotations

import pytest

from fleetlake.plans import payroll
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(payroll.payroll_basis(spark, data_dir), payroll.PAYROLL_BASIS_SQL, data_dir) > 10


def test_one_bad_row_holds_back_its_week(spark, scratch_dir):
    drivers = spark.createDataFrame([
        ("1", "hours"), ("1", " Hours "), ("1", None), ("2", "miles"), ("3", "miles"), ("3", "hours"), ("4", None), ("5", "days"),
    ], "driverId string, wage_plan string")
    sheets = [
        ("1", "07", "40", "x"), ("1", "7", " 040", None), ("1", "8", "40", "1"), ("1", "8", "41", "1"),
        ("1", "9", "40", "1"), ("1", "9", "n/a", "1"), ("1", "54", "40", "1"), ("1", None, "40", "1"),
        ("2", "1", "40", "0"), ("2", "2", "40", "1" * 19), ("3", "1", "1", "1"), ("4", "1", "1", "1"), ("5", "1", "1", "1"),
        ("6", "1", "1", "1"), (" 1", "7", "40", "1")]
    rows = spark.createDataFrame(sheets, "driverId string, week string, hours_logged string, miles_logged string")
    payable, held = payroll.weekly_pay_units(drivers, rows, f"{scratch_dir}/held")
    assert sorted(map(tuple, payable.collect())) == [("1", 7, "hours", 40), ("2", 1, "miles", 0)]
    assert sorted((r.driverId, r.week or "", r.reason) for r in held.collect()) == [
        (" 1", "7", "wage_plan"), ("1", "", "week"), ("1", "54", "week"), ("1", "8", "conflict"), ("1", "8", "conflict"),
        ("1", "9", "number"), ("1", "9", "number"), ("2", "2", "number"), ("3", "1", "wage_plan"), ("4", "1", "wage_plan"),
        ("5", "1", "wage_plan"), ("6", "1", "wage_plan")]
