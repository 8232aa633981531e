"""Validation, quarantine and roster jobs."""

from __future__ import annotations

import unicodedata

import pytest

from fleetlake.plans import quality as qa
from tests.oracle import assert_same

CASES = [
    (qa.truck_event_validation, qa.TRUCK_EVENT_VALIDATION_SQL),
    (qa.truck_event_dedup, qa.TRUCK_EVENT_DEDUP_SQL),
    (qa.timesheet_validation, qa.TIMESHEET_VALIDATION_SQL),
    (qa.driver_roster_validation, qa.DRIVER_ROSTER_VALIDATION_SQL),
    (qa.dangerous_event_driver_report, qa.DANGEROUS_EVENT_DRIVER_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_quarantine_keeps_raw_text_and_reasons(spark, scratch_dir):
    rows = spark.createDataFrame(
        [("1", "07", "40", "100"), ("1", "54", "4O", "1,250"), ("2", None, "1", "1"),
         ("3", " 9 ", " 8 ", "0")],
        "driverId string, week string, hours_logged string, miles_logged string")
    valid, bad = qa.validate_timesheets(rows, scratch_dir + "/out")
    assert sorted(tuple(r) for r in valid.collect()) == [("1", 7, 40, 100), ("3", 9, 8, 0)]
    got = {r.driverId: (r.week, list(r.reasons)) for r in bad.collect()}
    assert got == {"1": ("54", ["week", "hours_logged", "miles_logged"]), "2": (None, ["week"])}


def test_roster_names_are_composed_and_spaced(spark, scratch_dir):
    # Made-up roster rows for the test.
    decomposed = unicodedata.normalize("NFD", "  Zoë   Brontë-Smith ")
    rows = spark.createDataFrame(
        [("1", decomposed, "912-34-5678", "x", " y", "Hours"),
         ("2", "A B", "91234567", "x", "Y", "miles"),
         ("3", "C", None, None, None, None)],
        "driverId string, name string, ssn string, location string, certified string, "
        "wage_plan string")
    valid, bad = qa.validate_roster(rows, scratch_dir + "/out")
    got = {r.driverId: tuple(r) for r in valid.collect()}
    assert got["1"] == ("1", "Zoë Brontë-Smith", "912345678", "x", True, "hours")
    assert got["3"] == ("3", "C", None, None, None, None)
    assert [r.driverId for r in bad.collect()] == ["2"]


def test_roster_upsert_keeps_last_delivered_row(spark, mid_dir):
    from fleetlake.sources.parquet import read_in_arrival_order
    got = {r.driverId: tuple(r) for r in qa.driver_roster_upsert(spark, mid_dir).collect()}
    rows = read_in_arrival_order(spark, mid_dir, "drivers").orderBy("_file", "_row").collect()
    expected = {}
    for r in rows:
        expected[r.driverId] = tuple(r[c] for c in
                                     ["driverId", "name", "ssn", "location", "certified", "wage_plan"])
    assert got == expected


def test_empty_delivery_and_trailing_line_break(spark, small_dir, scratch_dir):
    sheets = spark.read.parquet(f"{small_dir}/timesheets.parquet")
    valid, refused = qa.validate_timesheets(sheets.limit(0), f"{scratch_dir}/none")
    assert valid.count() == refused.count() == 0
    one = spark.createDataFrame([("1", "2", "12\n", "3")], sheets.schema)
    assert qa.validate_timesheets(one, f"{scratch_dir}/one")[1].count() == 1
