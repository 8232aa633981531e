"""Overlapping shifts and close trucks against SQL that compares all pairs."""

from __future__ import annotations

import pytest

from fleetlake.functions.geo import degrees
from fleetlake.plans import encounters
from fleetlake.schemas import TRUCK_EVENT_COLUMNS
from tests.oracle import assert_same


@pytest.mark.parametrize("query,sql", [
    (encounters.truck_shift_overlaps, encounters.TRUCK_SHIFT_OVERLAPS_SQL),
    (encounters.close_encounters, encounters.CLOSE_ENCOUNTERS_SQL),
], ids=["shifts", "encounters"])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def feed(spark, rows):
    full = [tuple({"CorrelationId": str(i), **r}.get(c) for c in TRUCK_EVENT_COLUMNS) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in TRUCK_EVENT_COLUMNS))


def test_shifts_over_several_days_overlap_once(spark):
    rows = [{"truckId": "t", "driverId": "a", "eventTime": f"2026-01-0{d} {h:02}:00:00.000"} for d in range(1, 6) for h in (0, 8, 16)]
    rows += [{"truckId": "t", "driverId": "b", "eventTime": f"2026-01-0{d} {h:02}:00:00.000"} for d in (3, 4) for h in (0, 8, 16)]
    rows += [{"truckId": "t", "driverId": "c", "eventTime": "2026-01-05 16:00:00.000"},
             {"truckId": "u", "driverId": "d", "eventTime": "2026-01-05 16:00:00.000"}]
    got = {(r.driver_a, r.driver_b): r.overlap_seconds for r in encounters.overlapping_shifts(feed(spark, rows)).collect()}
    assert got == {("a", "b"): 40 * 3600.0, ("a", "c"): 0.0}


def test_encounters_at_poles_and_date_line(spark):
    at = lambda truck, lat, lon, minute: {"truckId": truck, "latitude": lat, "longitude": lon,
                                          "eventTime": f"2026-01-01 10:{minute:02}:00.000"}
    rows = [at("a", "0.001", "180", 0), at("b", "0.001", "-179.995", 5), at("c", "0.001", "-179.99", 5),
            at("d", "0.001", "180", 6), at("n1", "89.999", "0", 0), at("n2", "89.999", "179", 0), at("n3", "90", "55.5", 1),
            at("z1", "0", "0", 0), at("z2", "-0.0", "0", 0), at("y1", "91", "0", 0), at("y2", "91", "0", 0)]
    got = {(r.truck_a, r.truck_b): (r.encounters, round(r.closest_km, 3)) for r in encounters.trucks_nearby(feed(spark, rows)).collect()}
    assert got == {("a", "b"): (1, 0.556), ("b", "c"): (1, 0.556), ("b", "d"): (1, 0.556), ("n1", "n2"): (1, 0.222),
                   ("n1", "n3"): (1, 0.111), ("n2", "n3"): (1, 0.111)}


def test_positions_are_parsed_before_they_are_compared(spark, small_dir):
    plan = encounters.close_encounters(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "RLIKE" not in plan and "FileScan" not in plan


def test_coordinates_at_the_limit(spark):
    texts = ["90", "-090.000", "90.00000000000000000001", "89.99999999999999999999", "91", "1.", ".5", "+1", "1e1", "", None, "12.5\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(degrees("c", 90)).collect()
    assert [r[0] for r in rows] == [90.0, -90.0, None, 90.0] + [None] * 8
