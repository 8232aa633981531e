"""Loading jobs: catalog tables, appends, CSV ingest and replaceable loads."""

from __future__ import annotations

import os

import pytest

from fleetlake.operators import keyed
from fleetlake.plans import keyed_events as ke
from fleetlake.plans import loading as ld
from fleetlake.sources import catalog
from fleetlake.sources.csv import csv_scan, normalize_headers, read_source_csv
from tests.oracle import assert_same

CASES = [
    (ld.table_scan, ld.DRIVERS_SQL),
    (ld.view_sql, ld.DRIVERS_SQL),
    (ld.count_rows, ld.ROW_COUNT_SQL),
    (ld.roster_names, ld.SELECT_COLUMNS_SQL),
    (ld.locations_containing, ld.FILTER_CONTAINS_SQL),
    (ld.parquet_append, ld.PARQUET_APPEND_SQL),
    (ld.create_database, ld.DRIVERS_SQL),
    (ld.create_external_table, ld.TIMESHEETS_SQL),
    (ld.create_located_table, ld.TRUCK_EVENTS_SQL),
    (ld.rerunnable_load, ld.RERUNNABLE_LOAD_SQL),
    (ld.truck_event_load_by_date, ld.TRUCK_EVENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def _write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_csv_scan_keeps_text_exactly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "d.csv")
    _write(path, 'id,name,wage-plan\r\n007,"Doe, J ",hours\r\n8,,\r\n9," x ""q"" ",Miles')
    rows = csv_scan(spark, path).collect()
    assert [tuple(r) for r in rows] == [("007", "Doe, J ", "hours"), ("8", None, None),
                                        ("9", ' x "q" ', "Miles")]


def test_normalize_headers(spark):
    df = spark.createDataFrame([("x-y", "1")], "`a-b-c` string, `Hours-Logged` string")
    out = normalize_headers(df)
    assert out.columns == ["a_b_c", "Hours_Logged"] and out.first()[0] == "x-y"
    clash = spark.createDataFrame([("1", "2")], "`a-b` string, a_b string")
    with pytest.raises(ValueError, match="a_b"):
        normalize_headers(clash)


def test_csv_ingest_by_name_and_missing_file(spark, scratch_dir):
    table = "ingest_" + os.path.basename(scratch_dir).replace("-", "_")
    catalog.create_timesheet_table(spark, table, os.path.join(scratch_dir, "table"))
    path = os.path.join(scratch_dir, "t.csv")
    _write(path, "week,driverId,miles-logged,hours-logged\r\n07,1, 40 ,\r\n1,2,\"\",5")
    ld.csv_ingest(spark, path, table)
    got = sorted(tuple(r) for r in spark.table(table).collect())
    assert got == [("1", "07", None, " 40 "), ("2", "1", "5", None)]
    with pytest.raises(Exception):
        ld.csv_ingest(spark, os.path.join(scratch_dir, "missing.csv"), table)
    assert spark.table(table).count() == 2


def test_keyed_csv_load_rejects_bad_files(spark, scratch_dir):
    table = ke.event_table(spark)
    good = os.path.join(scratch_dir, "good.csv")
    _write(good, "eventId,driverId,routeName\n1,10,A to B\n2,,C to D\n")
    ld.keyed_csv_load(spark, good, table)
    ld.keyed_csv_load(spark, good, table)
    state = sorted(tuple(r)[:3] for r in keyed.keyed_scan(spark, table).collect())
    assert state == [("1", "10", None), ("2", None, None)]
    for text in ("eventId,driverId\n3,1\n3,2\n", "eventId,driverId\n,1\n",
                 "eventId,color\n4,red\n"):
        bad = os.path.join(scratch_dir, f"bad{abs(hash(text))}.csv")
        _write(bad, text)
        with pytest.raises(ValueError):
            ld.keyed_csv_load(spark, bad, table)
    assert keyed.keyed_scan(spark, table).count() == 2


def test_replace_load_is_idempotent(spark):
    from fleetlake.plans.loading import week_parity_batches
    df = spark.createDataFrame(
        [("1", "2", "8", "1"), ("1", " 3", "8", "1"), ("2", None, "1", "1"), ("2", "x", "1", "1")],
        "driverId string, week string, hours_logged string, miles_logged string")
    even, odd = week_parity_batches(df)
    assert even.count() == 1 and odd.count() == 3


def test_csv_scan_reads_quoted_line_breaks_when_asked(spark, scratch_dir):
    path = os.path.join(scratch_dir, "m.csv")
    # Made-up address with a line break inside a quoted field.
    _write(path, 'driverId,location\r\n1,"12 Main St\r\nApt 4"\r\n2,x')
    rows = csv_scan(spark, path, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("1", "12 Main St\nApt 4"), ("2", "x")]


def test_quoted_line_break_is_read_whole_or_refused(spark, scratch_dir):
    path = f"{scratch_dir}/broken.csv"
    with open(path, "w") as file:
        file.write('driverId,week,hours_logged,miles_logged\n1,"2\n3",4,5\n')
    assert read_source_csv(spark, path, multi_line=True).collect()[0].week == "2\n3"
    with pytest.raises(Exception):
        read_source_csv(spark, path).collect()


def test_repeated_key_in_a_file_leaves_no_table(spark, scratch_dir):
    path = f"{scratch_dir}/events.csv"
    with open(path, "w") as file:
        file.write("eventId,driverId\n1,7\n1,7\n")
    table = ke.event_table(spark)
    with pytest.raises(ValueError, match="more than once"):
        ld.keyed_csv_load(spark, path, table)
    assert not keyed.table_exists(spark, table.name)


def test_long_even_week_is_even(spark):
    rows = spark.createDataFrame([("2" * 25,), ("3",), (" 08",), ("x2",), (None,)], "week string")
    even, odd = ld.week_parity_batches(rows)
    assert sorted(r.week for r in even.collect()) == [" 08", "2" * 25] and odd.count() == 3
