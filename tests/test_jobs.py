"""End-to-end jobs: warehouse load and report, keyed event job, entry point."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlake.plans import jobs
from fleetlake.schemas import DRIVER_COLUMNS, KEYED_EVENT_COLUMNS, TIMESHEET_COLUMNS, TRUCK_EVENT_COLUMNS
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_warehouse_job(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.warehouse_load_and_report(spark, data_dir),
                jobs.WAREHOUSE_LOAD_AND_REPORT_SQL, data_dir)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_event_job_and_entry(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(jobs.event_keyed_load_and_search(spark, data_dir),
                jobs.EVENT_KEYED_LOAD_AND_SEARCH_SQL, data_dir)
    assert_same(jobs.fleet_entry(spark, data_dir), jobs.EVENT_KEYED_LOAD_AND_SEARCH_SQL, data_dir)


def test_second_warehouse_run_doubles_rows(spark, small_dir):
    from fleetlake.sources.parquet import read_table
    wh = jobs.new_warehouse(spark)
    sources = [read_table(spark, small_dir, t) for t in ("drivers", "timesheets", "truck_events")]
    first = jobs.warehouse_job(spark, wh, *sources).count()
    second = jobs.warehouse_job(spark, wh, *sources).count()
    assert second == 4 * first
    assert spark.table(wh.truck_events).count() == 2 * sources[2].count()


def test_event_job_is_skipped_when_warehouse_fails(spark, small_dir):
    from fleetlake.sources.parquet import read_table
    wh = jobs.new_warehouse(spark)
    drivers = read_table(spark, small_dir, "drivers").withColumn("unexpected", F.lit("x"))
    before = {t.name for t in spark.catalog.listTables()}
    with pytest.raises(ValueError, match="not declared"):
        jobs.fleet_job(spark, wh, drivers, read_table(spark, small_dir, "timesheets"),
                       read_table(spark, small_dir, "truck_events"),
                       read_table(spark, small_dir, "dangerous_driving"),
                       read_table(spark, small_dir, "extra_driving"), "A to B", "A")
    after = {t.name for t in spark.catalog.listTables()}
    assert not [n for n in after - before if n.startswith("dangerous_driving")]


def write_csv(path, columns, rows):
    def field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    with open(path, "w", newline="") as out:
        out.write("".join(",".join(map(field, row)) + "\n" for row in [columns, *rows]))


def test_both_jobs_from_csv_files(spark, scratch_dir):
    # Made-up values with everything that CSV files have to quote.
    hard = ['a, b', 'say "hi"', "two\nlines", "two\r\nlines", "a\rb", "  spaces  ", "back\\slash", '"', "é\u00a0ü", None]
    route = "Los Angeles to Here,\nThere"
    files = {
        "drivers": ([c.replace("_", "-") for c in DRIVER_COLUMNS], [(str(i), v, None, v, "Y", "hours") for i, v in enumerate(hard)]),
        "timesheets": ([c.replace("_", "-") for c in TIMESHEET_COLUMNS], [(str(i), "1", v, "") for i, v in enumerate(hard)]),
        "truck_events": (TRUCK_EVENT_COLUMNS, [["x"] * 12]),
        "dangerous_driving": (KEYED_EVENT_COLUMNS, [("1", *["x"] * 7, route, None), ("2", *["x"] * 9)]),
    }
    for name, (columns, rows) in files.items():
        write_csv(f"{scratch_dir}/{name}.csv", columns, rows)
    before = spark.catalog.listDatabases()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.fleet_jobs_from_csv(spark, scratch_dir, "A to B", "Los", f"{scratch_dir}/none")
    assert spark.catalog.listDatabases() == before
    write_csv(f"{scratch_dir}/extra_driving.csv", KEYED_EVENT_COLUMNS, [("1", *["y"] * 9)])
    report = jobs.fleet_jobs_from_csv(spark, scratch_dir, "Los Lobos to B", "Los", f"{scratch_dir}/found")
    assert sorted(map(tuple, report.collect())) == [(str(i), v, v, None) for i, v in enumerate(hard)]
    found = spark.read.parquet(f"{scratch_dir}/found").collect()
    assert sorted((r.eventId, r.routeName) for r in found) == [("1", route), ("3", "Los Lobos to B")]
