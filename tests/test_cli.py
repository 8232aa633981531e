"""The command-line runner."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from fleetlake import cli
from fleetlake.sources.parquet import read_table


def test_runs_a_job_and_writes_parquet(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "totals")
    cli.run(spark, "driver_totals", small_dir, out)
    written = spark.read.parquet(out)
    assert written.columns == ["driverId", "name", "total_hours", "total_miles"]
    assert written.count() == cli.JOBS["driver_totals"](spark, small_dir).count()


def test_unknown_job_is_refused(spark, small_dir, scratch_dir):
    with pytest.raises(SystemExit):
        cli.run(spark, "no_such_job", small_dir, os.path.join(scratch_dir, "x"))


def test_command_line_arguments(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "rows")
    cli.main(["row_count", small_dir, out])
    assert [r.n for r in spark.read.parquet(out).collect()] == [
        cli.JOBS["row_count"](spark, small_dir).first().n]
    cli.main(["row_count", small_dir, out, "--mode", "overwrite"])
    assert spark.read.parquet(out).count() == 1


def test_load_jobs_read_csv_folders(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "csv")
    for name in ("drivers", "timesheets", "truck_events", "dangerous_driving", "extra_driving"):
        read_table(spark, small_dir, name).write.csv(
            f"{folder}/{name}.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    for from_csv, from_parquet in (("warehouse_load_from_csv", "warehouse_load_and_report"),
                                   ("event_load_from_csv", "event_keyed_load_and_search")):
        out = os.path.join(scratch_dir, from_csv)
        cli.main([from_csv, folder, out])
        assert Counter(spark.read.parquet(out).collect()) == Counter(cli.JOBS[from_parquet](spark, small_dir).collect())
