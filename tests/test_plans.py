"""Physical plans: pruning, pushdown, no Python in hot paths, no hot-key windows."""

from __future__ import annotations

import re

import pytest

from fleetlake.operators import keyed
from fleetlake.plans import keyed_events as ke
from fleetlake.plans import loading, sessions, telematics, timesheets


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_report_reads_only_needed_columns(spark, small_dir):
    plan = _plan(timesheets.driver_timesheet_report(spark, small_dir))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<driverId:string,name:string>",
                       "struct<driverId:string,hours_logged:string,miles_logged:string>"}


def test_lookup_and_contains_are_pushed_to_the_scan(spark, small_dir):
    given = _plan(ke.key_lookup(spark, small_dir))
    assert "EqualTo(eventId,4)" in given and "dangerous_driving.parquet" in given
    lookup = _plan(keyed.lookup(spark, ke.load_events(spark, small_dir), "4"))
    assert "PushedFilters: [IsNotNull(eventId), EqualTo(eventId,4)]" in lookup
    assert re.search(r"PartitionFilters: \[isnotnull\(_bucket#\d+\), \(_bucket#\d+ = \d+\)\]", lookup)
    contains = _plan(loading.locations_containing(spark, small_dir))
    assert "StringContains(location,#1)" in contains


@pytest.mark.parametrize("query", [
    telematics.events_per_driver_day, telematics.event_gaps_per_truck,
    telematics.late_event_report, telematics.latest_event_per_truck,
    timesheets.driver_totals, ke.route_endpoint_report, sessions.driver_sessions,
], ids=lambda q: q.__name__)
def test_no_python_in_hot_paths(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("query", [telematics.event_gaps_per_truck, sessions.driver_sessions],
                         ids=lambda q: q.__name__)
def test_order_windows_are_bucketed(spark, small_dir, query):
    df = query(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for partition, order in windows:
        keys = [k.strip() for k in partition.split(",") if k.strip()]
        if any("_bucket" in k for k in keys):
            continue
        # A window partitioned by the driver or truck id alone may only run
        # over the per-bucket summary (ordered by bucket), never over events.
        assert order.strip().startswith("_bucket"), (partition, order)
    assert any("_bucket" in partition for partition, _ in windows)
