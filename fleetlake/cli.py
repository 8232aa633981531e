"""Run one fleet job and write its result as Parquet.

    spark-submit fleetlake/cli.py JOB DATA_DIR OUTPUT [--mode overwrite]

``DATA_DIR`` holds the fleet tables as ``<name>.parquet`` (for the jobs named
``..._from_csv``: as ``<name>.csv`` with a header line); ``OUTPUT`` is the
folder for the result.  Jobs that write tables of their own put them below
the session's ``spark.checkpoint.dir``, which must name shared storage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans import (
    encounters, incidents, jobs, keyed_events, loading, models, payroll, quality, routes, sessions, telematics,
    timesheets, upkeep,
)
from fleetlake.streaming import jobs as streaming

# Jobs over a data folder, by name.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "driver_timesheet_report": timesheets.driver_timesheet_report,
    "inner_join": timesheets.roster_timesheet_join,
    "driver_totals": timesheets.driver_totals,
    "driver_weekly_hours": timesheets.driver_weekly_hours,
    "weekly_fleet_totals": timesheets.weekly_fleet_totals,
    "top_drivers_by_miles": timesheets.top_drivers_by_miles,
    "drivers_without_timesheets": timesheets.drivers_without_timesheets,
    "timesheets_without_driver": timesheets.timesheets_without_driver,
    "wage_plan_totals": timesheets.wage_plan_totals,
    "timesheet_conflicts": timesheets.timesheet_conflicts,
    "driver_key_conflicts": timesheets.driver_key_conflicts,
    "approx_hours_quantiles": timesheets.approx_hours_quantiles,
    "events_per_driver_day": telematics.events_per_driver_day,
    "event_type_daily_counts": telematics.event_type_daily_counts,
    "events_by_hour_of_day": telematics.events_by_hour_of_day,
    "abnormal_events_by_route": telematics.abnormal_events_by_route,
    "city_event_counts": telematics.city_event_counts,
    "route_heavy_hitters": telematics.route_heavy_hitters,
    "approx_route_top_k": telematics.approx_route_top_k,
    "approx_distinct_drivers_per_route": telematics.approx_distinct_drivers_per_route,
    "latest_event_per_truck": telematics.latest_event_per_truck,
    "event_gaps_per_truck": telematics.event_gaps_per_truck,
    "driver_first_last_event": telematics.driver_first_last_event,
    "driver_abnormal_ranking": telematics.driver_abnormal_ranking,
    "driver_week_activity": telematics.driver_week_activity,
    "uncertified_driver_events": telematics.uncertified_driver_events,
    "event_name_mismatch": telematics.event_name_mismatch,
    "late_event_report": telematics.late_event_report,
    "column_families": keyed_events.column_families,
    "keyed_scan": keyed_events.keyed_scan,
    "preview": keyed_events.preview_events,
    "drop_column": keyed_events.drop_route_name,
    "set_constant": keyed_events.constant_route_name,
    "filter_expr": keyed_events.numeric_key_filter,
    "key_lookup": keyed_events.key_lookup,
    "route_search": keyed_events.route_search,
    "route_endpoint_report": keyed_events.route_endpoint_report,
    "keyed_create": keyed_events.keyed_create,
    "keyed_upsert": keyed_events.keyed_upsert,
    "keyed_snapshot_diff": keyed_events.keyed_snapshot_diff,
    "rekey_insert": keyed_events.rekey_insert,
    "update_by_key": keyed_events.update_route,
    "assign_next_keys": keyed_events.assign_next_keys,
    "extra_events_with_next_keys": keyed_events.extra_events_with_next_keys,
    "batch_route_updates": keyed_events.batch_route_updates,
    "reroute_audit": keyed_events.reroute_audit,
    "table_scan": loading.table_scan,
    "view_sql": loading.view_sql,
    "row_count": loading.count_rows,
    "select_columns": loading.roster_names,
    "filter_contains": loading.locations_containing,
    "parquet_append": loading.parquet_append,
    "create_database": loading.create_database,
    "create_external_table": loading.create_external_table,
    "create_located_table": loading.create_located_table,
    "rerunnable_load": loading.rerunnable_load,
    "truck_event_load_by_date": loading.truck_event_load_by_date,
    "truck_event_validation": quality.truck_event_validation,
    "truck_event_dedup": quality.truck_event_dedup,
    "timesheet_validation": quality.timesheet_validation,
    "driver_roster_validation": quality.driver_roster_validation,
    "driver_roster_upsert": quality.driver_roster_upsert,
    "dangerous_event_driver_report": quality.dangerous_event_driver_report,
    "warehouse_load_and_report": jobs.warehouse_load_and_report,
    "event_keyed_load_and_search": jobs.event_keyed_load_and_search,
    "warehouse_load_from_csv": jobs.warehouse_load_from_csv,
    "event_load_from_csv": jobs.event_load_from_csv,
    "fleet_entry": jobs.fleet_entry,
    "streaming_truck_event_ingest": streaming.streaming_truck_event_ingest,
    "streaming_hourly_event_counts": streaming.streaming_hourly_event_counts,
    "streaming_driver_sessions": streaming.streaming_driver_sessions,
    "streaming_keyed_upsert": streaming.streaming_keyed_upsert,
    "route_city_components": routes.route_city_components,
    "abnormal_event_classifier": models.abnormal_event_classifier,
    "driver_risk_clusters": models.driver_risk_clusters,
    "driver_sessions": sessions.driver_sessions,
    "driver_driving_hours": sessions.driver_driving_hours,
    "truck_sharing_report": telematics.truck_sharing_report,
    "incident_context": incidents.incident_context,
    "abnormal_event_patterns": incidents.abnormal_event_patterns,
    "keyed_table_history": keyed_events.keyed_table_history,
    "late_event_backfill": upkeep.late_event_backfill,
    "payroll_basis": payroll.payroll_basis,
    "truck_shift_overlaps": encounters.truck_shift_overlaps,
    "close_encounters": encounters.close_encounters,
    "abnormal_event_map": telematics.abnormal_event_map,
    "route_hops": routes.route_hops,
    "fleet_report_from_csv": jobs.fleet_report_from_csv,
}


def run(spark: SparkSession, job: str, data_dir: str, output: str, mode: str = "errorifexists") -> None:
    """Run ``job`` over ``data_dir`` and write its result to ``output`` as Parquet."""
    if job not in JOBS:
        raise SystemExit(f"unknown job {job!r}; known: {', '.join(sorted(JOBS))}")
    JOBS[job](spark, data_dir).write.mode(mode).parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one fleet job and write its result.")
    parser.add_argument("job", help="job name, e.g. driver_totals")
    parser.add_argument("data_dir", help="folder holding <table>.parquet (or .csv) inputs")
    parser.add_argument("output", help="folder for the Parquet result")
    parser.add_argument("--mode", default="errorifexists",
                        choices=["errorifexists", "overwrite", "append", "ignore"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleetlake-{args.job}").getOrCreate()
    run(spark, args.job, args.data_dir, args.output, args.mode)


if __name__ == "__main__":
    main()
