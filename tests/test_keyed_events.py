"""Keyed event table jobs: results against SQL statements, plus upsert laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.operators import keyed
from fleetlake.plans import keyed_events as ke
from fleetlake.schemas import KEYED_EVENT_COLUMNS
from tests.oracle import assert_same

CASES = [
    (ke.keyed_scan, ke.KEYED_TABLE_SQL),
    (ke.preview_events, ke.PREVIEW_SQL),
    (ke.drop_route_name, ke.DROP_COLUMN_SQL),
    (ke.constant_route_name, ke.SET_CONSTANT_SQL),
    (ke.numeric_key_filter, ke.FILTER_EXPR_SQL),
    (ke.key_lookup, ke.KEY_LOOKUP_SQL),
    (ke.route_search, ke.ROUTE_SEARCH_SQL),
    (ke.route_endpoint_report, ke.ROUTE_ENDPOINT_REPORT_SQL),
    (ke.keyed_create, ke.KEYED_TABLE_SQL),
    (ke.keyed_upsert, ke.KEYED_UPSERT_SQL),
    (ke.rekey_insert, ke.REKEY_INSERT_SQL),
    (ke.update_route, ke.UPDATE_BY_KEY_SQL),
    (ke.assign_next_keys, ke.ASSIGN_NEXT_KEYS_SQL),
    (ke.extra_events_with_next_keys, ke.EXTRA_EVENTS_WITH_NEXT_KEYS_SQL),
    (ke.batch_route_updates, ke.BATCH_ROUTE_UPDATES_SQL),
    (ke.reroute_audit, ke.REROUTE_AUDIT_SQL),
    (ke.keyed_snapshot_diff, ke.KEYED_SNAPSHOT_DIFF_SQL),
    (ke.keyed_table_history, ke.KEYED_TABLE_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, query, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), sql, data_dir)


def _rows(spark, rows):
    full = [tuple(r.get(c) for c in KEYED_EVENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in KEYED_EVENT_COLUMNS))


def _state(spark, table):
    return {r.eventId: r.asDict() for r in keyed.keyed_scan(spark, table).collect()}


def test_column_families_round_trip(spark, odd_dir):
    from fleetlake.schemas import EVENT_FAMILIES
    grouped = ke.column_families(spark, odd_dir)
    assert grouped.columns == ["eventId", "driver", "event", "route", "truck"]
    flat = keyed.from_families(grouped, "eventId", EVENT_FAMILIES)
    original = ke.read_events(spark, odd_dir)
    assert flat.columns == original.columns
    assert flat.exceptAll(original).count() == 0 and original.exceptAll(flat).count() == 0
    assert grouped.where("driver IS NULL OR truck IS NULL").count() == 0


def test_filter_expr_compares_numbers_without_errors(spark):
    df = _rows(spark, [{"eventId": k} for k in ["4", "04", "abc", "40", None]])
    got = sorted(r.eventId for r in ke.filter_expr(df, "eventId = 4", integers=["eventId"]).collect())
    assert got == ["04", "4"]


def test_lookup_binds_key_as_value(spark):
    df = _rows(spark, [{"eventId": k} for k in ["4", "04", "abc"]])
    assert [r.eventId for r in keyed.key_lookup(df, "eventId", "4").collect()] == ["4"]
    assert keyed.key_lookup(df, "eventId", "4 or true").count() == 0


@pytest.mark.parametrize("buckets", [0, 4])
def test_upsert_rules(spark, buckets):
    table = ke.event_table(spark, buckets=buckets)
    keyed.upsert(spark, table, _rows(spark, [
        {"eventId": "1", "driverId": "a", "routeName": "P to Q"},
        {"eventId": "2", "driverId": "b", "truckId": "9"},
    ]))
    batch = _rows(spark, [
        {"eventId": "2", "driverId": "c", "truckId": None},
        {"eventId": "3", "driverId": "d"},
    ])
    keyed.upsert(spark, table, batch)
    once = _state(spark, table)
    assert once["2"]["driverId"] == "c" and once["2"]["truckId"] == "9"
    assert once["1"]["routeName"] == "P to Q" and once["3"]["driverId"] == "d"
    keyed.upsert(spark, table, batch)
    keyed.upsert(spark, table, batch.limit(0))
    assert _state(spark, table) == once
    for bad in (
        _rows(spark, [{"eventId": None, "driverId": "x"}]),
        _rows(spark, [{"eventId": "5", "driverId": "x"}, {"eventId": "5", "driverId": "y"}]),
        _rows(spark, [{"eventId": "6"}]).withColumn("color", F.lit("red")),
    ):
        with pytest.raises(ValueError):
            keyed.upsert(spark, table, bad)
    assert _state(spark, table) == once


def test_broadcast_and_shuffle_merges_agree(spark, odd_dir):
    events = ke.read_events(spark, odd_dir)
    from fleetlake.sources.parquet import read_table
    extra = read_table(spark, odd_dir, "extra_driving")
    results = []
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    try:
        for limit, buckets in (("-1", 0), ("100m", 0), ("-1", 8), ("100m", 8)):
            spark.conf.set(threshold, limit)
            table = ke.event_table(spark, buckets=buckets)
            keyed.create_keyed(spark, table, events)
            keyed.upsert(spark, table, extra, on_repeat="reject")
            results.append(sorted(tuple(r) for r in keyed.keyed_scan(spark, table).collect()))
    finally:
        spark.conf.set(threshold, before)
    assert results[0] == results[1] == results[2] == results[3]


def test_buckets_grow_with_the_table():
    assert ke.buckets_for(0) == ke.buckets_for(1000) == ke.LEAST_BUCKETS
    assert ke.buckets_for(100 * ke.EVENTS_PER_BUCKET + 1) == 101


@pytest.mark.parametrize("buckets", [0, 4])
def test_update_unknown_key_changes_nothing(spark, buckets):
    table = ke.event_table(spark, buckets=buckets)
    keyed.upsert(spark, table, _rows(spark, [{"eventId": "1", "routeName": "A to B"}]))
    keyed.update_by_key(spark, table, "01", "routeName", "C to D")
    assert _state(spark, table) == {"1": {c: ("1" if c == "eventId" else "A to B" if c == "routeName" else None)
                                          for c in KEYED_EVENT_COLUMNS}}
    keyed.update_by_key(spark, table, "1", "routeName", None)
    assert _state(spark, table)["1"]["routeName"] is None


def test_rekey_rejects_several_rows_and_taken_keys(spark):
    table = ke.event_table(spark)
    keyed.upsert(spark, table, _rows(spark, [{"eventId": "1"}, {"eventId": "2"}]))
    with pytest.raises(ValueError):
        ke.insert_under_key(spark, table, _rows(spark, [{"eventId": "7"}, {"eventId": "8"}]), "9")
    with pytest.raises(ValueError):
        ke.insert_under_key(spark, table, _rows(spark, [{"eventId": "7"}]), "2")
    assert set(_state(spark, table)) == {"1", "2"}


def test_next_keys_use_numeric_maximum(spark):
    existing = _rows(spark, [{"eventId": "9"}, {"eventId": "10"}, {"eventId": "x99"}])
    incoming = _rows(spark, [{"eventId": "5", "eventTime": "b"}, {"eventId": "6", "eventTime": "a"},
                             {"eventId": "7", "eventTime": None}])
    got = {r.eventTime: r.eventId for r in ke.with_next_keys(existing, incoming).collect()}
    assert got == {None: "11", "a": "12", "b": "13"}
    empty = existing.limit(0)
    assert sorted(r.eventId for r in ke.with_next_keys(empty, incoming).collect()) == ["1", "2", "3"]


def test_numbering_splits_a_hot_group_of_equal_rows(spark):
    from fleetlake.operators.sequence import number_in_order
    df = spark.range(0, 6000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(-1)).alias("v"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        out = number_in_order(df, [F.col("v")], start=0)
        rows = out.collect()
    finally:
        spark.conf.unset(key)
    assert sorted(r.seq for r in rows) == list(range(1, 6001))
    hot = sorted(r.seq for r in rows if r.v == -1)
    assert hot == list(range(1, 4001))
    parts = out.where("v = -1").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1


def test_numbering_spans_partitions(spark):
    from pyspark.sql import functions as F
    from fleetlake.operators.sequence import number_in_order
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    out = number_in_order(df, [F.col("v")], start=100).collect()
    assert sorted((r.v, r.seq) for r in out) == [(v, v + 101) for v in range(5000)]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(st.tuples(st.sampled_from(["1", "2", "3", "10"]),
                                   st.one_of(st.none(), st.sampled_from(["a", "b"]))),
                         min_size=0, max_size=4), min_size=1, max_size=3))
def test_upserts_follow_dictionary_model(spark, batches):
    table = ke.event_table(spark, buckets=len(batches) % 3 * 2)
    model: dict[str, dict] = {}
    for batch in batches:
        dedup = {}
        for k, v in batch:
            dedup.setdefault(k, set()).add(v)
        batch_rows = [{"eventId": k, "driverName": v} for k, vs in dedup.items() for v in vs]
        df = _rows(spark, batch_rows)
        keyed.upsert(spark, table, df, on_repeat="reject")
        for k, vs in dedup.items():
            if len(vs) != 1:
                continue
            (v,) = vs
            row = model.setdefault(k, {c: None for c in KEYED_EVENT_COLUMNS} | {"eventId": k})
            if v is not None:
                row["driverName"] = v
    if not keyed.table_exists(spark, table.name):
        return
    assert _state(spark, table) == model


@pytest.mark.parametrize("buckets", [0, 4])
def test_other_session_opens_returned_handle(spark, buckets):
    table = ke.event_table(spark, buckets=buckets)
    keyed.upsert(spark, table, _rows(spark, [{"eventId": str(i), "driverId": "a"} for i in range(9)]))
    ref = keyed.upsert(spark, table, _rows(spark, [{"eventId": "3", "driverId": "b"},
                                                   {"eventId": "30", "driverId": "c"}]))
    keyed.insert_new_rows(spark, table, _rows(spark, [{"eventId": "31", "driverId": "d"}]))
    ref = keyed.update_by_key(spark, table, "31", "routeName", "A to B")
    from dataclasses import replace
    other = keyed.open_keyed(spark, replace(table, name=table.name + "_copy"), ref)
    assert _state(spark, other) == _state(spark, table)
    assert len(_state(spark, table)) == 11


def test_bucketed_update_rewrites_one_bucket(spark):
    table = ke.event_table(spark, buckets=8)
    keyed.upsert(spark, table, _rows(spark, [{"eventId": str(i)} for i in range(200)]))
    before = dict(keyed.version_folders(spark, keyed._manifest(spark, table)))
    after_ref = keyed.update_by_key(spark, table, "17", "routeName", "A to B")
    after = dict(keyed.version_folders(spark, after_ref))
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1 and len(after) == len(before) == 8


def test_route_search_is_literal_and_case_sensitive(spark):
    df = _rows(spark, [
        {"eventId": "1", "routeName": "Saiquyv to Gaigy"},
        {"eventId": "2", "routeName": "saiquyv to Gaigy"},
        {"eventId": "3", "routeName": "Gaigy to Saiquyv Junction"},
        {"eventId": "4", "routeName": None},
        {"eventId": "5", "routeName": "100% to A_B"},
    ])

    def ids(text):
        return sorted(r.eventId for r in ke.search_routes(df, text).collect())

    assert ids("Saiquyv") == ["1", "3"]
    assert ids("%") == ["5"] and ids("_") == ["5"] and ids("A%B") == []
    assert ids("") == ["1", "2", "3", "5"]


def test_endpoints_match_whole_trimmed_cities(spark):
    df = _rows(spark, [
        {"eventId": "1", "routeName": "Saiquyv to Gaigy"},
        {"eventId": "2", "routeName": "Gaigy to Saiquyv Junction"},
        {"eventId": "3", "routeName": "Gaigy  to  Saiquyv "},
        {"eventId": "4", "routeName": "Saiquyv"},
        {"eventId": "5", "routeName": "Saiquyv to Saiquyv"},
        {"eventId": "6", "routeName": None},
        {"eventId": "7", "routeName": "saiquyv to X"},
    ])
    got = sorted(r.eventId for r in ke.endpoint_events(df, "Saiquyv").collect())
    assert got == ["1", "3", "4", "5"]


def test_snapshot_diff_with_candidate_keys_equals_full_diff(spark, odd_dir):
    from fleetlake.sources.parquet import read_table
    before = ke.read_events(spark, odd_dir)
    extra = read_table(spark, odd_dir, "extra_driving")
    table, _ = ke.upsert_extra_events(spark, before, extra)
    after = keyed.keyed_scan(spark, table)
    full = ke.snapshot_diff(before, after, "eventId")
    cut = ke.snapshot_diff(before, after, "eventId", candidates=extra.select("eventId").distinct())
    rows = lambda df: sorted((r.eventId, r.change, tuple(r.changed)) for r in df.collect())
    assert rows(full) == rows(cut) and len(rows(full)) > 0


def test_print_preview_shows_full_values(spark, capsys):
    from fleetlake.operators.basic import print_preview
    long_route = "A" * 60 + " to " + "B" * 60
    df = _rows(spark, [{"eventId": str(i), "routeName": long_route} for i in range(25)])
    print_preview(df.select("eventId", "routeName"), "eventId", 20)
    out = capsys.readouterr().out
    assert long_route in out
    assert out.count(long_route) == 20
    assert "| 10 " in out or "|10 " in out


def test_whole_number_filter_ignores_fractions_and_settings(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    df = spark.createDataFrame([("4",), ("04",), ("4.7",), ("4.0",), ("x",), (None,)], "eventId string")
    got = ke.filter_expr(df, "eventId = 4", integers=["eventId"]).collect()
    assert sorted(r.eventId for r in got) == ["04", "4"]
    assert spark.conf.get("spark.sql.ansi.enabled") == before


def test_merges_do_not_multiply_files(spark, mid_dir):
    table = ke.load_events(spark, mid_dir)
    events = keyed.keyed_scan(spark, table)
    keyed.upsert(spark, table, events.withColumn("routeName", F.lit("A to B")))
    assert len(keyed.keyed_scan(spark, table).inputFiles()) <= 2 * table.buckets


@pytest.mark.parametrize("buckets", [0, 4])
def test_earlier_versions_stay_as_they_were(spark, buckets):
    table = ke.event_table(spark, buckets=buckets)
    old = [keyed.upsert(spark, table, _rows(spark, [{"eventId": str(i), "driverId": "a"} for i in range(40)]))]
    seen = [_state(spark, table)]
    for write in (
        lambda: keyed.insert_new_rows(spark, table, _rows(spark, [{"eventId": f"n{i}"} for i in range(3)]), source="new"),
        lambda: keyed.update_by_key(spark, table, "n1", "routeName", "A to B"),
        lambda: keyed.upsert(spark, table, _rows(spark, [{"eventId": "n1", "driverId": "b"}, {"eventId": "z"}])),
        lambda: keyed.upsert(spark, table, _rows(spark, [])),
        lambda: keyed.update_by_key(spark, table, "unknown", "routeName", "A to B"),
    ):
        old.append(write())
        seen.append(_state(spark, table))
    assert [len(s) for s in seen] == [40, 43, 43, 44, 44, 44]
    for manifest, state in zip(old, seen):
        assert {r.eventId: r.asDict() for r in keyed.scan_version(spark, table, manifest).collect()} == state
    other = spark.newSession()
    history = keyed.version_history(other, table, old[-1]).orderBy("version").collect()
    assert [tuple(r) for r in history] == [
        (1, None, 40, 40, 0), (2, "new", 43, 3, 0), (3, None, 43, 0, 1), (4, None, 44, 1, 1),
        (5, None, 44, 0, 0), (6, None, 44, 0, 0)]
    keyed.show_version(spark, table, old[1])
    assert _state(spark, table) == seen[1]
    assert keyed.version_history(spark, table).count() == 2


def test_inserts_write_few_files(spark, mid_dir):
    table = ke.load_events(spark, mid_dir)
    rows = ke.read_events(spark, mid_dir).withColumn("eventId", F.concat(F.lit("n"), "eventId")).repartition(30)
    keyed.insert_new_rows(spark, table, rows)
    assert len(keyed.keyed_scan(spark, table).inputFiles()) <= 3 * table.buckets


def test_history_reads_no_rows_but_their_marks(spark):
    table = ke.event_table(spark, buckets=4)
    keyed.upsert(spark, table, _rows(spark, [{"eventId": str(i)} for i in range(40)]))
    plan = keyed.version_history(spark, table)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<_change:string>" in plan and "Window [lag(" not in plan


@pytest.mark.parametrize("few", [0, 100])
def test_many_and_few_changes_of_existing_rows_do_the_same(spark, monkeypatch, few):
    monkeypatch.setattr(keyed, "FEW_CHANGES", few)
    table = ke.event_table(spark, buckets=4)
    keyed.upsert(spark, table, _rows(spark, [{"eventId": str(i), "routeName": "r", "truckId": "t"} for i in range(9)]))
    changes = [("1", None), ("2", "r"), ("3", "new"), ("unknown", "x")]
    keyed.set_values(spark, table, spark.createDataFrame(changes, "eventId string, routeName string"))
    rows = {r.eventId: (r.routeName, r.truckId) for r in keyed.keyed_scan(spark, table).collect()}
    assert rows == {str(i): ("r", "t") for i in range(9)} | {"1": (None, "t"), "3": ("new", "t")}
    assert [tuple(r)[2:] for r in keyed.version_history(spark, table).orderBy("version").collect()] == [(9, 9, 0), (9, 0, 2)]


def test_merge_shuffles_the_table_once(spark, monkeypatch):
    table, plans = ke.event_table(spark, buckets=4), []
    keyed.upsert(spark, table, _rows(spark, [{"eventId": str(i)} for i in range(40)]))
    write = keyed._write_version
    monkeypatch.setattr(keyed, "_write_version", lambda t, rows, path: (
        plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(t, rows, path)))
    keyed.upsert(spark, table, _rows(spark, [{"eventId": "1", "driverId": "b"}]))
    keyed.update_by_key(spark, table, "1", "routeName", "A to B")
    assert plans[0].count("Exchange ") == 1 and "Join" not in plans[0]
    assert "Exchange hashpartitioning" not in plans[1]
