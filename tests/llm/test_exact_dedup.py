"""Digest-index de-duplication against the same groups stated in SQL and against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from fleetlake.llm import exact_dedup
from tests.llm.rows import documents

TEXTS = ["a b", "a  b", "ab", None, "", " \t", "x y", "xy", "c" * 50_000, "c " * 50_000, (None, "ab"), (3, "ab")]


def test_groups_equal_the_sql_statement(spark, mid_dir):
    got = exact_dedup.document_text_groups(spark, mid_dir).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{mid_dir}/documents.parquet'")
    want = con.execute(exact_dedup.DOCUMENT_TEXT_GROUPS_SQL).fetchall()
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_odd_rows_and_later_deliveries(spark):
    docs = documents(spark, TEXTS).selectExpr("*", "'x' AS digest", "1 AS row")
    index = exact_dedup.create_index(spark, 10)
    kept = exact_dedup.drop_repeats(docs, index)
    assert kept.columns == docs.columns
    stays = {}
    for r in docs.collect():
        key = re.sub(r"[\x20\x09-\x0D]+", "", r.text or "")
        rank = (-len(r.text or ""), r.doc_id is None, r.doc_id or 0)
        stays[key] = min(stays.get(key, rank), rank)
    assert sorted((r.doc_id, len(r.text or "")) for r in kept.collect()) == sorted(
        (doc_id, -points) for points, _, doc_id in stays.values()
    )
    again = documents(spark, ["a b ", "new"])
    assert [r.text for r in exact_dedup.drop_repeats(again, index).collect()] == ["new"]
    assert spark.table(index).count() == len(stays) + 1


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert exact_dedup.text_groups(docs, exact_dedup.create_index(spark, 0)).count() == 0
    assert exact_dedup.drop_repeats(docs, exact_dedup.create_index(spark, 0)).count() == 0


def test_known_texts_are_looked_up_without_moving_the_index(spark):
    index = exact_dedup.create_index(spark, 0)
    new = exact_dedup.create_index(spark, 0)
    plan = spark.table(new).hint("merge").join(spark.table(index), "digest", "left_anti")
    assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()


def test_smallest_and_largest_ids(spark):
    docs = documents(spark, [(2**63 - 1, "a"), (-2**63, " a"), (0, "b"), (-2**63 + 1, "b")])
    got = exact_dedup.text_groups(docs, exact_dedup.create_index(spark, 4))
    assert {r.doc_id: r.keep_id for r in got.collect()} == {
        2**63 - 1: -2**63, -2**63: -2**63, 0: -2**63 + 1, -2**63 + 1: -2**63 + 1}


def test_copies_of_a_common_text_are_not_gathered(spark):
    texts = ["same"] * 3_000 + ["twice", "tw ice"] + [f"text {i}" for i in range(30_000)]
    docs = documents(spark, texts).repartition(6)
    groups = exact_dedup.text_groups(docs, exact_dedup.create_index(spark, len(texts)))
    held = groups.where("group_size = 3000").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 3_000 and len(held) > 1
    assert Counter(r.group_size for r in groups.collect()) == {3_000: 3_000, 2: 2, 1: 30_000}
