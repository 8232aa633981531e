"""The corpus pipeline on the small table and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from fleetlake.llm import line_quality, ngram_join
from tests.llm.rows import documents


def test_stages(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        out = corpus_pipeline.run(spark, folder)
        assert 0 < out.select("doc_id").distinct().count() < docs.count()
        assert set(out.columns) == {"doc_id", "n_tokens", "token_ids"}


def test_one_of_each_near_copy_stays_with_all_columns(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:-1] + ["new"]), "other text of its own here", None, "", (None, "x y z a b c"), (2, "a b c d e f g")]
    docs = documents(spark, texts).selectExpr("*", "1 AS node", "2 AS first_id2")
    kept = ngram_join.drop_near_duplicates(docs, 5, 80)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), len(r.text or "")) for r in kept.collect()) == sorted(
        (str(i), len(t)) for i, t in [(1, texts[0]), (3, texts[2]), (4, ""), (5, ""), (None, "x y z a b c"), (2, "a b c d e f g")])


def test_stages_take_empty_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_good_documents_keep_their_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("*", "1 AS score")
    field = line_quality.train_on(docs, spark.read.parquet(f"{small_dir}/labels.parquet"))
    kept = line_quality.keep_good(docs, field)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
