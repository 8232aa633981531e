"""The line field on planted junk and on held-out documents."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from fleetlake.llm import line_quality
from tests.llm.rows import documents


def test_marginals_equal_summing_over_all_labelings():
    rng = np.random.default_rng(3)
    good, bounds, stay = rng.normal(size=9), np.array([0, 4, 4, 5, 9]), 0.7
    got, same = line_quality.marginals(good, stay, bounds)
    for start, end in zip(bounds[:-1], bounds[1:]):
        n = end - start
        weights = {}
        for ys in itertools.product((0, 1), repeat=n):
            agreeing = sum(a == b for a, b in zip(ys, ys[1:]))
            weights[ys] = np.exp(np.dot(ys, good[start:end]) + stay * agreeing)
        total = sum(weights.values())
        for i in range(n):
            assert np.isclose(got[start + i], sum(w for y, w in weights.items() if y[i]) / total)
            if i:
                assert np.isclose(same[start + i], sum(w for y, w in weights.items() if y[i] == y[i - 1]) / total)


def test_held_out_documents(spark, mid_dir):
    scored = line_quality.document_quality(spark, mid_dir)
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    assert scored.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_odd_rows(spark):
    texts = [None, "", "\n\n", "Plain words follow each other here.", "x" * 90_000, "!! " * 30_000, "a\n" * 40_000]
    docs = documents(spark, texts).selectExpr("*", "'old' AS score", "1 AS read")
    labels = spark.createDataFrame([(4, 1), (4, 1), (6, 0), (None, 1), (1, None)], "doc_id long, quality int")
    field = line_quality.train_on(docs, labels)
    scores = {r.doc_id: r.score for r in line_quality.score_quality(docs, field).collect()}
    assert len(scores) == len(texts) and scores[4] > 0.5 > scores[6]
    assert scores[1] == scores[2] == scores[3] == field.base_rate
    assert line_quality.score_quality(docs.limit(0), line_quality.train_on(docs.limit(0), labels)).count() == 0
    assert field.scores(pa.array([], pa.large_string())).tolist() == []
