"""Approximate neighbours against brute force."""

from __future__ import annotations

import numpy as np

from fleetlake.llm import cross_polytope


def brute_force(rows, k, every):
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows], dtype=np.float64)
    norms = np.sqrt((x * x).sum(axis=1))
    out = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = (x * x[i]).sum(axis=1) / (norms * norms[i])
        ranked = sorted((-s, j) for s, j in zip(scores.tolist(), ids.tolist()) if j != ids[i])
        out[int(ids[i])] = [(j, -s) for s, j in ranked[:k]]
    return out


def test_recall_on_embeddings(spark, mid_dir):
    rows = [tuple(r)[:2] for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want = brute_force(rows, 5, 50)
    got = {}
    for r in cross_polytope.nearest_embeddings(spark, mid_dir).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(60)] + [(100, [1.0, 2.0, 3.1]), (100, [1.0, 2.0, 3.1])]
    odd = [(200, None), (201, [0.0, 0.0, 0.0]), (202, [1.0, None, 1.0]), (203, [float("nan"), 1.0, 1.0]),
           (204, [float("inf"), 1.0, 1.0]), (None, [1.0, 2.0, 3.0]), (205, [1.0, 2.0]), (206, [])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    got = cross_polytope.nearest(vectors, "id % 50 = 0", 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [
        (0, 1, 1), (0, 2, 2), (0, 3, 3), (50, 1, 0), (50, 2, 1), (50, 3, 2),
        (100, 1, 0), (100, 2, 1), (100, 3, 2)]
    assert cross_polytope.nearest(vectors.limit(0), "id % 50 = 0", 3).count() == 0


def test_small_tables_give_all_other_vectors(spark):
    random = np.random.default_rng(5)
    for n in (4, 12):
        rows = [(i, random.normal(size=64).tolist()) for i in range(n)]
        got = {}
        for r in cross_polytope.nearest(spark.createDataFrame(rows, "id long, vector array<double>"), "true", 5).orderBy(
                "query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert all(len(found) == min(5, n - 1) for found in got.values()) and len(got) == n
