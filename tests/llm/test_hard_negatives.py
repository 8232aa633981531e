"""Mined negatives against scoring every pair with Python's integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fleetlake.llm import hard_negatives


def brute_force(rows, every):
    """(anchor, positive, rank, negative, positive score, negative score) by the definition."""
    rows = [(i, label, [math.floor(float(x) * 256) for x in v]) for i, label, v in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, vector in rows:
        if i % every:
            continue
        ranked = sorted((-score(vector, v), j, other) for j, other, v in rows if j != i)
        positives = [(-s, j) for s, j, other in ranked if other == label][:5]
        for top, positive in positives:
            fitting = [(-s, j) for s, j, other in ranked if other != label and 80 * top <= -100 * s <= 100 * top]
            out += [(i, positive, n + 1, j, top, s) for n, (s, j) in enumerate(fitting[:5])]
    return out


def mined(spark, rows, every):
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    return sorted(map(tuple, hard_negatives.mine(df, f"id % {every} = 0").collect()))


@pytest.mark.parametrize("spread", [1.0, 300.0, 1e5], ids=["unit", "one field", "wide"])
def test_products_are_exact(spread):
    random = np.random.default_rng(2)
    a = np.floor(random.normal(size=(7, 64)) * 256 * spread).astype(np.int64)
    b = np.floor(random.normal(size=(37, 64)) * 256 * spread).astype(np.int64)
    for x, y in ((a, b), (abs(a), -abs(b)), (a * 0, b * 0)):
        assert (np.stack([*hard_negatives.packed_products(x, y)]) == x.astype(object) @ y.T.astype(object)).all()


def test_equals_brute_force(spark, monkeypatch):
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 16))
    rows = [(i, int(random.integers(4)), (centres[i % 6] + random.normal(size=16) * 0.3).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(40)] + [(450, 1, [0.0] * 16), (460, 2, [-x for x in rows[0][2]])]
    # Several blocks of anchors and of rows.
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 9)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 60)
    want = brute_force(rows, 10)
    assert len(want) > 300 and mined(spark, rows, 10) == sorted(want)


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    odd = [(None, 1, [1.0, 1.0]), (2, None, [1.0, 1.0]), (3, 1, None), (4, 1, [1.0, None]), (5, 1, [nan, 1.0]),
           (6, 2, [inf, 1.0]), (7, 1, []), (8, 1, [1.0]), (9, 2, [1.0, 1.0, 1.0])]
    rows = [(0, 1, [1.0, 0.0]), (0, 1, [1.0, 0.0]), (0, 2, [0.0, 1.0]), (11, 1, [1.0, 0.5]), (12, 2, [0.9, 0.0]),
            (13, 2, [0.7, 0.0]), (14, 3, [1.0, 1.0]), (14, 3, [1.0, 1.0])]
    assert mined(spark, odd + rows, 10) == [(0, 11, 1, 14, 65536, 65536), (0, 11, 2, 12, 65536, 58880)]
    assert mined(spark, odd, 10) == mined(spark, [], 10) == []
