"""Source mixing against a plain water-filling and the bounds of systematic sampling."""

from __future__ import annotations

import pytest

from fleetlake.llm import mixing
from tests.llm.rows import documents


def filled(sizes: dict) -> dict:
    """Targets by repeated sharing: fix what overflows, share its excess, start again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        rest = total - sum(full.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 3 * sizes[s] for s in over}


def check(rows):
    sizes, taken, largest, targets = {}, {}, {}, {}
    for r in rows:
        s = r.source
        sizes[s] = sizes.get(s, 0) + r.size
        taken[s] = taken.get(s, 0) + r.copies * r.size
        largest[s] = max(largest.get(s, 0), r.size)
        targets[s] = r.target
        assert 0 <= r.copies <= 3
    for s, want in filled(sizes).items():
        assert targets[s] == pytest.approx(want)
        assert abs(taken[s] - want) <= 2 * largest[s]


def test_targets_and_words_taken(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    mixed = lambda: mixing.with_copies(mixing.sized_rows(docs, ["doc_id", "source"])).select(
        "row.*", "size", "target", "copies")
    rows = mixed().collect()
    assert len(rows) == docs.count()
    check(rows)
    assert sorted(rows) == sorted(mixed().collect())


def test_odd_rows(spark):
    texts = ["a b c"] * 40 + [None, "", "w " * 30_000, "x"] + [(7, "same row")] * 3 + [(None, "q r")]
    sources = ["hot"] * 40 + [None, "empty", None, "\U0001F600", "￮", "￮", "￮", ""]
    docs = documents(spark, texts, sources).selectExpr("*", "1 AS size", "2 AS copies")
    sized = mixing.sized_rows(docs, ["doc_id", "source"])
    check(mixing.with_copies(sized).select("row.*", "size", "target", "copies").collect())
    mix = mixing.mix_sources(docs)
    assert mix.columns == docs.columns and mix.count() > 0


def test_empty_table(spark):
    assert mixing.mix_sources(documents(spark, ["x"]).limit(0)).count() == 0
