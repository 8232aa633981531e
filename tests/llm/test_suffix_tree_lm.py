"""Scores against word counts by plain Python and against held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from fleetlake.llm import suffix_tree_lm
from fleetlake.llm.corpus import held_out
from tests.llm.rows import documents


def check(docs):
    docs = docs.select("doc_id", "text", held_out("doc_id", 10).alias("held_out"))
    said = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]
    rows = [(r.doc_id, r.held_out, said(r.text)) for r in docs.collect()]
    counts = Counter(w for _, held, words in rows if not held for w in words)
    total, known = sum(counts.values()), len(counts)
    want = sorted((str(i), held, len(w), sum(counts[x] > 0 for x in w), total, round(sum(
        math.log10((counts[x] + 0.1) / (total + 0.1 * (known + 1))) for x in w), 6)) for i, held, w in rows)
    scored = suffix_tree_lm.score_texts(docs).collect()
    got = sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in scored)
    assert [g[:5] for g in got] == [w[:5] for w in want]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in want], abs=1e-4)
    assert all(r.score <= 1e-9 for r in scored)
    return [r for r in scored if r.held_out]


def test_documents(spark, mid_dir, odd_dir, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "BLOCK_BYTES", 500_000)
    for folder in (mid_dir, odd_dir):
        held = check(spark.read.parquet(f"{folder}/documents.parquet"))
        assert sum(r.score for r in held) > 0.97 * sum(r.base_score for r in held)


def test_repeated_phrases_are_predicted(spark):
    phrase = "one two three four five six seven eight nine ten"
    docs = documents(spark, [f"{i} {phrase} {i * 7}" for i in range(200)] + [None, "", "z" * 90_000])
    held = check(docs)
    phrased = [r for r in held if r.n_tokens > 10]
    assert phrased and all(r.score > 0.7 * r.base_score for r in phrased)


def test_varied_followers_that_differ_from_the_corpus_are_predicted(spark):
    # Made-up text: one word fills most of it, and each cue is followed by any of six words of its own.
    random.seed(3)
    cues = [i for i in range(300) for _ in range(12)]
    random.shuffle(cues)
    texts = [" ".join(f"the the the the cue{i} w{i}-{random.randrange(6)}" for i in cues[at:at + 12])
             for at in range(0, len(cues), 12)]
    held = check(documents(spark, texts))
    assert held and all(r.score > 0.9 * r.base_score for r in held)


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0).selectExpr("doc_id", "text", "false AS held_out")
    assert suffix_tree_lm.score_texts(docs).count() == 0
