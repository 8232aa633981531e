"""Removed passages against looking every 50-byte string up in a dictionary."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from fleetlake.llm import suffix_dedup
from tests.llm.rows import documents


def brute_force(rows):
    last = float("inf")
    first = {}
    texts = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    for doc_id, data in texts:
        for p in range(len(data) - 49):
            s = data[p:p + 50]
            first[s] = min(first.get(s, last), doc_id)
    out = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first[data[p:p + 50]] < doc_id:
                gone[p:p + 50] = b"\1" * 50
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((str(None if doc_id == last else doc_id), len(data), sum(gone), spans,
                    bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def check(docs):
    got = suffix_dedup.remove_repeated_passages(docs).collect()
    assert sorted((str(r.doc_id), *r[1:4], bytes(r.kept)) for r in got) == brute_force(
        [(r.doc_id, r.text) for r in docs.collect()])


def test_small_table(spark, small_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"))


def test_odd_rows(spark, monkeypatch):
    random.seed(1)
    word = lambda: "".join(random.choice("abé") for _ in range(random.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(14)) for _ in range(6)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "ab" * 20_000, "ab" * 300, "same text " * 9, "same text " * 9]
    for _ in range(60):
        picked = random.choices(passages, k=random.randrange(4))
        texts.append(" ".join(p[random.randrange(20):len(p) - random.randrange(20)] for p in picked) + word())
    rows = [(random.choice([i, i, i, 7, None]), t) for i, t in enumerate(texts)]
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    check(documents(spark, rows))


def sent(*texts):
    """What the first of several blocks, each a list of equal or different texts, sends to the shards."""
    ids = iter(range(10**6))
    blocks = [suffix_dedup.Block(pd.DataFrame({"key": [next(ids) for _ in own], "text": own}), 1) for own in texts]
    shared = suffix_dedup.meet(pd.concat([b.hashes().assign(block=i) for i, b in enumerate(blocks)], ignore_index=True))
    return blocks[0].distinct(shared[shared["block"] == 0])


PASSAGE = "a line that every one of these documents holds, word for word, to its end"


def test_a_passage_of_many_documents_is_sent_once_a_block():
    assert len(sent([PASSAGE], [PASSAGE])) == 1
    assert sent([PASSAGE], [PASSAGE]).equals(sent([PASSAGE] * 5_000, [PASSAGE]))


def test_only_text_that_may_repeat_is_sent():
    alone = " ".join(f"word{i}" for i in range(2_000))
    assert sent([alone], [alone[::-1]]).empty
    size = lambda frame: sum(len(suffix_dedup.unpack(t, np.uint8)[0]) for t in frame["text"])
    assert size(sent([PASSAGE], [PASSAGE])) <= size(sent([alone + PASSAGE], [PASSAGE])) < 10 * len(PASSAGE)


def test_empty_table(spark):
    assert suffix_dedup.remove_repeated_passages(documents(spark, ["x"]).limit(0)).count() == 0
