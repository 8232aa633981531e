"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

from fleetlake.llm import arrow_text, ngram_join
from tests.llm.rows import documents


def brute_force(rows, words=3, percent=90):
    """(doc_id, shingles, smallest linked id) of every row, by comparing every pair."""
    sets = []
    for _, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(said))
        sets.append({tuple(said[i:i + n]) for i in range(len(said) - n + 1)} if said else set())
    by_shingle = {}
    for i, s in enumerate(sets):
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, s in enumerate(sets):
        for j in {j for x in s for j in by_shingle[x] if j < i}:
            if 100 * len(s & sets[j]) >= percent * len(s | sets[j]):
                group[top(i)] = top(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids[top(i)] = min(ids.get(top(i), doc_id), doc_id)
    return sorted((str(d), len(s), ids.get(top(i))) for i, ((d, _), s) in enumerate(zip(rows, sets)))


def check(docs, words=3, percent=90):
    got = ngram_join.near_duplicates(docs, words, percent).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in got) == brute_force(rows, words, percent)


def test_small_tables(spark, small_dir, odd_dir):
    check(spark.read.parquet(f"{small_dir}/documents.parquet"))
    check(spark.read.parquet(f"{odd_dir}/documents.parquet"))


def test_chains_of_edits_and_odd_rows(spark):
    random.seed(5)
    rows = [None, "", "  ", "One", "one", "one two", "ONE  two", "one two three", "long " * 9_000, (3, "x y z"), (None, "x y z")]
    for length in (12, 25, 60, 200, 510, 1_030):
        said = [f"w{i}" for i in range(length)]
        for step in range(40):
            said[random.randrange(length)] = f"new{length}-{step}"
            rows.append(" ".join(said))
    check(documents(spark, rows))


def test_five_words_and_lower_similarity_around_a_change_of_sketch_length(spark):
    random.seed(6)
    said = [f"w{i}" for i in range(460)]
    rows = []
    for step in range(60):
        said[random.randrange(len(said))] = f"new{step}"
        said.insert(random.randrange(len(said)), f"more{step}")
        said.append(f"last{step}")
        rows.append(" ".join(said))
    rows += [" ".join(f"v{i}" for i in range(n)) for n in (1_000, 1_020, 1_040, 1_240, 1_290)]
    check(documents(spark, rows), 5, 80)


def test_empty_table(spark):
    assert ngram_join.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    def limited(batch, column=-1, most=arrow_text.BYTES_AT_ONCE):
        assert batch.nbytes < 2 * arrow_text.BYTES_AT_ONCE
        return arrow_text.by_size(batch, column, most)

    monkeypatch.setattr(ngram_join, "by_size", limited)
    before = spark.conf.get(arrow_text.BATCH_BYTES_CONF)
    docs = documents(spark, [f"w{i} " + "long " * 40_000 for i in range(40)]).coalesce(1)
    assert {r.n_shingles for r in ngram_join.near_duplicates(docs).collect()} == {2}
    assert spark.conf.get(arrow_text.BATCH_BYTES_CONF) == before
