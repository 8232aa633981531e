"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

from fleetlake.llm.periodic_runs import collapse_runs, run_digests
from tests.llm.rows import documents


def brute_force(text):
    """(start, length, period) of every run, by its definition, and the collapsed text."""
    words = (text or "").encode().split()
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    runs = sorted((start, period, length) for (start, length), period in found.items())
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return [(s, n, p) for s, p, n in runs], b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def thue_morse(n):
    return [str(bin(i).count("1") % 2) for i in range(n)]


def odd_texts():
    draw = random.Random(11)
    texts = [None, "", " \t\n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 50, "é è ü " * 9,
             " ".join(thue_morse(3000)), " ".join(thue_morse(64) * 5)]
    for _ in range(150):
        # Nested repeats over few words, so that runs of many periods overlap and touch.
        words = [draw.choice("abc") for _ in range(draw.randint(1, 9))]
        for _ in range(draw.randint(1, 4)):
            cut = draw.randrange(len(words))
            words = (words[cut:] * draw.randint(1, 6) + [draw.choice("abcd")] * draw.randint(0, 5) + words[:cut])[:900]
        texts.append(draw.choice([" ", "\r\n"]).join(words))
    unlike = [f"w{i}" for i in range(2500)]
    texts += [" ".join(unlike[:p] * 4 + unlike[p:p + 3]) for p in (3, 4, 5, 7, 8, 15, 16, 17, 31, 33, 600)]
    texts += [" ".join(unlike[:p] * 3 + unlike[:p - 1]) for p in (5, 8, 64)]
    return texts


def test_equals_brute_force(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        runs, collapsed = brute_force(text)
        assert [tuple(r) for r in got[i + 1].runs] == runs, text
        assert got[i + 1].collapsed == collapsed
    assert sum(len(r.runs) > 2 for r in got.values()) > 20


def test_digests(spark):
    texts = [None, "b a a a a a a c c c c c c", "q w e r q w e r q w e r q w e r q w"]
    none, tie, long = run_digests(documents(spark, texts)).orderBy("doc_id").collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(none) == (1, 0, None, None, None, None, empty, empty)
    assert tuple(tie)[:6] == (2, 2, 1, 6, 1, 6000)
    assert tie.runs_sha256 == hashlib.sha256(b"1,6,1\n7,6,1\n").hexdigest()
    assert tie.collapsed_sha256 == hashlib.sha256(b"b a c").hexdigest()
    assert tuple(long)[:6] == (3, 1, 0, 18, 4, 4500)


def test_very_long_text_and_empty_table(spark):
    page = " ".join(f"w{i}" for i in range(100_003))
    row = collapse_runs(documents(spark, [" ".join([page] * 5)])).first()
    assert [tuple(r) for r in row.runs] == [(0, 500_015, 100_003)] and row.collapsed == page
    assert collapse_runs(documents(spark, ["a"]).limit(0)).count() == 0
