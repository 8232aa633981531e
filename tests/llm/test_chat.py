"""Reply trees and the chat template.  All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from fleetlake.llm import chat

SAID = st.text(alphabet="<|>\\ps \nendasit", max_size=12)


@given(st.lists(st.tuples(SAID | st.just("assistant"), SAID), max_size=6))
def test_template_round_trip(turns):
    formatted, spans = chat.format_turns(turns)
    assert chat.parse_turns(formatted) == turns
    trained = [chat.unescape(formatted[a:b]) for a, b in spans]
    assert trained == [text for role, text in turns if role == "assistant"]


def test_best_branch_of_each_tree(spark):
    rows = [  # a tree with three branches, a lone message, a lost parent, a circle, a long thread
        ("a", None, 1.0), ("b", "a", 5.0), ("c", "a", 1.0), ("d", "c", 9.0), ("e", "c", 9.0),
        ("lone", None, 0.0), ("orphan", "gone", 0.0), ("x", "y", 1.0), ("y", "x", 1.0),
    ] + [(f"t{i:03}", f"t{i - 1:03}" if i else None, 0.0) for i in range(100)]
    messages = spark.createDataFrame(rows, "node string, parent string, score double")
    paths = {}
    for r in chat.best_paths(messages).collect():
        paths.setdefault(r.leaf, []).append((r.height, r.node))
    paths = {leaf: [n for _, n in sorted(p, reverse=True)] for leaf, p in paths.items()}
    assert paths == {
        "d": ["a", "c", "d"], "lone": ["lone"], "orphan": ["orphan"],
        "t099": [f"t{i:03}" for i in range(100)],
    }
    assert {r.leaf for r in chat.best_paths(messages, 2).select("leaf").collect()} == {
        "d", "e", "lone", "orphan", "t099"}


def described(rows):
    """What reading back must give, by plain Python."""
    threads = {}
    for conv_id, turn, role, text in rows:
        threads.setdefault(conv_id, []).append((turn is not None, turn, role is not None, role or "", text or ""))
    out = set()
    for conv_id, turns in threads.items():
        turns = sorted(turns, key=lambda t: (t[0], t[1] or 0, *t[2:]))
        listed = "".join(f"{t[3]}\n{t[4]}\n" for t in turns)
        trained = "".join(t[4] for t in turns if t[3] == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out.add((conv_id, len(turns), digest(listed), len(trained), digest(trained)))
    return out


def test_conversations_read_back(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        table = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
        got = {tuple(r)[:5] for r in chat.conversation_digests(table).collect()}
        assert got == described([tuple(r) for r in table.collect()])


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(table).count() == 0
