"""Reply trees formatted as conversations for chat training.

Messages point at the message they answer.  Pointer doubling (a message
joined with its answered message, then with the one 2, 4, 8, ... steps up)
finds every path from a root to a leaf in as many self-joins as the
logarithm of the longest thread.  Branches are ranked by the summed score of
their messages, and each chosen path becomes one conversation.

The template opens a turn with ``<|role|>`` and a line break and closes it
with ``<|end|>`` and a line break.  ``<|`` never occurs inside a turn: a
backslash is written ``\\s`` and the bar of ``<|`` is written ``\\p`` there,
so control strings in a text are plain text, and reading back is exact.  In a
role, every bar and every ``<`` (``\\l``) is written so.

A null text or role is empty.  A message whose answered message is missing
starts a tree of its own; messages that answer each other in a circle have
no root and are on no path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.workspace import new_work_dir, shared_root

TRAINED_ROLE = "assistant"


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """Tables of (node, up, top, length, score); ``up`` is 1, 2, 4, ... steps above ``node``.

    ``length`` and ``score`` cover the messages from ``node`` to just below
    ``up``, ``top`` is the highest of them.  In the last table every path has
    reached its root, except those that lead into a circle.
    """
    known = messages.select(F.col("node").alias("up"))
    step = messages.select("node", F.col("parent").alias("up"), "score").join(
        known.withColumn("found", F.lit(True)), "up", "left"
    ).select(
        "node", F.when(F.col("found"), F.col("up")).alias("up"), F.col("node").alias("top"),
        F.lit(1).cast("long").alias("length"), "score",
    ).checkpoint()
    steps, messages_left = [step], step.count()
    while messages_left > 0 and not step.where("up IS NOT NULL").isEmpty():
        above = step.select(
            F.col("node").alias("up"), F.col("up").alias("next_up"), F.col("top").alias("next_top"),
            F.col("length").alias("next_length"), F.col("score").alias("next_score"),
        )
        step = step.join(above, "up", "left").select(
            "node", F.col("next_up").alias("up"), F.coalesce("next_top", "top").alias("top"),
            (F.col("length") + F.coalesce("next_length", F.lit(0))).alias("length"),
            (F.col("score") + F.coalesce("next_score", F.lit(0.0))).alias("score"),
        ).checkpoint()
        steps.append(step)
        messages_left //= 2
    return steps


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(leaf, node, height) for the ``branches`` best-scored root-to-leaf paths of every tree.

    ``messages`` has node (unique), parent and score.  ``height`` counts up
    from the leaf.  Ties between branches go to the smaller leaf.
    """
    shared_root(messages.sparkSession)
    steps = _ancestors(messages)
    answered = steps[0].select(F.col("up").alias("node")).where("node IS NOT NULL")
    leaves = steps[-1].where("up IS NULL").join(answered, "node", "left_anti")
    rank = F.row_number().over(Window.partitionBy("top").orderBy(F.desc("score"), "node"))
    paths = leaves.withColumn("rank", rank).where(F.col("rank") <= branches).select(
        F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")
    )
    for power in reversed(range(len(steps))):
        jump = steps[power].where("up IS NOT NULL").select("node", "up")
        higher = paths.join(jump, "node").select(
            "leaf", F.col("up").alias("node"), (F.col("height") + 2**power).alias("height")
        )
        paths = paths.unionByName(higher).checkpoint()
    return paths


def escape(text: str) -> str:
    """``text`` without the sign that opens a control string, reversibly."""
    return text.replace("\\", "\\s").replace("<|", "<\\p")


def unescape(text: str) -> str:
    return text.replace("\\l", "<").replace("\\p", "|").replace("\\s", "\\")


def format_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the (start, end) spans whose characters carry loss.

    The loss covers the texts of assistant turns and nothing of the template.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        name = role.replace("\\", "\\s").replace("|", "\\p").replace("<", "\\l")
        head = f"<|{name}|>\n"
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + len(parts[-1])
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for part in formatted.split("<|")[1::2]:
        role, _, text = part.partition("|>\n")
        turns.append((unescape(role), unescape(text)))
    return turns


FORMATTED = "formatted string, loss_spans array<struct<start: long, end: long>>"
READ_BACK = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _format(turns: pd.Series) -> pd.DataFrame:
    rows = [format_turns((t["role"], t["text"]) for t in sorted_turns) for sorted_turns in turns]
    return pd.DataFrame({
        "formatted": [text for text, _ in rows],
        "loss_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in rows],
    })


def _read_back(formatted: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss_spans):
        turns = parse_turns(text)
        trained = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
        listed = "".join(f"{role}\n{said}\n" for role, said in turns)
        rows.append((
            len(turns), hashlib.sha256(listed.encode()).hexdigest(),
            len(trained), hashlib.sha256(trained.encode()).hexdigest(), len(text),
        ))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One formatted conversation per chosen path: leaf, tree, formatted, loss_spans.

    ``messages`` has node (unique), parent, score, tree, role and text;
    ``tree`` is carried along as the conversation's name.
    """
    said = messages.select(
        "node", "tree", F.struct(
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("turn"),
    )
    turn = F.struct((-F.col("height")).alias("place"), "turn.role", "turn.text")
    paths = best_paths(messages, branches).join(said, "node").groupBy("leaf").agg(
        F.first("tree").alias("tree"), F.array_sort(F.collect_list(turn)).alias("turns")
    )
    return paths.select("leaf", "tree", F.pandas_udf(_format, FORMATTED)("turns").alias("c")).select("leaf", "tree", "c.*")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) as messages that each answer the row before.

    Rows with the same turn follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    node = lambda place: F.concat_ws(":", name, place)
    place = F.col("place")
    return conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("place")).select(
        node(place).alias("node"), F.when(place > 1, node(place - 1)).alias("parent"),
        F.lit(0.0).alias("score"), F.col("conv_id").alias("tree"), "role", "text",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what its formatted text gives when read back."""
    path = new_work_dir(conversations.sparkSession, "messages")
    thread_messages(conversations).write.parquet(path)
    formatted = format_conversations(conversations.sparkSession.read.parquet(path))
    return formatted.select(
        F.col("tree").alias("conv_id"), F.pandas_udf(_read_back, READ_BACK)("formatted", "loss_spans").alias("r")
    ).select("conv_id", "r.*")
