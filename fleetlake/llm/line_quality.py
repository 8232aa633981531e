"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own features and those of its neighbouring
lines say how good it looks, and a transition weight says how far neighbours
agree.  Forward-backward gives each line's marginal probability of being
good; a document's score is their mean, weighted by line length.

The field is trained on at most ``TRAINING_DOCUMENTS`` labelled documents of
at most ``TRAINING_LINES`` lines, whose lines take the document's label; no
label, language, source or id is a feature.  Everything else covers all
documents and whole texts.  A text without any visible character scores the
share of good documents in the training sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.arrow_text import by_size
from fleetlake.llm.corpus import held_out, read_corpus_table, text_or_empty
from fleetlake.llm.words import hash_words, mix, text_bytes

TRAINING_DOCUMENTS = 4_000
TRAINING_LINES = 1_000
THRESHOLD = 0.3
FOLDS = 5
STEPS = 200
# Bytes of text handled together: a line's features take about ten times its bytes.
TEXT_AT_ONCE = 512 << 10

# Classes of bytes: small and capital letters, digits, blanks, sentence signs, other signs,
# and the two halves of continuation bytes (accented capitals are in the first one).
_CLASS = np.full(256, 5)
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[0x20, *range(0x09, 0x0E)]] = 3
_CLASS[[ord(c) for c in ".,;:?'\"-()"]] = 4
_CLASS[0x80:0xA0] = 6
_CLASS[0xA0:] = 7
CLASSES = 8


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, visible bytes) of every line and the offsets of each text's first line."""
    data, bounds = text_bytes(texts)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True
    first[1:] |= data == 0x0A
    first[len(data)] = False
    starts = np.flatnonzero(first)
    line_bounds = np.searchsorted(starts, bounds)
    line = np.cumsum(first[:-1]) - 1
    n = len(starts)
    counts = np.bincount(line * CLASSES + _CLASS[data], minlength=n * CLASSES).reshape(n, CLASSES).astype(float)
    visible = counts.sum(axis=1) - counts[:, 3]
    hashes, at = hash_words(data, bounds)
    of = line[at]
    words = np.bincount(of, minlength=n)
    again = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])], minlength=n)
    _, one_each = np.unique(mix(hashes + of.astype(np.uint64)), return_index=True)
    distinct = np.bincount(of[one_each], minlength=n)
    some, said = np.maximum(visible, 1)[:, None], np.maximum(words, 1)
    shares = np.concatenate([
        counts / some, (again / said)[:, None], (1 - distinct / said)[:, None], (words[:, None] / some),
    ], axis=1)
    own = np.concatenate([shares, np.sqrt(shares), np.log1p(visible)[:, None]], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    inner = np.zeros(n + 1, dtype=bool)
    inner[line_bounds] = True
    before[inner[:-1]] = 0
    after[inner[1:]] = 0
    return np.concatenate([own, before, after], axis=1), visible, line_bounds


def marginals(good: np.ndarray, stay: float, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``good`` is each line's log-odds of being good on its own, ``stay`` the
    weight of two neighbours agreeing, and ``bounds`` the chains' offsets.
    Returns each line's probability of being good and, for each line but a
    chain's first, that of agreeing with the line before.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = bounds[:-1][order], lengths[order]
    # Log-odds of "good" that reach a line from the lines before it, and from those after it.
    passed = lambda odds: np.logaddexp(stay + odds, 0) - np.logaddexp(odds, stay)
    forward, backward = np.zeros(len(good)), np.zeros(len(good))
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest + 1), side="left")  # chains with more lines than t
    for t in range(1, longest):
        at = heads[:active[t]] + t
        forward[at] = passed(forward[at - 1] + good[at - 1])
    for t in range(longest - 1, 0, -1):
        at = heads[:active[t]] + t
        backward[at - 1] = passed(backward[at] + good[at])
    both = 1 / (1 + np.exp(-np.clip(forward + good + backward, -500, 500)))
    left, right = np.zeros(len(good)), good + backward
    left[1:] = (forward + good)[:-1]
    same = np.logaddexp(stay + left + right, stay)
    return both, np.exp(same - np.logaddexp(same, np.logaddexp(left, right)))


@dataclass
class LineField:
    """A trained field: standardized feature weights, transition weight and base rate."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    stay: float
    base_rate: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        features, visible, bounds = line_features(texts)
        good = ((features - self.mean) / self.scale) @ self.weights + self.bias
        probability, _ = marginals(good, self.stay, bounds)
        sums = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[bounds])
        weight = sums(visible)
        return np.where(weight > 0, np.clip(sums(visible * probability) / np.maximum(weight, 1), 0, 1), self.base_rate)


def train(texts: list[str], labels: list[int]) -> LineField:
    """Fit a field by gradient ascent on the likelihood of the lines' labels."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
    parts = [line_features(part.column(0)) for part in by_size(batch)] or [line_features(batch.column(0))]
    features = np.concatenate([own for own, _, _ in parts])
    bounds = np.append(0, np.cumsum(np.concatenate([np.diff(lines) for _, _, lines in parts])))
    base_rate = float(np.mean(labels)) if labels else 1.0
    mean = features.mean(axis=0) if len(features) else np.zeros(features.shape[1])
    scale = (features.std(axis=0) if len(features) else np.zeros(features.shape[1])) + 1e-3
    x = (features - mean) / scale
    lines = np.diff(bounds)
    y = np.repeat(np.array(labels, dtype=float), lines)
    # Long documents have many lines and the same single label, so each document weighs the same.
    weight = np.repeat(1 / np.maximum(lines, 1), lines) / max(1, len(labels))
    inner = np.ones(len(y), dtype=bool)
    inner[bounds[:-1][lines > 0]] = False
    theta, speed, power = np.zeros(x.shape[1] + 2), 0.0, 0.0
    for step in range(1, STEPS + 1):
        good, same = marginals(x @ theta[:-2] + theta[-2], theta[-1], bounds)
        error = weight * (y - good)
        gradient = np.concatenate([x.T @ error, [error.sum(), (weight * inner * (1 - same)).sum()]]) - 1e-3 * theta
        speed = 0.9 * speed + 0.1 * gradient
        power = 0.99 * power + 0.01 * gradient**2
        theta += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-9)
    return LineField(mean, scale, theta[:-2], float(theta[-2]), float(theta[-1]), base_rate)


def train_on(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit a field on a bounded sample of the documents that ``labels`` (doc_id, quality) covers."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(chosen), "doc_id").where(
        F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) < TRAINING_LINES
    ).orderBy(F.xxhash64("doc_id"), "text").limit(TRAINING_DOCUMENTS).collect()
    return train([r.text for r in sample], [r.quality for r in sample])


def score_quality(docs: DataFrame, field: LineField, score: str = "score") -> DataFrame:
    """``docs`` with a column named ``score`` added (or replaced)."""
    columns = [c for c in docs.columns if c != score]
    at = columns.index("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, at, TEXT_AT_ONCE):
                scores = field.scores(part.column(at).fill_null(""))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*columns, score])

    return docs.select(*columns).mapInArrow(run, f"{fields}, `{score}` double")


def keep_good(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs`` that score at least ``THRESHOLD``, all columns unchanged."""
    score = max(docs.columns, key=len) + "_score"  # a name that no column has
    return score_quality(docs, field, score).where(F.col(score) >= THRESHOLD).drop(score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; the field never sees the labels of held-out ones."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out("doc_id", FOLDS))
    return score_quality(docs, train_on(docs, labels)).select(
        "doc_id", held_out("doc_id", FOLDS).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
