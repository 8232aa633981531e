"""Hard negatives for training embeddings: vectors of other classes nearly as close as a positive.

Scores are exact integer inner products.  Components are scaled and rounded
down to integers, and several candidates are scored by one multiplication: a
bias makes their components positive, shifts put them into separate fields of
one wide number, and the sum of its products with an anchor's components holds
one score in each field.  As long as the fields fit into the 53 bits that a
double holds exactly, the sums are fast matrix products; wider components go
through Python's unbounded integers.

Every anchor meets every row.  Anchors and candidates are dealt into blocks of
bounded size, each pair of blocks is one small task, and each returns only the
few best rows per anchor.  A first pass finds the anchors' positives, a second
the negatives that each positive allows.  Equal vectors and frequent labels
therefore cost no more than others.

Rows with a null id, label or vector, and vectors with a null or non-finite
component, take no part.  Of rows that repeat an id, the one with the smallest
label, then vector, takes part.  Vectors of different lengths are never
compared.  Scores must fit 64 bits; a larger one ends the job with an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.workspace import new_work_dir

SCALE = 256
ANCHORS_PER_BLOCK = 2048
ROWS_PER_BLOCK = 16384
SCORES_AT_ONCE = 1 << 21
EXACT_BITS = 53
FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each anchor its inner products with all rows, both integers, exactly."""
    low_a, low_b = min(0, int(anchors.min())), min(0, int(rows.min()))
    high_a, high_b = int(anchors.max()) - low_a, int(rows.max()) - low_b
    size = anchors.shape[1]
    bits = (size * max(high_a, 1) * max(high_b, 1)).bit_length()
    exact = bits <= EXACT_BITS
    kind, fields = (np.float64, EXACT_BITS // bits) if exact else (object, 8)
    biased = np.zeros((-(-len(rows) // fields) * fields, size), dtype=kind)
    biased[:len(rows)] = rows.astype(kind) - low_b
    wide = sum(biased[i::fields] * 2 ** (bits * i) for i in range(fields)).T
    whole = np.int64 if exact else object
    # What the biases add to (a - low_a)(b - low_b), summed up over the components.
    added = low_a * rows.astype(whole).sum(axis=1) - size * low_a * low_b
    step = max(1, SCORES_AT_ONCE // len(rows))
    for start in range(0, len(anchors), step):
        part = anchors[start:start + step]
        sums = (part.astype(kind) - low_a) @ wide
        scores = np.empty((len(part), len(biased)), dtype=whole)
        for i in range(fields):
            rest = np.floor(sums * 2.0 ** -bits) if exact else sums >> bits
            scores[:, i::fields] = sums - rest * 2 ** bits
            sums = rest
        scores = scores[:, :len(rows)] + added + low_b * part.astype(whole).sum(axis=1)[:, None]
        yield from scores.astype(np.int64)


def _first(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores, highest first, ties in order of place."""
    if len(places) > k:
        least = np.partition(scores[places], -k)[-k]
        places = places[scores[places] >= least]
    return places[np.argsort(-scores[places], kind="stable")][:k]


def _usable(rows: DataFrame) -> DataFrame:
    """id, label and scaled vector of the rows that take part, one for each id."""
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    row = F.struct("label", F.transform("vector", lambda v: F.floor(v * SCALE)).alias("vector"))
    return rows.withColumn("vector", F.col("vector").cast("array<double>")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite
    ).groupBy("id").agg(F.min(row).alias("row")).select("id", "row.label", "row.vector", F.size("row.vector").alias("size"))


def _dealt(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _in_blocks(anchors: DataFrame, rows: DataFrame, search) -> DataFrame:
    """``search(anchors, rows)`` applied to every pair of a block of anchors and a block of rows.

    A block of anchors travels as a single row, so that the number of rows
    moved stays far below the number of rows read.
    """
    n_anchors = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    n_rows = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    packed = anchors.withColumn("a", _dealt(n_anchors)).groupBy("size", "a").agg(
        F.collect_list(F.struct(*anchors.columns)).alias("anchors")
    ).select(F.col("size").alias("size"), "a", *[
        (F.flatten("anchors.vector") if c == "vector" else F.col(f"anchors.{c}")).alias(c)
        for c in anchors.columns if c != "size"
    ]).withColumn("b", _every(n_rows))

    def run(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            block = block.sort_values("id", ignore_index=True)
            vectors = np.stack(block["vector"].to_numpy())
            row = asked.iloc[0]
            wanted = np.asarray(row["vector"]).reshape(-1, vectors.shape[1])
            for i, scores in enumerate(packed_products(wanted, vectors)):
                found += search(row, i, block, scores)
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "id", "score"]).astype("int64")

    keys = ["size", "a", "b"]
    dealt_rows = rows.withColumn("b", _dealt(n_rows)).withColumn("a", _every(n_anchors))
    return packed.groupBy(*keys).cogroup(dealt_rows.groupBy(*keys)).applyInPandas(run, FOUND)


def _ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column | str, positives: int = 5, negatives: int = 5,
         least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``rows`` has id, label and vector.  An anchor's positives are the first
    other rows of its label.  Negatives of a positive are the first rows of
    other labels that score at most as high as it and at least
    ``least_percent`` of it.  Higher scores come first, ties by smaller id.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "scaled-vectors")
    _usable(rows).write.parquet(path)
    usable = spark.read.parquet(path)
    anchors = usable.where(is_anchor)

    def nearest_of_label(asked, i, block, scores):
        own = asked["id"][i]
        same = np.flatnonzero((block["label"].to_numpy() == asked["label"][i]) & (block["id"].to_numpy() != own))
        return [(own, 0, 0, block["id"].iat[j], scores[j]) for j in _first(scores, same, positives)]

    def negatives_of_positives(asked, i, block, scores):
        other = np.flatnonzero(block["label"].to_numpy() != asked["label"][i])
        found = []
        for positive in asked["positives"][i]:
            top = int(positive["score"])
            # Multiples of 100 could exceed 64 bits, so the bound is rounded up instead.
            inside = other[(scores[other] <= top) & (scores[other] >= -(-least_percent * top // 100))]
            found += [(asked["id"][i], positive["id"], top, block["id"].iat[j], scores[j])
                      for j in _first(scores, inside, negatives)]
        return found

    path = new_work_dir(spark, "positives")
    _ranked(_in_blocks(anchors, usable, nearest_of_label), positives, "anchor_id").groupBy(
        F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")).write.parquet(path)
    served = anchors.join(spark.read.parquet(path), "id")
    found = _in_blocks(served, usable, negatives_of_positives)
    return _ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
