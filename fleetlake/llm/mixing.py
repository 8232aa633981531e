"""Mixing document sources to target weights by systematic sampling.

The mix has as many words as the corpus.  Sources share it by weight, but no
source may give more than ``MAX_REPEATS`` times its own size; what a full
source cannot take is shared among the others by weight again.  A source's
documents are all expected ``target / size`` times.  They are laid out in
order of length, their expected copies are summed up, one random offset per
source is added, and a document is emitted once for every integer that its
stretch of the running sum crosses.

The running sum is built from per-cell counts (source, length class, block),
so no source is ever numbered in one task.  A null text has no words; a null
source is a source of its own.  Rows may repeat: each is a document.  The same
input gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.corpus import WORD_PATTERN, read_corpus_table, text_or_empty
from fleetlake.workspace import shared_root

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
ROWS_PER_BLOCK = 200_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source_key, source_size) with the words each source gives to the mix.

    Works on one row per source.  Sources are visited from the one that
    fills up first; a source is full when its share of what is left reaches
    its limit, and the sources behind the last full one share the rest (levels
    computed further on count a source as full that is not, and are lower).
    """
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS]),
        ((F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS) + 1).cast("int"),
    )
    limit = F.lit(float(MAX_REPEATS)) * F.col("source_size")
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
    )
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(level * F.col("weight"))
    return shared.select("source_key", "source_size", target.alias("target"))


def _key(name: str) -> Column:
    """A source's name behind a mark, and '' for null, so that it joins and groups as a plain key."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))


def sized_rows(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each document's ``columns`` as a struct ``row``, with its words, its source and a tie-breaker."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        _key("source").alias("source_key"),
        F.xxhash64("doc_id", "text").alias("tie"),
    )


def with_copies(rows: DataFrame, seed: int = 0) -> DataFrame:
    """``row`` and ``size`` of :func:`sized_rows`, with source_size, target and copies to take."""
    shared_root(rows.sparkSession)
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    rows = rows.withColumn("class", F.floor(4 * F.log2(F.col("size") + 1)).cast("int")).withColumn(
        "block", F.pmod("tie", F.lit(blocks))
    )
    cell = ["source_key", "class", "block"]
    cells = rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("words"))
    cells = cells.checkpoint()
    targets = source_targets(
        cells.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    )
    earlier = Window.partitionBy("source_key").orderBy("class", "block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = cells.select(
        *cell, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    ).join(targets, "source_key")
    place = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "tie"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    # In 1024ths, so that whole rates stay exact when the offset is added.
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1024)) / 1024
    crossed = lambda upto: F.floor(upto * rate + offset)
    upto = F.col("start") + F.col("place")
    return (
        rows.withColumn("place", place)
        .join(starts, cell)
        .select("row", "size", "source_size", "target",
                (crossed(upto) - crossed(upto - 1)).alias("copies"))
    )


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, columns unchanged."""
    taken = with_copies(sized_rows(docs, docs.columns), seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_copies(sized_rows(docs, ["doc_id"])).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
