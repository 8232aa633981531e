"""Near-duplicate documents: a Jaccard join of word-shingle sets by PartEnum signatures.

Two documents link when their sets of distinct three-word shingles have a
Jaccard similarity of at least ``SIMILAR_PERCENT``.  Set sizes fall into bands
so that linked sets are in the same or in neighbouring bands, where at most
``k`` shingles can differ.  The shingle domain is partitioned into pairs of
partitions, and each subset that leaves one partition of a pair out gives one
signature.  With ``k + m`` partitions, linked sets share at least ``m``
signatures.  So every set can do without its ``m - 1`` most frequent ones: the
rarest signature that two linked sets share is never among them.  This spares
comparing unrelated texts that only have some common passages.

Documents with the same set are one node.  Signatures
travel packed, many to a row, to the shard that tells which of them several
nodes have; a batch sends each signature there only once, however many of its
nodes have it.

The members of a signature's bucket are compared with one pivot, the member
that shares signatures with the most others (the text that the others were
copied from, if it is there); where this leaves several components in a
bucket, members of different components are paired.  Shingles are only
fetched for pairs whose sketches allow a link: a set's sketch is the parity of
its shingles in each of as many cells as it has shingles, and two sketches
never differ in more cells than the sets in shingles.  No link is lost, and no bucket is
expanded into all its pairs.

Shingles and sets are told apart by 64-bit hashes.  A document of one or two
words has one shingle; one without words (or with a null text) links with
nothing.  Documents that share an id are separate nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.arrow_text import by_size, small_batches
from fleetlake.llm.corpus import read_corpus_table, text_or_empty
from fleetlake.llm.packing import pack, unpack
from fleetlake.llm.words import mix, word_hashes
from fleetlake.operators.graph import connected_components
from fleetlake.workspace import new_work_dir

WORDS = 3
SIMILAR_PERCENT = 90
# Frequent signatures that a set can do without, for each shingle that may differ (and two more).
SPARED = 0.25
SKETCH_BITS = 512  # at least
# Bytes of text whose signatures one shard holds.
SHARD_BYTES = 16 << 20
# Bytes of text and signatures that are handled together, so that the arrays made from them stay small.
TEXT_AT_ONCE = 512 << 10
SENT_AT_ONCE = 100_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    hashes, bounds = word_hashes(texts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        own = hashes[start:end]
        length = min(words, len(own))
        joined = np.zeros(max(0, len(own) - length + 1) if length else 0, dtype=np.uint64)
        for i in range(length):
            joined = mix(joined + own[i:i + len(joined)] + np.uint64(i + 1))
        yield np.unique(joined)


@lru_cache(maxsize=None)
def band_of(size: int, percent: int) -> tuple[int, int, int]:
    """(number, largest size, largest size of the next band) of the band that holds ``size``."""
    number, top = 0, 1
    while top < size:
        number, top = number + 1, (top + 1) * 100 // percent
    return number, top, (top + 1) * 100 // percent


def bands(size: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(number, pairs of partitions, signatures to do without) of a set's own band and of the next.

    A band whose sets are too small to differ in any shingle needs no signatures.
    """
    number, *tops = band_of(size, percent)
    for band, top in enumerate(tops, number):
        differing = (100 - percent) * 2 * top // (100 + percent)
        if differing:
            pairs = (differing + 4 + int(SPARED * differing)) // 2
            yield band, pairs, 2 * pairs - differing - 1


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The set's signatures, 48 bits each, of which the lowest is that of the band's number.

    Signatures that are equal by chance only cost a comparison.
    """
    out = [np.empty(0, dtype=np.uint64)]
    for band, pairs, _ in bands(len(shingles), percent):
        salted = mix(shingles + np.uint64(band + 1))
        place = (salted % np.uint64(2 * pairs)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        sums = np.zeros(len(order) + 1, dtype=np.uint64)
        np.cumsum(mix(salted)[order], out=sums[1:])
        ends = np.searchsorted(place[order], np.arange(2 * pairs + 1))
        content = sums[ends[1:]] - sums[ends[:-1]]
        signed = mix(mix(content) + np.arange(2 * pairs, dtype=np.uint64) + np.uint64(band << 32))
        out.append((signed >> np.uint64(17) << np.uint64(1)) + np.uint64(band & 1))
    return np.concatenate(out)


def spared(size: int, percent: int) -> list[int]:
    """How many frequent signatures a set can do without in its even and in its odd band."""
    out = [0, 0]
    for band, _, count in bands(size, percent):
        out[band & 1] = count
    return out


def set_hash(shingles: np.ndarray) -> int:
    """A 64-bit name of the set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles in each cell, as 64-bit words.

    The number of cells is a power of two, so that a longer sketch folds into a shorter one.
    """
    length = max(SKETCH_BITS, 1 << len(shingles).bit_length())
    cells = np.bincount((shingles % np.uint64(length)).astype(np.int64), minlength=length)
    return np.packbits((cells & 1).astype(bool)).view(np.int64)


def may_link(percent: int) -> Column:
    """Whether sizes and sketches (size, sketch, a_size, a_sketch) allow two sets to be similar enough.

    Sizes that allow it differ by less than twice, and their sketches by one folding at most.
    """
    length = F.least(F.size("a_sketch"), F.size("sketch"))

    def folded(name: str) -> Column:
        halves = F.slice(name, F.lit(1), length), F.slice(name, length + 1, length)
        return F.when(F.size(name) > length, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(name))

    cells = F.zip_with(folded("a_sketch"), folded("sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(cells, F.lit(0), lambda total, x: total + x)
    near = 100 * F.least("a_size", "size") >= percent * F.greatest("a_size", "size")
    return F.when(near, (100 + percent) * differing <= (100 - percent) * (F.col("a_size") + F.col("size")))


def _nodes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, text_key and the set's node, size, sketch and spared signatures for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, most=TEXT_AT_ONCE):
                sets = list(shingle_sets(part.column(2), words))
                yield pa.RecordBatch.from_arrays(
                    part.columns[:2] + [
                        pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
                        pa.array([spared(len(s), percent) for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text_key", "node", "size", "sketch", "spared"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), text_or_empty().alias("text")).mapInArrow(
        run, f"doc_id {key}, text_key long, node long, size long, sketch array<long>, spared array<long>"
    )


def _shingles(docs: DataFrame, words: int) -> DataFrame:
    """(node, shingles) of the texts of ``docs``, each node once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch, most=TEXT_AT_ONCE):
                sets = list(shingle_sets(part.column(0), words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_hash(s) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["node", "shingles"])

    sets = docs.select(text_or_empty().alias("text")).mapInArrow(run, "node long, shingles array<long>")
    return sets.groupBy("node").agg(F.first("shingles").alias("shingles"))


def _packed(found: dict[int, np.ndarray], shards: int) -> pa.RecordBatch:
    """The signatures of a batch of nodes, one row per shard.

    A signature's first node goes to the signature's shard.  Its other nodes
    need no further look, as the signature is known to be shared, and go to
    shards of their own (negative numbers).  An owner's lowest bit tells that
    the signature is known to be shared.
    """
    signed = np.concatenate(list(found.values()))
    owners = np.repeat(np.array(list(found), dtype=np.int64).view(np.uint64), [len(s) for s in found.values()])
    order = np.lexsort((owners, signed))
    signed, owners = signed[order], owners[order]
    again = np.append(False, signed[1:] == signed[:-1])
    known = again | np.append(again[1:], False)
    shard = (signed % np.uint64(shards)).astype(np.int64)
    shard = np.where(again, -1 - (owners % np.uint64(shards)).astype(np.int64), shard)
    order = np.argsort(shard, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        nodes, of = np.unique(owners[part], return_inverse=True)
        rows.append((shard[part[0]], pack(signed[part], True),
                     pack(of.astype(np.uint64) * np.uint64(2) + known[part].astype(np.uint64), False), pack(nodes, True)))
    types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["shard", "signatures", "owners", "nodes"])


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """(signature, node) of a shard's signatures that several nodes have."""
    marks = [unpack(o, False) for o in rows["owners"]]
    signed = np.concatenate([unpack(s, True) for s in rows["signatures"]])
    owners = np.concatenate([unpack(n, True)[m >> np.uint64(1)] for n, m in zip(rows["nodes"], marks)])
    known = np.concatenate(marks) & np.uint64(1)
    order = np.lexsort((owners, signed))
    signed, owners, known = signed[order], owners[order], known[order]
    starts = np.flatnonzero(np.append(True, signed[1:] != signed[:-1]))
    fresh = np.append(True, owners[1:] != owners[:-1])
    fresh[starts] = True
    shared = (np.add.reduceat(fresh.astype(np.int64), starts) > 1) | (np.maximum.reduceat(known, starts) > 0)
    kept = fresh & np.repeat(shared, np.diff(np.append(starts, len(signed))))
    return pd.DataFrame({"signature": signed[kept].view(np.int64), "node": owners[kept].view(np.int64)})


def shared_signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(signature, node) of all signatures that several nodes have; a row may repeat."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        waiting = 0
        for batch in batches:
            for part in by_size(batch, most=TEXT_AT_ONCE):
                for shingles in shingle_sets(part.column(0), words):
                    node = set_hash(shingles)
                    if len(shingles) and node not in found:
                        found[node] = signatures(shingles, percent)
                        waiting += len(found[node])
                if waiting > SENT_AT_ONCE:
                    yield _packed(found, shards)
                    found, waiting = {}, 0
        if waiting:
            yield _packed(found, shards)

    sent = docs.select(text_or_empty().alias("text")).mapInArrow(
        send, "shard long, signatures binary, owners binary, nodes binary")
    return sent.groupBy("shard").applyInPandas(_meet, "signature long, node long")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id, component and text_key of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links reach, itself included
    (null only if all of them are null); ``component`` names the group also then, and
    ``text_key`` is a hash of the text.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shingle-signatures")

    def stored(df: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def links_among(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) of nodes that are similar enough."""
        # One document stands for each node; ids that repeat only bring sets that no pair asks for.
        asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        asked = stored(asked.join(nodes, "node").select("first_id").distinct(), f"{name}-asked")
        texts = docs.select("doc_id", "text").join(asked, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
        shingles = stored(_shingles(texts, words), f"{name}-shingles")
        one = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
        two = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
        compared = pairs.join(one, "a").join(two, "b").select(
            "a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("common"),
            (F.size("a_set") + F.size("b_set")).alias("sizes"),
        )
        return stored(compared.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select(
            F.col("a").alias("src"), F.col("b").alias("dst")), name)

    rows = stored(_nodes(docs, words, percent), "rows")
    nodes = stored(rows.where("size > 0").groupBy("node").agg(
        F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("spared").alias("spared"),
        F.min("doc_id").alias("first_id")), "nodes")
    shared = stored(shared_signatures(docs, words, percent), "shared")
    bucket = Window.partitionBy("signature")
    frequent_first = Window.partitionBy("node", F.col("signature") % 2).orderBy(F.desc("sharing"), "signature")
    shared = stored(
        shared.withColumn("sharing", F.count(F.lit(1)).over(bucket)).join(nodes.select("node", "spared"), "node")
        .withColumn("place", F.row_number().over(frequent_first))
        .where(F.col("place") > F.get("spared", (F.col("signature") % 2).cast("int"))).select("signature", "node", "sharing"),
        "rare",
    )
    members = stored(shared.groupBy("node").agg(F.sum("sharing").alias("sharing")), "members")
    pivoted = stored(
        shared.drop("sharing").join(members, "node").withColumn("pivot", F.max(F.struct("sharing", "node")).over(bucket)["node"])
        .where("pivot != node").select("signature", "node", "pivot"),
        "pivoted",
    )
    members = members.select("node")
    sketched = nodes.select("node", "size", "sketch")
    pivots = sketched.select(*[F.col(c).alias(f"a_{c}") for c in sketched.columns])
    stars = pivoted.select(F.col("pivot").alias("a_node"), "node").distinct().join(sketched, "node").join(
        pivots, "a_node").where(may_link(percent)).select(F.col("a_node").alias("a"), F.col("node").alias("b"))
    links = links_among(stored(stars, "stars"), "links")
    found = stored(connected_components(members, links), "found")

    placed = stored(
        pivoted.join(found, "node").withColumn("low", F.min("component").over(bucket))
        .withColumn("high", F.max("component").over(bucket)).where("low != high")
        .select("signature", "node", "component").join(sketched, "node"),
        "placed",
    )
    one = placed.select("signature", *[F.col(c).alias(f"a_{c}") for c in ("node", "size", "component", "sketch")])
    apart = one.join(placed, "signature").where(
        (F.col("a_node") < F.col("node")) & (F.col("a_component") != F.col("component")) & may_link(percent)
    ).select(F.col("a_node").alias("a"), F.col("node").alias("b")).distinct()
    more = links_among(stored(apart, "apart"), "more")
    components = connected_components(members, links.unionByName(more))

    smallest = nodes.select("node", "first_id").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = stored(smallest, "components")
    ids = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = smallest.join(ids, "component").select("node", "component", "component_id")
    return rows.select("doc_id", "text_key", "node", "size").join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "component", "text_key",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus' documents with the group of near duplicates each belongs to."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, all columns unchanged.

    The first row is the one with the smallest doc_id (null last).  Documents
    without words are no near duplicates and stay, and so do repeats of the
    first row that have its id and text.
    """
    rows = near_duplicates(docs, words, percent)
    group = F.coalesce(F.col("component"), F.xxhash64("doc_id", "text_key"))
    first = rows.groupBy(group, F.col("n_shingles") > 0).agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    ).select(F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_key"))
    return docs.join(first, same, "left_semi")
