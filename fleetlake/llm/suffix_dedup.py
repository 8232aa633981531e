"""Removing passages that an earlier document already holds, by suffix arrays.

A byte is removed when a string of ``PASSAGE`` bytes covers it that also
starts in a document with a smaller id (a null id comes last).  Texts are
UTF-8; null is empty; matches never cross documents.

Equal strings meet by content, not by document: every window of ``PASSAGE``
bytes belongs to the smallest hash among its short grams, neighbouring
windows with the same smallest hash form one segment, and a segment goes to
the shard of that hash.  Only the hashes go there at first; text follows for
those that several documents have.  A shard keeps equal segments once under
their smallest id and builds a suffix array of those that share their smallest
hash with other segments.  Runs of suffixes with common prefixes of at least
``PASSAGE`` bytes are the repeated strings.  Only the covered stretches go back
to the documents.

Documents are stored in blocks of about ``SHARD_BYTES``.  A block sends each
distinct segment once, with the smallest id that it has there, and spreads the
answer over all occurrences itself.  So a passage that many documents hold
reaches its shard once a block, not once a document; shards work through their
segments in ``PARTS`` parts.  Rows that repeat an id never remove each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.corpus import read_corpus_table, text_or_empty
from fleetlake.llm.suffix_array import common_prefixes, suffix_array
from fleetlake.llm.words import _BASE, _INVERSE, mix, powers, text_bytes
from fleetlake.workspace import new_work_dir, unique_name

PASSAGE = 50
GRAM = 20
SHARD_BYTES = 12 << 20
PARTS = 16
NO_ID = np.iinfo(np.int64).max
SLICE_BYTES = 256 << 10
SEGMENT = (np.int64, np.uint32, np.uint32, np.uint8)  # smallest id, length, number in the shard, part
HASH = (np.uint32, np.uint8)  # part of a smallest hash, whether several ids of the block have it
COVERED = (np.uint32, np.uint32, np.uint32)  # segment, first byte, bytes


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length as one compressed value."""
    return zstandard.ZstdCompressor(level=3).compress(b"".join(a.tobytes() for a in arrays))


def unpack(packed: bytes, *types) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    rows = len(data) // sum(np.dtype(t).itemsize for t in types)
    out, at = [], 0
    for t in types:
        out.append(np.frombuffer(data, dtype=t, count=rows, offset=at))
        at += rows * np.dtype(t).itemsize
    return out


def stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the stretches, one after the other."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - np.append(0, ends[:-1])[:len(starts)], lengths)
    return shift + np.arange(len(shift))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    n = max(0, len(data) - GRAM + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[GRAM:GRAM + n] - sums[:n]) * powers(_INVERSE, n))


def segments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, smallest hash) of the segments of the texts that ``bounds`` cuts ``data`` into."""
    windows = max(0, len(data) - PASSAGE + 1)
    least, width = gram_hashes(data), 1
    grams = PASSAGE - GRAM + 1
    while 2 * width <= grams:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:windows], least[grams - width:grams - width + windows])
    inside = np.zeros(windows, dtype=bool)
    inside[stretches(bounds[:-1], np.maximum(np.diff(bounds) - PASSAGE + 1, 0))] = True
    breaks = np.ones(windows, dtype=bool)
    breaks[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    edge = bounds[bounds < windows]
    breaks[edge] = True
    starts = np.flatnonzero(breaks & inside)
    stops = np.append(np.flatnonzero(breaks | ~inside), windows)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    return starts, ends - starts + PASSAGE - 1, least[starts]


def contents(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each stretch."""
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(text)), out=sums[1:])
    stretch = (sums[starts + lengths] - sums[starts]) * powers(_INVERSE, len(text) + 1)[starts]
    return mix(stretch) + lengths.astype(np.uint64)


def repeated(ids: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(segment, first byte, bytes) of the stretches that a smaller id has too, among the given segments."""
    starts = np.cumsum(lengths) - lengths
    least = _least_of_each(text, starts, lengths)
    order = np.lexsort((ids, least))
    heads = np.flatnonzero(np.append(True, np.diff(least[order]) != 0))
    sizes = np.diff(np.append(heads, len(order)))
    lowest, highest = ids[order][heads], ids[order][heads + sizes - 1]
    met = np.sort(order[np.repeat(lowest != highest, sizes)])
    if len(met) == 0:
        return
    # Equal segments are sorted once, for the smallest id that has them.
    content = contents(text, starts[met], lengths[met])
    order = np.lexsort((ids[met], content))
    met, content = met[order], content[order]
    heads = np.flatnonzero(np.append(True, np.diff(content) != 0))
    group = np.cumsum(np.append(True, np.diff(content) != 0)) - 1
    later = ids[met] > ids[met[heads]][group]
    yield met[later], np.zeros(np.count_nonzero(later), np.int64), lengths[met[later]]

    # A segment shares strings only with others of the same smallest hash.
    _, hash_, contents_of = np.unique(least[met[heads]], return_inverse=True, return_counts=True)
    compared = np.flatnonzero(contents_of[hash_] > 1)
    if len(compared) == 0:
        return
    single = met[heads[compared]]
    own = lengths[single]
    joined = text[stretches(starts[single], own)]
    owner = np.repeat(ids[single], own)
    begins = np.cumsum(own) - own
    window = np.zeros(len(joined), dtype=bool)
    window[stretches(begins, own - PASSAGE + 1)] = True
    sorted_ = suffix_array(joined)
    runs = np.flatnonzero(common_prefixes(joined, sorted_)[sorted_] < PASSAGE)
    runs = runs if len(runs) and runs[0] == 0 else np.append(0, runs)
    first = np.minimum.reduceat(np.where(window[sorted_], owner[sorted_], NO_ID), runs)
    known = np.zeros(len(joined), dtype=bool)
    known[sorted_] = np.repeat(first, np.diff(np.append(runs, len(joined)))) < owner[sorted_]
    known &= window
    rise = np.flatnonzero(known & ~np.append(False, known[:-1]))
    fall = np.flatnonzero(known & ~np.append(known[1:], False)) + PASSAGE
    of = np.searchsorted(begins, rise, side="right") - 1
    start, size, of = rise - begins[of], fall - rise, compared[of]
    same = met[np.isin(group, of) & ~later]  # a document may hold the segment several times
    back = group[np.isin(group, of) & ~later]
    left, right = np.searchsorted(of, back), np.searchsorted(of, back, side="right")
    pick = stretches(left, right - left)
    yield np.repeat(same, right - left), start[pick], size[pick]


def _least_of_each(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The smallest gram hash inside each segment."""
    edges = np.stack([starts, starts + lengths - GRAM + 1], axis=1).reshape(-1)
    hashes = np.append(gram_hashes(text), np.full(GRAM, np.iinfo(np.uint64).max, np.uint64))
    return np.minimum.reduceat(hashes, edges)[::2]


class Block:
    """The segments of a block of texts, equal ones together, in an order that the order of the texts does not change."""

    def __init__(self, texts: pd.DataFrame, shards: int):
        self.data, self.bounds = text_bytes(pa.array(texts["text"], pa.large_string()))
        found, first = [], 0
        while first < len(texts):
            begin = self.bounds[first]
            last = max(first + 1, int(np.searchsorted(self.bounds, begin + SLICE_BYTES, side="right")) - 1)
            part = self.data[begin:self.bounds[last]]
            starts, lengths, least = segments(part, self.bounds[first:last + 1] - begin)
            found.append((starts + begin, lengths, least, contents(part, starts, lengths)))
            first = last
        starts, lengths, least, content = (np.concatenate(a) for a in zip(*found))
        shard = (least % np.uint64(shards)).astype(np.int64)
        part = ((least >> np.uint64(40)) % np.uint64(PARTS)).astype(np.uint8)
        order = np.lexsort((content, part, shard))
        self.starts, self.lengths = starts[order], lengths[order]
        self.ids = texts["key"].to_numpy()[np.searchsorted(self.bounds, self.starts, side="right") - 1]
        # Equal segments have the same smallest hash, and so the same shard and part.
        self.heads = np.flatnonzero(np.diff(content[order], prepend=~content[order][:1]) != 0)
        self.sizes = np.diff(np.append(self.heads, len(order)))
        self.smallest = np.minimum.reduceat(self.ids, self.heads) if len(order) else self.ids
        self.part = part[order][self.heads]
        self.short = (least[order][self.heads] >> np.uint64(8)).astype(np.uint32)
        self.ends = np.searchsorted(shard[order][self.heads], np.arange(shards + 1))

    def _shards(self) -> Iterator[tuple[int, slice]]:
        """The shards that the block has segments for, and which distinct segments these are."""
        for number in np.flatnonzero(np.diff(self.ends)).tolist():
            yield number, slice(self.ends[number], self.ends[number + 1])

    def hashes(self) -> pd.DataFrame:
        """One row for each shard: the short hashes of the segments that belong there, each once, in order."""
        rows = []
        for number, own in self._shards():
            order = np.argsort(self.short[own], kind="stable")
            short, ids = self.short[own][order], self.smallest[own][order]
            heads = np.flatnonzero(np.append(True, short[1:] != short[:-1]))
            several = np.minimum.reduceat(ids, heads) != np.maximum.reduceat(ids, heads)
            rows.append((number, pack(short[heads], several.astype(np.uint8))))
        return pd.DataFrame(rows, columns=["shard", "hashes"]).astype({"shard": "int64"})

    def distinct(self, shared: pd.DataFrame) -> pd.DataFrame:
        """One row for each shard: the distinct segments with ``shared`` hashes and their text."""
        rows, marks = [], dict(zip(shared["shard"], shared["marks"]))
        for number, own in self._shards():
            if number not in marks:
                continue
            hashes, of = np.unique(self.short[own], return_inverse=True)
            places = np.flatnonzero(np.unpackbits(unpack(marks[number], np.uint8)[0], count=len(hashes))[of])
            heads = places + self.ends[number]
            starts, lengths = self.starts[self.heads[heads]], self.lengths[self.heads[heads]]
            rows.append((number, pack(self.smallest[heads], lengths.astype(np.uint32), places.astype(np.uint32), self.part[heads]),
                         pack(self.data[stretches(starts, lengths)])))
        return pd.DataFrame(rows, columns=["shard", "segments", "text"]).astype({"shard": "int64"})

    def gone(self, answers: pd.DataFrame) -> np.ndarray:
        """Which bytes of the block a smaller id has too."""
        later = self.ids > np.repeat(self.smallest, self.sizes)
        begins, sizes = [self.starts[later]], [self.lengths[later]]
        for shard, covered in zip(answers["shard"], answers["covered"]):
            segment, start, size = (a.astype(np.int64) for a in unpack(covered, *COVERED))
            segment += self.ends[shard]
            times = self.sizes[segment]
            begins.append(self.starts[stretches(self.heads[segment], times)] + np.repeat(start, times))
            sizes.append(np.repeat(size, times))
        begin, n = np.concatenate(begins), len(self.data) + 1
        depth = np.bincount(begin, minlength=n) - np.bincount(begin + np.concatenate(sizes), minlength=n)
        return np.cumsum(depth)[:-1] > 0


def meet(frame: pd.DataFrame) -> pd.DataFrame:
    """For each block that sent hashes to a shard, marks for those that several ids or blocks have."""
    sent = [unpack(h, *HASH) for h in frame["hashes"]]
    hashes, of = np.unique(np.concatenate([h for h, _ in sent]), return_inverse=True)
    shared = np.bincount(of, minlength=len(hashes)) > 1
    shared[of[np.concatenate([several for _, several in sent]) > 0]] = True
    marks = np.split(shared[of], np.cumsum([len(h) for h, _ in sent])[:-1])
    out = frame[["block", "shard"]].assign(marks=[pack(np.packbits(m)) if m.any() else None for m in marks])
    return out[out["marks"].notna()]


def match(frame: pd.DataFrame) -> pd.DataFrame:
    """For each block that sent segments to a shard, the stretches of them that a smaller id has too."""
    rows = [unpack(s, *SEGMENT) for s in frame["segments"]]
    texts = [unpack(t, np.uint8)[0] for t in frame["text"]]
    found: list[list] = [[] for _ in rows]
    for part in range(PARTS):
        fields, text = [], []
        for number, (row, data) in enumerate(zip(rows, texts)):
            first, last = np.searchsorted(row[3], [part, part + 1])
            if first < last:
                fields.append((row[0][first:last], row[1][first:last], np.full(last - first, number), row[2][first:last]))
                begin = int(row[1][:first].sum())
                text.append(data[begin:begin + int(row[1][first:last].sum())])
        if not fields:
            continue
        ids, length, sender, place = (np.concatenate(a) for a in zip(*fields))
        for segment, start, size in repeated(ids, length.astype(np.int64), np.concatenate(text)):
            order = np.argsort(sender[segment], kind="stable")
            ends = np.searchsorted(sender[segment][order], np.arange(len(rows) + 1))
            for number in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[number]:ends[number + 1]]
                found[number].append([a.astype(np.uint32) for a in (place[segment[own]], start[own], size[own])])
    out = frame[["block", "shard"]].assign(
        covered=[pack(*(np.concatenate(a) for a in zip(*parts))) if parts else None for parts in found])
    return out[out["covered"].notna()]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes (``kept``) of every row of ``docs``."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), text_or_empty().alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // SHARD_BYTES))
    table = unique_name("text_blocks")
    docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition(
        blocks, "block").write.bucketBy(blocks, "block").option("path", new_work_dir(spark, table)).saveAsTable(table)
    texts = spark.table(table)

    def hashes(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        return Block(own, blocks).hashes().assign(block=key[0])

    def cut(key: tuple, own: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        if shared.empty:
            return pd.DataFrame(columns=["shard", "segments", "text", "block"])
        return Block(own, blocks).distinct(shared).assign(block=key[0])

    def clean(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(own, blocks)
        gone, bounds = block.gone(answers), block.bounds
        rises = gone & ~np.append(False, gone[:-1])[:len(gone)]
        edges = bounds[bounds < len(gone)]
        rises[edges] = gone[edges]
        removed, spans = (np.append(0, np.cumsum(a))[bounds] for a in (gone, rises))
        kept, ends = block.data[~gone], bounds - removed
        return pd.DataFrame({
            "doc_id": own["key"].astype("Int64").mask(own["doc_id"].isna()), "n_bytes": np.diff(bounds), "n_removed": np.diff(removed),
            "n_spans": np.diff(spans), "kept": [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])],
        })

    shared = texts.groupBy("block").applyInPandas(hashes, "shard long, hashes binary, block long").groupBy(
        "shard").applyInPandas(meet, "block long, shard long, marks binary")
    covered = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
        cut, "shard long, segments binary, text binary, block long"
    ).groupBy("shard").applyInPandas(match, "block long, shard long, covered binary")
    return texts.groupBy("block").cogroup(covered.groupBy("block")).applyInPandas(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when passages of earlier documents are removed."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
