"""Stretches of a text that repeat the same words over and over, and texts with them collapsed.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, at least ``REPEATS`` periods long, that no neighbouring word
extends.  Stuck generators, templates and copied lines leave such runs.

Runs are found at dyadic scales.  At scale t, positions are selected by the
hashes of the t words that follow them: a position counts when its hash, or the
one t words later, is the smallest in between.  Equal surroundings therefore
select the same positions, and two neighbouring selected positions followed by
the same 2t words propose their distance as a period.  Stretches that repeat
with at most a quarter of t would select too much or nothing; they are left
out, as a smaller scale has found them, and the smallest periods are read off
directly.  Every proposal is then compared word by word, so hashes decide only
where to look.

The words of many texts are handled at once, with a separator after each text
that occurs nowhere else, so no run reaches into the next text.  Memory is
about ten times the size of the longest text.

Null and empty texts have no runs and collapse to the empty text.  Every row
of the input gives one row, rows that repeat an id too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.arrow_text import map_texts
from fleetlake.llm.words import mix

REPEATS = 4
LEAST_WORDS = 6
SMALL_PERIODS = (1, 2, 3)
NOWHERE = np.uint64(2**64 - 1)
RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _stretches(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of True starts and where it ends."""
    edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Marks the positions from each ``first`` up to its ``end``."""
    depth = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    padded = np.full(-(-len(values) // width) * width, NOWHERE)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    until = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    last = len(values) - width + 1
    return np.minimum(since[:last], until[width - 1:width - 1 + last])


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays of one length share."""
    done, step = 0, 64
    while done < len(a):
        differ = np.flatnonzero(a[done:done + step] != b[done:done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return len(a)


def _proposed(names: np.ndarray, longer: np.ndarray, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances of equal surroundings, for periods from ``scale`` up to twice as much.

    ``names`` holds a hash of the ``scale`` words from each position on,
    ``longer`` one of twice as many, ``runs`` all runs with smaller periods.
    """
    periodic = runs[(runs[:, 2] * 4 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    order = np.where(_covered(periodic[:, 0], periodic[:, 1] - scale + 1, len(names)), NOWHERE, names)
    least = _window_minimum(order, scale + 1)
    selected = ((least == order[:-scale]) | (least == order[scale:])) & (least != NOWHERE)
    places = np.flatnonzero(selected)
    places = places[np.argsort(longer[places], kind="stable")]
    distance = np.diff(places)
    near = (np.diff(longer[places]) == 0) & (distance >= scale) & (distance < 2 * scale)
    return places[:-1][near], distance[near]


def _compared(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> list[tuple[int, int, int]]:
    """The whole stretches around the proposed places in which words ``period`` apart are equal."""
    found, last, reached = [], 0, 0
    for period, place in sorted(zip(periods.tolist(), places.tolist())):
        if period == last and place < reached:
            continue
        before = _common(words[:place][::-1], words[period:place + period][::-1])
        after = _common(words[place:-period], words[place + period:])
        last, reached = period, place + after
        if before + after >= (REPEATS - 1) * period:
            found.append((place - before, place + after + period, period))
    return found


def periodic_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of every run of at least ``REPEATS`` periods, in order.

    ``words`` are numbers for the words of texts of at most ``longest`` words,
    each text followed by a number that occurs only once.
    """
    runs = np.empty((0, 3), dtype=np.int64)
    for period in SMALL_PERIODS:
        first, end = _stretches(words[:-period] == words[period:])
        long = end - first >= (REPEATS - 1) * period
        found = np.stack([first[long], end[long] + period, np.full(long.sum(), period)], axis=1)
        runs = np.concatenate([runs, found])
    names, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * scale <= longest:
        longer = mix(names[:-scale] * np.uint64(0x9E3779B97F4A7C15) + names[scale:])
        if scale > max(SMALL_PERIODS):
            found = _compared(words, *_proposed(names, longer, scale, runs))
            runs = np.concatenate([runs, np.array(found, dtype=np.int64).reshape(-1, 3)])
        names, scale = longer, 2 * scale
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch is also found under multiples of its period; the smallest comes first.
    again = np.zeros(len(runs), dtype=bool)
    again[1:] = (np.diff(runs[:, :2], axis=0) == 0).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(doc_ids: list, texts: list) -> list[list]:
    known: dict[bytes, int] = {}
    # Blanks are exactly those that bytes.split() takes: space and tab to carriage return.
    split = [text.encode().split() for text in texts]
    sizes = np.array([len(words) for words in split])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    numbers = np.empty(starts[-1], dtype=np.int64)
    for start, words in zip(starts.tolist(), split):
        numbers[start:start + len(words)] = [known.setdefault(word, len(known)) for word in words]
    numbers[starts[1:] - 1] = -2 - np.arange(len(split))
    runs = periodic_runs(numbers, int(sizes.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    repeated = _covered(runs[:, 0] + runs[:, 2], runs[:, 1], len(numbers))
    bounds = np.searchsorted(runs[:, 0], starts)
    listed, collapsed = [], []
    for i, words in enumerate(split):
        own = runs[bounds[i]:bounds[i + 1]]
        listed.append([
            {"start": start - int(starts[i]), "length": end - start, "period": period}
            for start, end, period in own.tolist()
        ])
        if len(own):
            words = [words[j] for j in np.flatnonzero(~repeated[starts[i]:starts[i + 1] - 1])]
        collapsed.append(b" ".join(words).decode())
    return [doc_ids, listed, collapsed]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its runs and its text with every run cut to one period.

    ``runs`` lists the first word's number (from 0), the number of words and
    the period of each run, by start, then period.  ``collapsed`` holds the
    words that are left, joined by single blanks: a word goes if any run holds
    it after that run's first period.
    """
    return map_texts(docs, RUNS, _runs_of_texts)


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, per document.

    Of equally long runs the first counts, then the one with the smaller
    period; without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(-1000) * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
