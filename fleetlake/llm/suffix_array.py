"""Suffix arrays of byte strings by induced sorting, and permuted common prefixes.

Suffixes are classified: one is *smaller* if it sorts before the suffix that
starts a byte later, else *larger*.  Leftmost-smaller suffixes are sorted by
naming the substrings between them and ranking the names by prefix doubling; all
others are induced from them in two passes over the buckets of first bytes.
Every step works on whole buckets as arrays.
"""

from __future__ import annotations

import numpy as np

from fleetlake.llm.words import _BASE, _INVERSE, mix, powers


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the next one; the last one does not, as the end sorts first."""
    n = len(text)
    changes = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # the last byte of each run
    nearest = changes[np.searchsorted(changes, np.arange(n))]
    following = np.append(text, 0)[nearest + 1]
    return (nearest < n - 1) & (text < following)


def _spread(preceding: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first bytes, in the order given."""
    first = text[preceding]
    order = np.argsort(first, kind="stable")
    ends = np.cumsum(np.bincount(first, minlength=256))
    for byte in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        start = ends[byte - 1] if byte else 0
        buckets[byte].append(preceding[order[start:ends[byte]]])


def _induce(text: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the leftmost-smaller ones."""
    none = np.empty(0, dtype=np.int64)
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _spread(leftmost, text, seeds)
    larger[text[-1]].append(np.array([len(text) - 1]))
    present = np.flatnonzero(np.bincount(text, minlength=256)).tolist()
    for byte in present:
        found = np.concatenate(larger[byte]) if larger[byte] else none
        bucket = [found]
        while len(found):
            preceding = found[found > 0] - 1
            first = text[preceding]
            _spread(preceding[first > byte], text, larger)
            found = preceding[first == byte]
            bucket.append(found)
        larger[byte] = [np.concatenate(bucket)]
        for seed in seeds[byte]:
            _spread(seed[seed > 0] - 1, text, larger)
    for byte in reversed(present):
        found = np.concatenate(smaller[byte]) if smaller[byte] else none
        bucket = [found]
        while len(found):
            preceding = found[found > 0] - 1
            first = text[preceding]
            _spread(preceding[first < byte], text, smaller)
            found = preceding[first == byte]
            bucket.append(found)
        smaller[byte] = [np.concatenate(bucket)[::-1]]
        preceding = larger[byte][0][::-1]
        preceding = preceding[preceding > 0] - 1
        _spread(preceding[text[preceding] < byte], text, smaller)
    return np.concatenate([part for byte in present for part in (larger[byte][0], smaller[byte][0])])


def _rank_suffixes(names: np.ndarray, reach: int = 1) -> np.ndarray:
    """Ranks of the suffixes of a string of names, each of which orders ``reach`` symbols."""
    if len(names) == 0 or reach >= len(names) or int(names.max()) == len(names):
        return names
    ahead = np.zeros(len(names), dtype=np.int64)
    ahead[:-reach] = names[reach:]
    pairs = names * (len(names) + 1) + ahead
    order = np.argsort(pairs)
    renamed = np.empty(len(names), dtype=np.int64)
    renamed[order] = np.cumsum(np.diff(pairs[order], prepend=-1) != 0)
    return _rank_suffixes(renamed, 2 * reach)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes) in sorted order."""
    if len(text) == 0:
        return np.empty(0, dtype=np.int64)
    smaller = smaller_suffixes(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # Equal substrings have equal lengths and hashes; the last one runs into the end and is unique.
        sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(text)), out=sums[1:])
        ends = np.append(leftmost[1:] + 1, len(text))
        content = mix((sums[ends] - sums[leftmost]) * powers(_INVERSE, len(text))[leftmost])
        content[-1] = ~content[-1]
        del sums
        place = np.full(len(text), -1, dtype=np.int64)
        place[leftmost] = np.arange(len(leftmost))
        order = place[_induce(text, leftmost)]
        order = order[order >= 0]
        same = (np.diff(content[order]) == 0) & (np.diff((ends - leftmost)[order]) == 0)
        names = np.empty(len(leftmost), dtype=np.int64)
        names[order] = np.cumsum(np.append(True, ~same))
        leftmost = leftmost[np.argsort(_rank_suffixes(names))]
    return _induce(text, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix in text order, the bytes it shares with the one sorted before it.

    Where the bytes before both suffixes agree, the value is one less than at
    the position before; only the others are compared byte by byte.
    """
    n = len(text)
    previous = np.full(n, -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    positions = np.arange(n)
    follows = (previous > 0) & (positions > 0)
    follows[follows] = text[positions[follows] - 1] == text[previous[follows] - 1]
    compared = np.flatnonzero(~follows)
    shared = np.zeros(n, dtype=np.int64)
    going = compared[previous[compared] >= 0]
    depth = 0
    while len(going):
        one, two = going + depth, previous[going] + depth
        inside = np.maximum(one, two) < n
        going = going[inside]
        going = going[text[one[inside]] == text[two[inside]]]
        shared[going] += 1
        depth += 1
    last = np.maximum.accumulate(np.where(follows, 0, positions))
    return shared[last] - (positions - last)
