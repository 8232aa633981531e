"""Byte-level BPE encoding and decoding of texts of any length, as a tree reduction.

A text is halved until its pieces are short, the pieces are encoded, and
neighbours are joined up the tree.  At a join only the text around the seam
is encoded again: a window that grows to both sides until it ends at places
where the split pattern always ends a match, whatever stands on the other
side.  Such a place lies between a letter and an ASCII character that is
neither letter nor digit: no match goes on from a letter to anything else,
and a match that ends in a letter does not look at what follows.  Tokens
outside the window are therefore those of the whole text.  A text without any
such place is encoded whole.  Decoding concatenates token bytes up the tree.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.arrow_text import map_texts
from fleetlake.llm.corpus import read_corpus_table, tokenizer_file

# Alternatives of a match: contractions, letters, digits, other signs, blanks.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_CHARS = 16_384
FIRST_WINDOW = 64

# A letter (a word character that is no digit, number sign or underscore) before an ASCII sign or blank.
_STABLE = re.compile(r"(?<=[^\W\d_])(?=[\x00-\x20!-/:-@\[-`{-\x7f])")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding that the contents of a rank file describe."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def _last_stable(text: str, start: int, end: int) -> int:
    """The last stable place in text[start:end], or -1."""
    places = [m.start() for m in _STABLE.finditer(text, start, end) if text[m.start() - 1].isalpha()]
    return places[-1] if places else -1


def _first_stable(text: str, start: int, end: int) -> int:
    """The first stable place in text[start:end], or -1."""
    found = (m.start() for m in _STABLE.finditer(text, start, end) if text[m.start() - 1].isalpha())
    return next(found, -1)


def _seam(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
    """The window around ``middle`` to encode again: the nearest stable places, or the range's ends."""
    left, right, width = -1, -1, FIRST_WINDOW
    while left < 0 and middle - width > start:
        left = _last_stable(text, middle - width, middle)
        width *= 4
    width = FIRST_WINDOW
    while right < 0 and middle + width < end:
        right = _first_stable(text, middle + 1, middle + width)
        width *= 4
    return (left if left >= 0 else start), (right if right >= 0 else end)


class BytePairCodec:
    """Encodes and decodes texts with the merge ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes):
        self.encoding = encoding(ranks)
        values = self.encoding.token_byte_values()
        self.token_bytes = np.zeros(self.encoding.n_vocab, dtype=np.int64)
        for value in values:
            self.token_bytes[self.encoding.encode_single_token(value)] = len(value)

    def _encode_once(self, text: str) -> np.ndarray:
        return np.asarray(self.encoding.encode_to_numpy(text), dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``, equal to encoding it in one go."""
        return self._reduce(text, 0, len(text))

    def _reduce(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= LEAF_CHARS:
            return self._encode_once(text[start:end])
        middle = (start + end) // 2
        before, after = self._reduce(text, start, middle), self._reduce(text, middle, end)
        left, right = _seam(text, start, middle, end)
        dropped = len(text[left:middle].encode())
        kept = len(before) - np.searchsorted(np.cumsum(self.token_bytes[before[::-1]]), dropped) - 1
        skipped = len(text[middle:right].encode())
        first = np.searchsorted(np.cumsum(self.token_bytes[after]), skipped) + 1
        return np.concatenate([before[:kept], self._encode_once(text[left:right]), after[first:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        if len(ids) <= LEAF_CHARS:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_codecs: dict[int, BytePairCodec] = {}


def codec_of(ranks: bytes) -> BytePairCodec:
    """This worker's codec for the contents of a rank file."""
    key = hash(ranks)
    if key not in _codecs:
        _codecs[key] = BytePairCodec(ranks)
    return _codecs[key]


def read_ranks(path: str) -> bytes:
    """The contents of a rank file; they travel with the tasks, so workers need no copy of it."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and token_ids of every row; a null text is empty and has no tokens."""
    ranks = read_ranks(ranks_path)

    def rows_of(ids: list, texts: list[str]) -> list[list]:
        codec = codec_of(ranks)
        return [ids, [codec.encode(t) for t in texts]]

    return map_texts(docs, "doc_id long, token_ids array<int>", rows_of)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids again, and return what identifies both.

    ``ids_sha256`` is taken over the ids as little-endian unsigned 32-bit
    integers, ``decoded_sha256`` over the decoded bytes.
    """
    ranks = read_ranks(ranks_path)

    def rows_of(ids: list, texts: list[str]) -> list[list]:
        codec = codec_of(ranks)
        counts, encoded, decoded = [], [], []
        for text in texts:
            tokens = codec.encode(text)
            counts.append(len(tokens))
            encoded.append(hashlib.sha256(tokens.astype("<u4").tobytes()).hexdigest())
            decoded.append(hashlib.sha256(codec.decode(tokens)).hexdigest())
        return [ids, counts, encoded, decoded]

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, schema, rows_of)


def document_byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level tokens of every document, encoded and decoded again."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return round_trip_digests(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
