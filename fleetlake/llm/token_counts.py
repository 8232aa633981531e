"""Token counts of texts for a SentencePiece BPE model, without shuffling words.

Pieces of such a model hold the word mark only at their start, so a text
falls into pre-tokens (a run of marks and what follows it) that are encoded
independently, and a text has as many tokens as its pre-tokens together.
Their lengths come from two tiers: a compact table of the corpus' most
frequent pre-tokens, sent to every worker, and behind it a cache that each
worker fills by encoding what the table lacks.

The table holds at most ``TABLE_SIZE`` pre-tokens of at most ``LONGEST_KEPT``
characters, whatever the size of the corpus.  It decides only the speed:
counts are exact with any table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.arrow_text import map_texts
from fleetlake.llm.corpus import read_corpus_table, text_or_empty, tokenizer_file

TABLE_SIZE = 20_000
LONGEST_KEPT = 48
CACHE_SIZE = 400_000
COUNTED_AT_ONCE = 200_000

MARK = "▁"
_AFTER_FIRST_MARK = re.compile(" ( *[^ ]+| *$)")
_models: dict[int, sentencepiece.SentencePieceProcessor] = {}
_caches: dict[int, dict[str, int]] = {}


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a text, each without its first word mark; other marks are blanks."""
    if not text:
        return []
    marked = " " + text.replace(MARK, " ")
    if "  " in marked or marked[-1] == " ":
        return _AFTER_FIRST_MARK.findall(marked)
    return marked[1:].split(" ")


def _model(serialized: bytes) -> tuple[sentencepiece.SentencePieceProcessor, dict[str, int]]:
    """This worker's processor and cache for a model."""
    key = hash(serialized)
    if key not in _models:
        _models[key] = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        _caches[key] = {}
    return _models[key], _caches[key]


def encoded_lengths(words: list[str], processor: sentencepiece.SentencePieceProcessor) -> list[int]:
    """Tokens of each pre-token; a lone word mark, which the processor cannot be given, is one."""
    return [len(ids) if w else 1 for w, ids in zip(words, processor.encode(words, num_threads=1))]


def frequent_pre_tokens(docs: DataFrame) -> list[str]:
    """The corpus' most frequent short pre-tokens, merged from one bounded summary per task."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(pre_tokens(text.as_py()))
                if len(counts) > COUNTED_AT_ONCE:
                    counts = Counter(dict(counts.most_common(TABLE_SIZE)))
        top = [(w, n) for w, n in counts.most_common(TABLE_SIZE) if n > 1 and len(w) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([w for w, _ in top], pa.string()),
            "n": pa.array([n for _, n in top], pa.int64()),
        })

    summaries = docs.select(text_or_empty().alias("text")).mapInArrow(summarize, "word string, n long")
    top = summaries.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word")
    return [r.word for r in top.limit(TABLE_SIZE).collect()]


def count_tokens(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) per row.

    Counts are those of the whole text without begin and end tokens.  A null
    text is empty and has none.
    """
    with open(model_path, "rb") as file:
        serialized = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    frequent = frequent_pre_tokens(docs)
    table = docs.sparkSession.sparkContext.broadcast(
        dict(zip(frequent, encoded_lengths(frequent, processor)))
    )

    def rows_of(ids: list, texts: list[str]) -> list[list]:
        processor, cache = _model(serialized)
        known = table.value
        counts = []
        for text in texts:
            total = 0
            missed = []
            for word in pre_tokens(text):
                n = known.get(word) or cache.get(word)
                if n:
                    total += n
                else:
                    missed.append(word)
            if missed:
                new = dict.fromkeys(missed)
                new = dict(zip(new, encoded_lengths(list(new), processor)))
                total += sum(map(new.__getitem__, missed))
                if len(cache) + len(new) > CACHE_SIZE:
                    cache.clear()
                cache.update((w, n) for w, n in new.items() if len(w) <= LONGEST_KEPT)
            counts.append(total)
        sizes = [len(t.encode()) for t in texts]
        return [ids, sizes, counts, [n > limit for n in counts]]

    return map_texts(docs, "doc_id long, n_bytes long, n_tokens long, over_limit boolean", rows_of)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model", tokenizer_dir), 4096)
