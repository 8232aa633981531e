"""Token counts and byte-level tokens against the tokenizers' own libraries."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm import byte_bpe, token_counts
from fleetlake.llm.corpus import tokenizer_file
from tests.llm.rows import documents

ODD = [None, "", " ", "  ", "a  b ", "▁x▁▁", "<s> </s> <unk>", "\x00\n\n", "\U0001F600 é", "a" * 40_000,
       "word " * 20_000, "it's  we'll\n" * 9_000, "中文。" * 9_000, " " * 40_000, "12²3 x².y" * 4_000]
PIECES, RANKS = tokenizer_file("piece_bpe_32k.model"), tokenizer_file("byte_bpe_multi_50k.tiktoken")


def test_token_counts(spark, mid_dir):
    processor = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for docs in (documents(spark, ODD), spark.read.parquet(f"{mid_dir}/documents.parquet")):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in token_counts.count_tokens(docs, PIECES, 4096).collect():
            n = len(processor.encode(texts[r.doc_id]))
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 4096)
    assert token_counts.count_tokens(documents(spark, [""]).limit(0), PIECES, 1).count() == 0


def test_byte_tokens(spark, mid_dir):
    codec = byte_bpe.codec_of(byte_bpe.read_ranks(RANKS))
    for docs in (documents(spark, ODD), spark.read.parquet(f"{mid_dir}/documents.parquet")):
        texts = {r.doc_id: r.text or "" for r in docs.collect()}
        for r in byte_bpe.round_trip_digests(docs, RANKS).collect():
            ids = codec.encoding.encode_ordinary(texts[r.doc_id])
            assert r.n_tokens == len(ids)
            assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
            assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet="ab's \n\t1.,é²中́　Zll_", max_size=120))
def test_joined_halves_equal_one_encoding(text):
    codec = byte_bpe.codec_of(byte_bpe.read_ranks(RANKS))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "LEAF_CHARS", 5)
        patch.setattr(byte_bpe, "FIRST_WINDOW", 3)
        ids = codec.encode(text)
        assert ids.tolist() == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
