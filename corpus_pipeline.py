"""The corpus pipeline: stages that turn raw documents into training tokens.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
its result is written as Parquet and read again as the next stage's input.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import byte_bpe, exact_dedup, line_quality, mixing, ngram_join
from fleetlake.llm.arrow_text import small_batches
from fleetlake.llm.corpus import read_corpus_table, tokenizer_file
from fleetlake.workspace import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose lines the quality field finds bad."""
    field = line_quality.train_on(docs, read_corpus_table(spark, data_dir, "labels"))
    return line_quality.keep_good(docs, field)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group with equal texts."""
    return exact_dedup.drop_repeats(docs, exact_dedup.create_index(spark, docs.count()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group linked by sharing 80% of its five-word shingles."""
    return ngram_join.drop_near_duplicates(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document taken."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with small_batches(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
