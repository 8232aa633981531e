"""Reading corpus tables and the word pattern that the corpus jobs share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but a blank and the control characters tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLANK_PATTERN = r"[\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def held_out(doc_id: str, folds: int) -> Column:
    """True for the documents of fold 0, by the CRC-32 of the id written as text.

    A null id is in no fold, so it is never held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
