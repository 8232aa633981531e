"""Small corpora for the tests, odd rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    """Documents 1, 2, ... with the given texts; an entry may be an (id, text) pair."""
    rows = []
    for i, text in enumerate(texts):
        doc_id, text = text if isinstance(text, tuple) else (i + 1, text)
        source = sources[i] if sources else "web"
        rows.append((doc_id, text, "en", source, len(text or "")))
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
