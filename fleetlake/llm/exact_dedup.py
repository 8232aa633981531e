"""Exact de-duplication against a persistent index of text digests.

Two texts are equal when they are the same after all blanks and line breaks
are deleted.  The index is a Parquet table bucketed and sorted by digest, one
row per distinct text.  A new delivery is reduced to one row per digest
(combined before the shuffle, so a text with any number of copies costs one
row per task), sort-merge anti-joined with the index and appended, so the
index can serve delivery after delivery without being rewritten.

Nulls count as the empty text.  Of equal texts, the row with the most code
points stays, then the one with the smallest ``doc_id`` (null last).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.corpus import BLANK_PATTERN, read_corpus_table, text_or_empty
from fleetlake.workspace import new_work_dir, unique_name

INDEX_SCHEMA = "digest BINARY, keep_id BIGINT, group_size BIGINT"
ROWS_PER_BUCKET = 5_000_000
COMMON_TEXTS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text without its blanks and line breaks."""
    return F.unhex(F.sha2(F.regexp_replace(text, BLANK_PATTERN, "").cast("binary"), 256))


def create_index(spark: SparkSession, expected_rows: int, table: str | None = None,
                 path: str | None = None) -> str:
    """Declare a digest index and return its table name.

    Declaring it over the ``path`` of an earlier index, with the same
    ``expected_rows``, opens that index again in a new session.
    """
    table = table or unique_name("text_digests")
    path = path or new_work_dir(spark, table)
    buckets = max(8, -(-expected_rows // ROWS_PER_BUCKET))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({INDEX_SCHEMA}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return table


def _preference(points: Column, doc_id: Column) -> Column:
    """Orders the rows of one text: the largest value is the row that stays.

    Inverted bits order ids backwards and, unlike a changed sign, exist for every id.
    """
    return F.struct(points.alias("points"), F.bitwise_not(doc_id).alias("earlier"))


def _append(new: DataFrame, index: str) -> None:
    new.select("digest", "keep_id", "group_size").write.insertInto(index)
    new.sparkSession.catalog.refreshTable(index)


def add_to_index(fingerprints: DataFrame, index: str) -> None:
    """Append the texts of ``fingerprints`` (doc_id, digest, points) that the index lacks."""
    best = fingerprints.groupBy("digest").agg(
        F.max(_preference(F.col("points"), F.col("doc_id"))).alias("best"),
        F.count(F.lit(1)).alias("group_size"),
    )
    known = fingerprints.sparkSession.table(index).select("digest")
    new = best.hint("merge").join(known, "digest", "left_anti")
    _append(new.select("digest", F.bitwise_not("best.earlier").alias("keep_id"), "group_size"), index)


def drop_repeats(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` whose text neither the index nor a preferred row of ``docs`` holds.

    All columns are kept as they are.  The survivors' digests are in the
    index afterwards, so the result is written to shared storage first.
    """
    spark = docs.sparkSession
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(
        text_digest(text_or_empty()).alias("digest"),
        _preference(F.char_length(text_or_empty()), F.col("doc_id")).alias("preference"),
        row.alias("row"),
    )
    best = rows.groupBy("digest").agg(
        F.max_by("row", "preference").alias("row"), F.count(F.lit(1)).alias("group_size")
    )
    known = spark.table(index).select("digest")
    path = new_work_dir(spark, "distinct-texts")
    best.hint("merge").join(known, "digest", "left_anti").write.parquet(path)
    kept = spark.read.parquet(path)
    _append(kept.select("digest", F.col("row.doc_id").alias("keep_id"), "group_size"), index)
    return kept.select("row.*")


def text_groups(docs: DataFrame, index: str) -> DataFrame:
    """Every row of ``docs`` with the row that stands for its text in the index.

    Returns doc_id, keep_id, group_size (rows with this text in the delivery
    that brought it), kept, and the digest as lowercase hex.  With repeated
    ids, every row that carries the staying id is marked as kept.

    Texts that more than one in ``COMMON_TEXTS`` rows hold are fewer than that
    number, so their index rows are broadcast and their copies stay where they
    are; only the rows of other texts are sorted by digest.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "text-fingerprints")
    docs.select(
        "doc_id", text_digest(text_or_empty()).alias("digest"),
        F.char_length(text_or_empty()).alias("points"),
    ).write.parquet(path)
    fingerprints = spark.read.parquet(path)
    add_to_index(fingerprints, index)
    copies = fingerprints.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    common = copies.where(F.col("copies") * COMMON_TEXTS > fingerprints.count()).select("digest")
    path = new_work_dir(spark, "common-texts")
    spark.table(index).join(F.broadcast(common), "digest").write.parquet(path)
    common = F.broadcast(spark.read.parquet(path))
    others = fingerprints.join(common, "digest", "left_anti").hint("merge").join(spark.table(index), "digest")
    return fingerprints.join(common, "digest").unionByName(others).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus' documents grouped by equal text, through a new digest index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return text_groups(docs, create_index(spark, docs.count()))


# The same groups stated in SQL.
DOCUMENT_TEXT_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id IS NOT DISTINCT FROM first_value(doc_id) OVER best AS kept,
       text_sha256
FROM texts
WINDOW best AS (PARTITION BY text_sha256 ORDER BY points DESC, doc_id NULLS LAST)
"""
