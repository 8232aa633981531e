"""Joining intervals that share an instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(rows: DataFrame, key: str, start: str, end: str, bucket: Column, last_bucket: Column,
                      condition: Column) -> DataFrame:
    """Structs ``a`` and ``b`` of all pairs of rows with one ``key`` whose intervals share an instant.

    ``condition`` says which of two rows, ``a`` and ``b``, to pair, and in
    which order.  ``bucket`` and ``last_bucket`` number the periods that hold
    the row's ``start`` and ``end``.  A row is filed in each period it
    touches, and a pair is formed only in the first one that both touch, so a
    key with a long history is spread over its periods and no pair comes twice.
    """
    filed = rows.select(key, F.struct(*rows.columns).alias("row"), bucket.alias("_first"),
                        F.explode(F.sequence(bucket, last_bucket)).alias("_bucket"))
    a = filed.select(key, "_bucket", F.col("_first").alias("_first_a"), F.col("row").alias("a"))
    b = filed.select(key, "_bucket", F.col("_first").alias("_first_b"), F.col("row").alias("b"))
    shared = (F.col(f"a.{start}") <= F.col(f"b.{end}")) & (F.col(f"b.{start}") <= F.col(f"a.{end}"))
    return a.join(b, [key, "_bucket"]).where(
        condition & shared & (F.col("_bucket") == F.greatest("_first_a", "_first_b"))
    ).select("a", "b")
