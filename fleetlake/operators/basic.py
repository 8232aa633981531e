"""Projections, filters, constants, counts and the plain equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns, in the given order."""
    return df.select(*cols)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove one column; the others keep their order and values."""
    return df.drop(name)


def set_constant(df: DataFrame, name: str, value: str) -> DataFrame:
    """Give every row ``value`` in column ``name``, in the column's own position."""
    return df.withColumn(name, F.lit(value).cast(df.schema[name].dataType))


def filter_expr(df: DataFrame, predicate: str, integers: Sequence[str] = ()) -> DataFrame:
    """Filter by a SQL predicate given as text, e.g. ``"eventId = 4"``.

    The predicate sees the text columns named in ``integers`` as whole
    numbers, so ``'04'`` equals 4; a value that is no whole number is null
    there, so it never matches and raises no error.  The rows keep their
    columns as they are.
    """
    seen = [F.col(c).try_cast("bigint").alias(c) if c in integers else F.col(c) for c in df.columns]
    return df.select(F.struct(*df.columns).alias("_row"), *seen).where(predicate).select("_row.*")


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` as a literal, case-sensitive substring.

    Null never matches; the empty text matches every non-null value.  ``%``
    and ``_`` are literal.  The predicate is pushed to the Parquet scan.
    """
    return df.where(F.col(column).contains(F.lit(text)))


def row_count(df: DataFrame) -> DataFrame:
    """One row holding ``n``, the number of rows (repeats and nulls included)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def preview(df: DataFrame, order_by: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows in text order of ``order_by``, values untruncated.

    Spark plans this as a bounded top-k (each task keeps ``n`` rows), so it
    never sorts or moves the whole table.
    """
    return df.orderBy(F.col(order_by).asc_nulls_first()).limit(n)


def inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join on one key column, kept once.

    Keys compare as exact strings; unmatched and null keys drop, repeated
    keys multiply.  The strategy is Spark's: adaptive execution broadcasts a
    side measured below the broadcast threshold and otherwise sort-merges,
    splitting skewed key partitions.
    """
    return left.join(right, on=key, how="inner")


def print_preview(df: DataFrame, order_by: str, n: int = 20) -> None:
    """Print the first ``n`` rows in text order of ``order_by``, values never truncated."""
    preview(df, order_by, n).show(n, truncate=False)
