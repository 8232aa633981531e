"""Order-dependent operators that stay parallel when one key is hot.

A window partitioned by a key alone sends all rows of that key to one task;
with a driver or truck holding a large share of the feed that task becomes
the straggler of the whole job.  These helpers split each key's rows into
time buckets, compute within ``(key, bucket)`` windows, and carry values
across bucket boundaries with a small per-bucket summary (one row per key and
bucket), which is all the single-key work that remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import seconds_between
from fleetlake.workspace import shared_root


def _with_bucket(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str, list[str]]:
    """The frame with its bucket column, the column's name and what to drop afterwards."""
    if isinstance(bucket, str):
        return df, bucket, []
    return df.withColumn("_bucket", bucket), "_bucket", ["_bucket"]


def previous_in_order(
    df: DataFrame, keys: list[str], ts: str, bucket: Column | str, out: str = "prev_ts"
) -> DataFrame:
    """Add ``out``: the latest ``ts`` of an earlier row with the same ``keys``.

    Rows are ordered by ``ts``; equal times are adjacent in an arbitrary
    order, so their gap is zero.  ``bucket`` must be a monotone function of
    ``ts`` (for example the hour of the timestamp), or the name of a column
    holding one, which is kept.  The rows are shuffled once, by
    ``(keys, bucket)``; the per-bucket summary is aggregated from the
    already partitioned rows, and only that summary is shuffled by key.
    """
    framed, b, extra = _with_bucket(df, bucket)
    group = Window.partitionBy(*keys, b)
    rows = (
        framed
        .withColumn("_prev_in_bucket", F.lag(ts).over(group.orderBy(F.col(ts))))
        .withColumn("_bucket_last", F.max(ts).over(group))
    )
    summary = rows.select(*keys, b, "_bucket_last").distinct()
    carried = summary.withColumn(
        "_prev_bucket_last",
        F.lag("_bucket_last").over(Window.partitionBy(*keys).orderBy(b)),
    ).drop("_bucket_last")
    return (
        rows.join(carried, [*keys, b], "left")
        .withColumn(out, F.coalesce("_prev_in_bucket", "_prev_bucket_last"))
        .drop("_prev_in_bucket", "_prev_bucket_last", "_bucket_last", *extra)
    )


def running_max_before(
    df: DataFrame, order: list[str], value: str, block_rows: int = 1 << 20,
    out: str = "max_before",
) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows strictly before each row.

    ``order`` must be a total order whose last column is a row index within
    the first columns (for example file path, then row index in the file).
    Rows are cut into blocks of ``block_rows`` consecutive rows; each block
    gets its maximum, a running maximum over the block summary (one row per
    block) gives what came before the block, and a window inside each block
    gives the rest.  No task ever holds more than one block.
    """
    *prefix, index = order
    blk = "_block"
    blocked = df.withColumn(blk, F.floor(F.col(index) / F.lit(block_rows)))
    block_keys = [*prefix, blk]
    summary = blocked.groupBy(*block_keys).agg(F.max(value).alias("_block_max"))
    before_block = summary.withColumn(
        "_before_block",
        F.max("_block_max").over(
            Window.orderBy(*block_keys).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_block_max")
    within = Window.partitionBy(*block_keys).orderBy(index).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        blocked.withColumn("_before_row", F.max(value).over(within))
        .join(before_block, block_keys, "left")
        .withColumn(out, F.greatest("_before_block", "_before_row"))
        .drop("_before_block", "_before_row", blk)
    )


def number_in_order(df: DataFrame, order: list[Column], start: Column | int = 0,
                    out: str = "seq") -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... following ``order``, with no gaps.

    A plain ``row_number()`` over the whole table runs in one task.  Here
    the rows are range-partitioned and sorted by ``order`` (every task sorts
    one range), each row gets its partition index and position, per-partition
    row counts (one row per partition) are turned into running offsets, and
    each row adds its partition's offset.  The sorted, numbered rows are
    checkpointed to the shared checkpoint folder first, so every later use
    sees the same numbering.  Rows equal in every ``order`` column get
    consecutive numbers in an unspecified order.
    """
    mid = "_mid"
    shared_root(df.sparkSession)
    # The input position breaks ties last: rows equal in every order column
    # (interchangeable by definition) then spread over several ranges
    # instead of all landing in one task.
    tiebreak = df.withColumn("_tie", F.monotonically_increasing_id())
    sorted_rows = tiebreak.orderBy(*order, F.col("_tie")).drop("_tie").withColumn(
        mid, F.monotonically_increasing_id()
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col(mid), 33)
    pos = F.col(mid) - F.shiftleft(part, 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    base = F.lit(start) if isinstance(start, int) else start
    # offsets has one row per partition of the sorted data: small and bounded.
    return (
        sorted_rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, base + F.col("_offset") + pos + F.lit(1))
        .drop(mid, "_part", "_offset")
    )


def running_max_per_key(
    df: DataFrame, keys: list[str], ts: str, value: str, bucket: Column | str, out: str
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows with the same ``keys`` and ``ts`` <= this row's.

    Rows with equal ``ts`` see each other.  Works in ``(keys, bucket)``
    windows plus a per-bucket summary carried forward, like
    ``previous_in_order``; ``bucket`` must be a monotone function of ``ts``.
    """
    framed, b, extra = _with_bucket(df, bucket)
    group = Window.partitionBy(*keys, b)
    rows = (
        framed
        .withColumn("_in_bucket", F.max(value).over(
            group.orderBy(F.col(ts)).rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_bucket_max", F.max(value).over(group))
    )
    summary = rows.select(*keys, b, "_bucket_max").distinct()
    carried = summary.withColumn(
        "_before",
        F.max("_bucket_max").over(
            Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("_bucket_max")
    return (
        rows.join(carried, [*keys, b], "left")
        .withColumn(out, F.greatest("_in_bucket", "_before"))
        .drop("_in_bucket", "_bucket_max", "_before", *extra)
    )


def join_latest(left: DataFrame, right: DataFrame, keys: list[str], ts: str, bucket: Column,
                out: str = "latest") -> DataFrame:
    """As-of join: ``left`` with the latest row of ``right`` that is not after it, as a struct ``out``.

    Rows match on ``keys`` (null matches nothing); an equal ``ts`` counts.
    Among right rows of one time, the greatest in their other columns, in their
    order, wins.  ``out`` is null where nothing matches; copies of a right row
    change nothing.  Both sides are scanned together in ``(keys, bucket)``
    windows, so a long history is split by time instead of being paired.  Only
    the left rows and the last row of each bucket outlive that scan; they are
    checkpointed, and what a bucket ends with is carried to the next ones.
    """
    others = [c for c in right.columns if c not in (*keys, ts)]
    asked = left.select(*keys, ts, F.struct(*left.columns).alias("_left"), F.lit(None).alias("_right"))
    offered = right.dropna(subset=[*keys, ts]).select(
        *keys, ts, F.lit(None).alias("_left"), F.struct(ts, *others).alias("_right"))
    in_order = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    shared_root(left.sparkSession)
    kept = asked.unionByName(offered).withColumn("_bucket", bucket).select(
        *keys, "_bucket", "_left",
        F.max("_right").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_seen"),
        F.lead(F.lit(True), 1, False).over(in_order).alias("_goes_on"),
    ).where("_left IS NOT NULL OR NOT _goes_on").checkpoint(eager=True)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = kept.where("NOT _goes_on").select(*keys, "_bucket", F.max("_seen").over(earlier).alias("_before"))
    return kept.where("_left IS NOT NULL").join(carried, [*keys, "_bucket"], "left").select(
        "_left.*", F.coalesce("_seen", "_before").alias(out))


def last_before(df: DataFrame, keys: list[str], order: list[str], value: str, count: int, bucket: Column,
                out: str) -> DataFrame:
    """Add ``out``: the ``value`` of up to ``count`` rows of the same ``keys`` before each row, oldest first.

    ``order`` must order the rows of a key fully, and ``bucket`` must be a
    monotone function of it.  Each bucket is scanned on its own; what comes
    before it is taken from the last values of the buckets before.
    """
    group = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = df.withColumn("_bucket", bucket).withColumn(
        "_own", F.collect_list(value).over(group.rowsBetween(-count, -1)))
    # The last row of a bucket has seen all values but its own.
    last = rows.withColumn("_from_end", F.row_number().over(
        Window.partitionBy(*keys, "_bucket").orderBy(*[F.desc(c) for c in order]))).where("_from_end = 1")
    ends = last.select(*keys, "_bucket", F.concat("_own", F.array(value)).alias("_end"))
    # So many buckets hold as many values at least.
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(-count, -1)
    carried = ends.select(*keys, "_bucket", F.flatten(F.collect_list("_end").over(earlier)).alias("_carried"))
    seen = F.concat("_carried", "_own")
    return rows.join(carried, [*keys, "_bucket"]).withColumn(
        out, F.slice(seen, F.greatest(F.lit(1), F.size(seen) - count + 1), F.lit(count))
    ).drop("_bucket", "_own", "_carried")


def sessions(
    df: DataFrame, keys: list[str], ts: str, gap_seconds: float, bucket: Column
) -> DataFrame:
    """Add ``session_start``: events of a key at most ``gap_seconds`` apart share a session.

    A row starts a session when no earlier row of its key exists or the
    previous one is more than ``gap_seconds`` earlier; every row's session
    starts at the latest start at or before it.  Both steps are bucketed
    scans, so a key holding a large share of rows is still spread over
    many tasks.
    """
    # One bucket column for both scans, so the second reuses the first's
    # partitioning by (keys, bucket) instead of shuffling again.
    with_prev = previous_in_order(df.withColumn("_bucket", bucket), keys, ts, "_bucket", out="_prev")
    starts = with_prev.withColumn(
        "_start",
        F.when(F.col("_prev").isNull() | (seconds_between("_prev", ts) > gap_seconds), F.col(ts)),
    ).drop("_prev")
    return running_max_per_key(starts, keys, ts, "_start", "_bucket", "session_start").drop(
        "_start", "_bucket")
