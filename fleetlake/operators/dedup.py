"""Collapsing repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key`` (an arbitrary row of each key's rows).

    In a stream this keeps one state entry per key.  In batch, prefer
    ``collapse_copies`` when rows sharing a key are identical copies: it
    plans as a hash aggregate, whereas keeping whole rows per key needs a
    sort-based aggregate.
    """
    return df.dropDuplicates([key])


def collapse_copies(df: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed to one.

    For feeds whose rows with equal event id are identical copies, this
    keeps exactly one row per event.  Planned as a hash aggregate over the
    row with a map-side partial step, so copies are combined inside each
    task before the shuffle and a heavily repeated event never lands whole
    on one task.  Select only the needed columns first (the event id among
    them), so the shuffle carries only those.
    """
    return df.distinct()
