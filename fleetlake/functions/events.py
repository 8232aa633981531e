"""Event classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_type_key(col: Column | str = "eventType") -> Column:
    """Event type trimmed and lower-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_abnormal(col: Column | str = "eventType") -> Column:
    """True when the event type is present and is not 'normal' (trimmed, any case)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (event_type_key(c) != F.lit("normal"))
