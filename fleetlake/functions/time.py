"""Event time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict text form of yyyy-MM-dd HH:mm:ss.SSS.
_EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3}\z"


def parse_event_time(col: Column | str) -> Column:
    """Zone-less timestamp of text in the layout yyyy-MM-dd HH:mm:ss.SSS, else null.

    The text must match the layout exactly and name a real date and time;
    anything else (other layouts, impossible dates, null) gives null and never
    raises.  The result is TIMESTAMP_NTZ, so no session time zone applies.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(_EVENT_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            F.substring(c, 1, 4).cast("int"),
            F.substring(c, 6, 2).cast("int"),
            F.substring(c, 9, 2).cast("int"),
            F.substring(c, 12, 2).cast("int"),
            F.substring(c, 15, 2).cast("int"),
            F.substring(c, 18, 6).cast("decimal(16,6)"),
        ),
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds (fractional), for zone-less timestamps."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1e6)


def hour_number(col: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a zone-less timestamp: a monotone bucket."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
