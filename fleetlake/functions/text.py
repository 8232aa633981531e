"""Text parsing and cleaning expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normalize_header(name: str) -> str:
    """Header name with each '-' replaced by '_'; case is untouched."""
    return name.replace("-", "_")


def normalized_header_names(columns: list[str]) -> list[str]:
    """Normalized names for a header, failing when two names collide."""
    out = [normalize_header(c) for c in columns]
    seen: dict[str, str] = {}
    for original, new in zip(columns, out):
        if new in seen:
            raise ValueError(
                f"header names {seen[new]!r} and {original!r} both normalize to {new!r}"
            )
        seen[new] = original
    return out


def digits_number(col: Column | str) -> Column:
    """Integer value of text that, trimmed of spaces, is digits only; else null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def signed_digits_number(col: Column | str) -> Column:
    """Integer value of text that, trimmed, is an optional '-' then digits; else null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


def route_endpoints(col: Column | str) -> Column:
    """Array of the trimmed endpoints of a route name.

    The name splits at its first ' to ' into origin and destination; a name
    without ' to ' is a single endpoint.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.split(c, " to ", 2), lambda part: F.trim(part))


@pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode composed form (NFC) of each value; null stays null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_name(col: Column | str) -> Column:
    """Name trimmed, inner white-space runs made one space, in NFC form."""
    c = F.col(col) if isinstance(col, str) else col
    return nfc(F.trim(F.regexp_replace(c, r"\s+", " ")))
