"""Header CSV files as the loading jobs receive them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.functions.text import normalized_header_names


def csv_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read comma-separated files with a header line, every column as a string.

    No type inference: values come back exactly as written (leading zeros,
    case and inner spaces kept), empty fields as null.  CRLF and LF line ends
    are both accepted, so no carriage return leaks into the last column.
    Quoted fields may hold commas and doubled quotes.  Large files are split
    across tasks, and a row whose number of fields differs from the header's is
    an error (as when a quoted line break cuts it).  Pass ``multi_line=True``
    for files whose quoted fields hold line breaks, which makes each file a
    single task: they read back exactly, but for files whose rows end in CRLF,
    where a CRLF inside a field reads as LF.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE" if multi_line else "FAILFAST")
        .option("escape", '"')
        .csv(path)
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns, replacing each '-' by '_'; fails when two names collide.

    One projection renames every column at once; values and letter case are
    not touched.
    """
    return df.toDF(*normalized_header_names(df.columns))


def read_source_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """``csv_scan`` followed by ``normalize_headers``: a source file ready to load."""
    return normalize_headers(csv_scan(spark, path, multi_line))
