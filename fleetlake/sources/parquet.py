"""Reading the fleet tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a fleet data folder.

    Column pruning and filters applied later are pushed into the Parquet scan
    by Catalyst, so callers just select what they need.
    """
    return spark.read.parquet(table_path(base_dir, name))


def read_in_arrival_order(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its storage position, for feeds whose row order is meaningful.

    Adds ``_file`` and ``_row`` (file path and row index within the file) from
    Parquet's hidden metadata columns; ordering by them gives table order
    without moving any data.
    """
    return spark.read.parquet(table_path(base_dir, name)).select(
        "*", "_metadata.file_path", "_metadata.row_index"
    ).withColumnRenamed("file_path", "_file").withColumnRenamed("row_index", "_row")
