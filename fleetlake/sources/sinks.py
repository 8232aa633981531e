"""Writing rows into Parquet catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.catalog import quote_ident, sql_string
from fleetlake.workspace import unique_name


def _table_columns(df: DataFrame, table: str, exclude: tuple[str, ...] = ()) -> list[str]:
    cols = [c for c in df.sparkSession.table(table).columns if c not in exclude]
    undeclared = [c for c in df.columns if c not in cols]
    if undeclared:
        raise ValueError(f"columns {undeclared} are not declared by table {table}")
    return cols


def _aligned(df: DataFrame, cols: list[str]) -> DataFrame:
    """Columns in table order, matched by name; absent ones are null strings."""
    return df.select(
        *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in cols]
    )


def append_to_table(df: DataFrame, table: str) -> None:
    """Append rows to a Parquet table, matching columns by name.

    Appending the same rows again stores them again (a bag of rows).  A
    column the table does not declare is an error, raised before anything is
    written.  The write is a map-only job: no shuffle, one file set per task.
    """
    cols = _table_columns(df, table)
    _aligned(df, cols).write.insertInto(table)
    df.sparkSession.catalog.refreshTable(table)


def replace_load(df: DataFrame, table: str, load_id: str, load_column: str = "load_id") -> None:
    """Replace the batch ``load_id`` of a table partitioned by ``load_column``.

    Loading the same id again replaces that batch instead of duplicating it,
    and other load ids are untouched (static partition overwrite).  An empty
    batch clears its partition.
    """
    spark = df.sparkSession
    cols = _table_columns(df, table, exclude=(load_column,))
    view = unique_name("load_batch")
    _aligned(df, cols).createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {quote_ident(table)} "
            f"PARTITION ({quote_ident(load_column)} = {sql_string(load_id)}) "
            f"SELECT {', '.join(quote_ident(c) for c in cols)} FROM {quote_ident(view)}"
        )
    finally:
        spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite exactly the partitions present in ``df`` (dynamic partition overwrite).

    Partitions not present in ``df`` keep their rows; rows with a null
    partition value go to the table's default (null) partition.
    """
    spark = df.sparkSession
    cols = _table_columns(df, table)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        _aligned(df, cols).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(key, before)
    spark.catalog.refreshTable(table)
