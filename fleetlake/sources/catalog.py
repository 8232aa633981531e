"""Catalog definitions: databases and Parquet tables over caller-given folders.

Tables are declared with a LOCATION, so their data outlives the table
definitions: dropping a definition and declaring it again over the same folder
shows the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import DRIVER_COLUMNS, TIMESHEET_COLUMNS, TRUCK_EVENT_COLUMNS


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_ident(name: str) -> str:
    """A back-quoted SQL identifier; dotted names quote each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_database(spark: SparkSession, database: str) -> None:
    """Create a database if absent; creating it again keeps its tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}")


def create_table(
    spark: SparkSession,
    table: str,
    columns: list[str],
    location: str,
    partition_by: list[str] | None = None,
) -> None:
    """Declare a Parquet table of string columns over ``location``, if absent."""
    cols = ", ".join(f"{quote_ident(c)} STRING" for c in columns)
    parts = ""
    if partition_by:
        parts = " PARTITIONED BY (" + ", ".join(quote_ident(c) for c in partition_by) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_ident(table)} ({cols}) USING parquet"
        f"{parts} LOCATION {sql_string(location)}"
    )


def create_driver_table(spark: SparkSession, table: str, location: str) -> None:
    """Declare the roster table driver(driverId, name, ssn, location, certified, wage_plan)."""
    create_table(spark, table, DRIVER_COLUMNS, location)


def create_timesheet_table(spark: SparkSession, table: str, location: str) -> None:
    """Declare timesheet(driverId, week, hours_logged, miles_logged)."""
    create_table(spark, table, TIMESHEET_COLUMNS, location)


def create_truck_event_table(
    spark: SparkSession, table: str, location: str, partition_by: list[str] | None = None
) -> None:
    """Declare the twelve-column truck event table at ``location``."""
    create_table(spark, table, TRUCK_EVENT_COLUMNS, location, partition_by)


def create_external_tables(
    spark: SparkSession, database: str, driver_location: str, timesheet_location: str
) -> tuple[str, str]:
    """Declare ``<database>.driver`` and ``<database>.timesheet`` over fixed folders, if absent."""
    driver = f"{database}.driver"
    timesheet = f"{database}.timesheet"
    create_driver_table(spark, driver, driver_location)
    create_timesheet_table(spark, timesheet, timesheet_location)
    return driver, timesheet


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a catalog table or view, under its stored column names."""
    return spark.table(table)


def view_sql(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``view`` and run ``sql`` (which may name it)."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def drop_table_definition(spark: SparkSession, table: str) -> None:
    """Forget a table definition; its data folder stays where it is."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_ident(table)}")
