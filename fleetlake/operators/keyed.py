"""Keyed tables on plain Parquet: one row per key, kept current by upserts.

A keyed table is a catalog table over Parquet holding exactly one row per
key.  Written files never change: every write puts its rows into a fresh
version folder below the table's home folder, and then the catalog is pointed
at it.  A plan therefore never overwrites the files it reads, and every earlier
version stays readable as it was.

Each write also stores a manifest: which folders make up the new version, from
which source its rows came and which manifest it follows.  Its path is returned,
so another session can open the table with ``open_keyed``, read any earlier
version with ``scan_version`` or list all of them with ``version_history``.

Two layouts:

* Unbucketed (``buckets=0``), for small tables: the table has one location, and
  every write rewrites the whole table.
* Bucketed (``buckets=N``): rows are partitioned by a hash bucket of the
  key (``_bucket``) and the write that they came with (``_write``), each
  with its own location.  A change batch rewrites only the buckets its keys
  fall into; rows under keys known to be new are added beside the bucket's
  other files.  The catalog is told in few statements of many partitions each.

Merging a change batch:

* The batch is validated first (null keys, undeclared columns, repeated
  keys) and checkpointed, so a bad batch is rejected before anything is
  written.
* The (touched part of the) table and the batch are brought together once, dealt
  by bucket and slices of it, and written as they lie.  A batch that adds no rows
  and is not large comes to the table's files instead, which stay where they are.

Every written row is marked as inserted, updated or carried along, so the history
of a table is counted from these marks alone.

One writer per table is assumed.  The manifest is written before the catalog
changes, so a write that was interrupted in between is completed, or undone, by
``show_version`` with its manifest or the one before.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.sources.catalog import quote_ident, sql_string
from fleetlake.workspace import shared_root

BUCKET = "_bucket"
WRITE = "_write"
# Parts of a bucket that are merged and written by different tasks when the table is large.
SLICE = "_slice"
SLICES = 8
# So many changes of existing rows are sent to every task that rewrites a bucket.
FEW_CHANGES = 500_000
# What a write did to a row; stored beside the declared columns.
CHANGE = "_change"
MANIFEST_PROPERTY = "fleetlake.manifest"
# One row for each folder of a version, and one without a bucket for the folder that its write made.
MANIFEST = "bucket int, location string, version int, source string, parent string"


@dataclass(frozen=True)
class KeyedTable:
    """A catalog table holding one row per ``key`` with the declared ``columns``.

    ``buckets`` > 0 selects the bucketed layout with that many key buckets.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    home: str
    buckets: int = 0

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    def bucket_of(self, key: Column | None = None) -> Column:
        """Bucket number of a key: a 64-bit hash modulo the bucket count."""
        k = F.col(self.key) if key is None else key
        return F.pmod(F.xxhash64(k), F.lit(self.buckets)).cast("int")


# ---------------------------------------------------------------- grouping

def to_families(df: DataFrame, key: str, families: dict[str, list[str]]) -> DataFrame:
    """Key plus one struct column per column group (present even when all fields are null)."""
    return df.select(
        key, *[F.struct(*[F.col(c) for c in cols]).alias(fam) for fam, cols in families.items()]
    )


def from_families(df: DataFrame, key: str, families: dict[str, list[str]]) -> DataFrame:
    """Flat rows from the grouped form: the key, then each group's fields in order."""
    return df.select(key, *[F.col(f"{fam}.{c}").alias(c) for fam, cols in families.items()
                            for c in cols])


# ---------------------------------------------------------------- validation

def _aligned(batch: DataFrame, table: KeyedTable) -> DataFrame:
    """Declared columns in order (missing ones null), exact repeats collapsed."""
    undeclared = [c for c in batch.columns if c not in table.columns]
    if undeclared:
        raise ValueError(f"columns {undeclared} are not declared by keyed table {table.name}")
    if table.key not in batch.columns:
        raise ValueError(f"batch has no key column {table.key!r}")
    return batch.select(
        *[F.col(c) if c in batch.columns else F.lit(None).cast("string").alias(c)
          for c in table.columns]
    ).distinct()


def _key_problems(rows: DataFrame, table: KeyedTable) -> tuple[int, int]:
    """(null keys, rows beyond one per key) of distinct rows; reads the key column only."""
    k = table.key
    stats = rows.select(k).agg(
        F.count(F.when(F.col(k).isNull(), 1)).alias("null_keys"),
        (F.count(F.lit(1)) - F.countDistinct(k)).alias("repeats"),
    ).first()
    return stats["null_keys"], stats["repeats"]


def _single_keys(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n = 1").select(key)


def _raise_or_reject(table: KeyedTable, null_keys: int, repeats: int, on_repeat: str) -> bool:
    """Raise for null keys, or for repeats unless they are to be rejected; True to reject."""
    if null_keys:
        raise ValueError(f"batch for {table.name} has {null_keys} null keys")
    if repeats and on_repeat == "error":
        raise ValueError(f"batch for {table.name} repeats keys with different values")
    return bool(repeats)


def check_batch(batch: DataFrame, table: KeyedTable, on_repeat: str = "error") -> DataFrame:
    """Validate a change batch; returns it with the table's columns in declared order.

    Undeclared columns and null keys are errors.  Exact repeated rows are
    collapsed.  A key that still occurs in several distinct rows is an error
    (``on_repeat="error"``) or is dropped from the batch (``"reject"``).
    Declared columns missing from the batch are treated as null values.  The
    validated batch is checkpointed to the shared checkpoint folder, so the
    merge steps that follow (size check, touched buckets, join) read
    one consistent copy instead of recomputing it.
    """
    aligned = _aligned(batch, table)
    shared_root(batch.sparkSession)
    aligned = aligned.checkpoint(eager=True)
    if _raise_or_reject(table, *_key_problems(aligned, table), on_repeat):
        aligned = aligned.join(_single_keys(aligned, table.key), table.key, "left_semi")
        aligned = aligned.checkpoint(eager=True)
    return aligned


# ---------------------------------------------------------------- storage

def _new_version_path(table: KeyedTable) -> str:
    return f"{table.home}/v-{uuid.uuid4().hex}"


def _write_version(table: KeyedTable, rows: DataFrame, path: str) -> None:
    """Write rows with their change marks to a new folder, by bucket when bucketed."""
    if BUCKET in rows.columns:
        rows.write.partitionBy(BUCKET).parquet(path)
    else:
        rows.write.mode("errorifexists").parquet(path)


def _new_rows(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """``rows`` marked as inserted and laid out to be written."""
    rows = rows.withColumn(CHANGE, F.lit("inserted"))
    if not table.buckets:
        return rows
    # One file for a small bucket, several tasks for a large one, all sorted by key.
    return rows.withColumn(BUCKET, table.bucket_of()).hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, table.key)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _manifest(spark: SparkSession, table: KeyedTable) -> str | None:
    rows = spark.sql(f"SHOW TBLPROPERTIES {quote_ident(table.name)}").collect()
    for r in rows:
        if r[0] == MANIFEST_PROPERTY:
            return r[1]
    return None


def version_folders(spark: SparkSession, manifest: str) -> list[tuple[int, str]]:
    """(bucket, folder) of the rows that make up a version; unbucketed tables have bucket 0 alone."""
    rows = spark.read.schema(MANIFEST).parquet(manifest).where("bucket IS NOT NULL").collect()
    return sorted((r.bucket, r.location) for r in rows)


def _declare(spark: SparkSession, table: KeyedTable) -> None:
    cols = ", ".join(f"{quote_ident(c)} STRING" for c in table.columns)
    parts = ""
    if table.buckets:
        cols += f", {quote_ident(BUCKET)} INT, {quote_ident(WRITE)} STRING"
        parts = f"PARTITIONED BY ({quote_ident(BUCKET)}, {quote_ident(WRITE)}) "
    spark.sql(
        f"CREATE TABLE {quote_ident(table.name)} ({cols}) USING parquet {parts}"
        f"LOCATION {sql_string(table.home + '/empty')}"
    )


def _in_groups(spark: SparkSession, table: KeyedTable, change: str, joint: str, specs: list[str],
               per_statement: int = 500) -> None:
    for i in range(0, len(specs), per_statement):
        spark.sql(f"ALTER TABLE {quote_ident(table.name)} {change} {joint.join(specs[i:i + per_statement])}")


def _shown(spark: SparkSession, table: KeyedTable) -> set[tuple[int, str]]:
    """(bucket, write) of the partitions that the catalog lists."""
    rows = spark.sql(f"SHOW PARTITIONS {quote_ident(table.name)}").collect()
    values = ([part.split("=", 1)[1] for part in r[0].split("/")] for r in rows)
    return {(int(bucket), write) for bucket, write in values}


def show_version(spark: SparkSession, table: KeyedTable, manifest: str) -> str:
    """Point the catalog entry at the version that ``manifest`` describes; returns the manifest."""
    return _show(spark, table, manifest, version_folders(spark, manifest))


def _show(spark: SparkSession, table: KeyedTable, manifest: str, folders: list[tuple[int, str]]) -> str:
    if table.buckets:
        def spec(bucket: int, write: str) -> str:
            return f"PARTITION ({quote_ident(BUCKET)} = {bucket}, {quote_ident(WRITE)} = {sql_string(write)})"

        shown = {spec(*part) for part in _shown(spark, table)}
        wanted = {spec(bucket, path.split("/")[-2]): path for bucket, path in folders}
        _in_groups(spark, table, "DROP IF EXISTS", ", ", sorted(shown - wanted.keys()))
        _in_groups(spark, table, "ADD IF NOT EXISTS", " ",
                   [f"{s} LOCATION {sql_string(path)}" for s, path in wanted.items() if s not in shown])
    else:
        location = folders[0][1] if folders else f"{table.home}/empty"
        spark.sql(f"ALTER TABLE {quote_ident(table.name)} SET LOCATION {sql_string(location)}")
    spark.sql(
        f"ALTER TABLE {quote_ident(table.name)} SET TBLPROPERTIES "
        f"({sql_string(MANIFEST_PROPERTY)} = {sql_string(manifest)})"
    )
    spark.catalog.refreshTable(table.name)
    return manifest


def _commit(spark: SparkSession, table: KeyedTable, folder: str | None, buckets: list[int], source: str | None,
            replace: bool = True) -> str:
    """Make a version of the rows in ``folder`` and of those before, but for the ``buckets`` to replace."""
    parent = _manifest(spark, table)
    before = spark.read.schema(MANIFEST).parquet(parent).collect() if parent else []
    version = 1 + max((r.version for r in before), default=0)
    folders = [(r.bucket, r.location) for r in before
               if r.bucket is not None and not (replace and r.bucket in buckets)]
    folders += [(b, f"{folder}/{BUCKET}={b}" if table.buckets else folder) for b in buckets]
    rows = [(b, path, version, source, parent) for b, path in [(None, folder), *folders]]
    manifest = f"{table.home}/manifest-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(manifest)
    return _show(spark, table, manifest, folders)


def create_keyed(spark: SparkSession, table: KeyedTable, rows: DataFrame,
                 on_repeat: str = "error", source: str | None = None) -> str:
    """Create the keyed table from ``rows``; returns its manifest.

    The rows are written once, straight to the first version folder, and
    validated from that folder's key column; the table is declared only
    when they pass, so a bad load leaves no table (and a batch with
    ambiguous keys to reject is written a second time without them).
    Unbucketed rows are range-partitioned by key; bucketed rows are
    dealt out by bucket, a large bucket to several tasks.
    Files are sorted by key, so row groups cover narrow key ranges and key
    lookups skip most of them.
    """
    def write(df: DataFrame) -> str:
        path = _new_version_path(table)
        if not table.buckets:
            df = df.repartitionByRange(F.col(table.key)).sortWithinPartitions(table.key)
        _write_version(table, _new_rows(table, df), path)
        return path

    layout = ", ".join(f"`{c}` string" for c in table.columns)
    if table.buckets:
        layout += f", `{BUCKET}` int"
    path = write(_aligned(rows, table))
    written = spark.read.schema(layout).parquet(path).select(*table.columns)
    if _raise_or_reject(table, *_key_problems(written, table), on_repeat):
        path = write(written.join(_single_keys(written, table.key), table.key, "left_semi"))
    _declare(spark, table)
    # One row per written bucket folder: at most the bucket count.
    present = sorted(
        r[0] for r in spark.read.schema(layout).parquet(path).select(BUCKET).distinct().collect()
    ) if table.buckets else [0]
    return _commit(spark, table, path, present, source)


def open_keyed(spark: SparkSession, table: KeyedTable, manifest: str) -> KeyedTable:
    """Register an existing keyed table in this session from a returned manifest."""
    _declare(spark, table)
    show_version(spark, table, manifest)
    return table


def keyed_scan(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The current row of every key, flat, with exactly the declared columns."""
    return spark.table(table.name).select(*table.columns)


# ---------------------------------------------------------------- versions

def scan_version(spark: SparkSession, table: KeyedTable, manifest: str) -> DataFrame:
    """The rows of any version, as they were written, flat, with the declared columns."""
    layout = ", ".join(f"{quote_ident(c)} string" for c in table.columns)
    paths = [path for _, path in version_folders(spark, manifest)]
    if not paths:
        return spark.createDataFrame([], layout)
    return spark.read.schema(layout).option("recursiveFileLookup", True).parquet(*paths)


def version_history(spark: SparkSession, table: KeyedTable, manifest: str | None = None) -> DataFrame:
    """version, source, rows, inserted and updated of every version up to that of ``manifest``.

    Without ``manifest`` the table must be registered in this session, and its
    current version is the last one.  A row counts as inserted when the version
    before lacks its key, and as updated when a column differs from it.  Each
    write has marked its rows so; only these marks are read.
    """
    stored = spark.read.schema(MANIFEST).option("recursiveFileLookup", True).parquet(f"{table.home}/manifest-*")
    # One row for each write of the table.
    writes = {r.manifest: r for r in stored.where("bucket IS NULL").select(
        F.regexp_extract("_metadata.file_path", "(manifest-[0-9a-f]+)", 1).alias("manifest"), "*").collect()}
    at, chain = manifest or _manifest(spark, table), []
    while at:
        chain.append(writes[at.rsplit("/", 1)[-1]])
        at = chain[-1].parent
    listed = spark.createDataFrame(
        [(r.version, r.source, r.location and r.location.rsplit("/", 1)[-1]) for r in chain],
        "version int, source string, folder string",
    )
    folders = [r.location for r in chain if r.location]
    marks = spark.read.schema(f"{CHANGE} string").option("recursiveFileLookup", True).parquet(*folders).groupBy(
        F.regexp_extract("_metadata.file_path", "(v-[0-9a-f]+)", 1).alias("folder"), CHANGE).count()
    counts = marks.join(F.broadcast(listed), "folder").groupBy("version").agg(*[
        F.sum(F.when(F.col(CHANGE) == change, F.col("count")).otherwise(0)).alias(change) for change in ("inserted", "updated")])
    full = listed.join(counts, "version", "left").na.fill(0, ["inserted", "updated"])
    total = F.sum("inserted").over(Window.orderBy("version"))
    return full.select("version", "source", total.alias("rows"), "inserted", "updated")


# ---------------------------------------------------------------- merge plans

def _merged_rows(base: DataFrame, changes: DataFrame, table: KeyedTable,
                 null_keeps_old: bool, insert_new: bool) -> DataFrame:
    """Base rows with the batch applied, marked and laid out to be written.

    ``changes`` holds the key and the columns it sets.  A key's stored row and
    its change meet in one window, whose partitioning is that of the files, so
    each row is shuffled once.
    """
    k, place = table.key, []
    both = base.withColumn("_new", F.lit(False)).unionByName(
        changes.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    if table.buckets:
        place = [BUCKET, SLICE]
        both = both.withColumn(BUCKET, table.bucket_of()).withColumn(SLICE, F.pmod(F.hash(k), F.lit(SLICES))).repartition(*place)
    own = Window.partitionBy(*place, k).orderBy("_new")
    rows = both.select(
        "*", F.lag(F.struct(*table.value_columns)).over(own).alias("_old"), F.lead(F.lit(True), 1, False).over(own).alias("_changed"),
    ).where("NOT _changed")
    if not insert_new:
        rows = rows.where("NOT _new OR _old IS NOT NULL")

    def merged(c: str) -> Column:
        old = F.col("_old")[c]
        if c not in changes.columns:
            return F.when(F.col("_old").isNotNull(), old).otherwise(F.col(c)).alias(c)
        return (F.coalesce(F.col(c), old) if null_keeps_old else F.col(c)).alias(c)

    values = [merged(c) for c in table.value_columns]
    change = F.when(F.col("_new") & F.col("_old").isNull(), "inserted").when(
        F.col("_new") & (F.col("_old") != F.struct(*values)), "updated")
    if table.buckets:
        rows = rows.sortWithinPartitions(*place, k)
    return rows.select(k, *values, change.alias(CHANGE), *place[:1])


def _updated_rows(base: DataFrame, changes: DataFrame, table: KeyedTable, null_keeps_old: bool) -> DataFrame:
    """Like ``_merged_rows`` for a batch of few changes to existing rows; no row of the table is shuffled."""
    k = table.key
    setting = [c for c in changes.columns if c != k]
    new = changes.select(k, F.struct(F.lit(True).alias("_hit"), *setting).alias("_new"))

    def merged(c: str) -> Column:
        if c not in setting:
            return F.col(c)
        value = F.coalesce(F.col("_new")[c], F.col(c)) if null_keeps_old else F.col("_new")[c]
        return F.when(F.col("_new").isNotNull(), value).otherwise(F.col(c)).alias(c)

    values = [merged(c) for c in table.value_columns]
    change = F.when(F.struct(*table.value_columns) != F.struct(*values), "updated")
    rows = base.join(F.broadcast(new), k, "left").select(k, *values, change.alias(CHANGE))
    return rows.withColumn(BUCKET, table.bucket_of()).sortWithinPartitions(BUCKET, k) if table.buckets else rows


def merge_batch(spark: SparkSession, table: KeyedTable, changes: DataFrame, *,
                null_keeps_old: bool = True, insert_new: bool = True, source: str | None = None) -> str:
    """Apply a validated change batch as a new version; returns its manifest.

    ``changes`` holds the key and the columns to write, one row per key.
    ``null_keeps_old``: a null batch value keeps the stored value (cell-level
    write); otherwise the batch value replaces it, null included.
    ``insert_new``: keys absent from the table are inserted; otherwise they
    are ignored.  Columns not in ``changes`` keep their stored values.
    """
    if changes.isEmpty():
        return _commit(spark, table, None, [], source)
    base, rewrite = keyed_scan(spark, table), [0]
    if table.buckets:
        # Touched buckets: at most the bucket count.
        rewrite = {r[0] for r in changes.select(table.bucket_of().alias("b")).distinct().collect()}
        if not insert_new:
            rewrite &= {bucket for bucket, _ in _shown(spark, table)}
        if not rewrite:
            return _commit(spark, table, None, [], source)
        base = spark.table(table.name).where(F.col(BUCKET).isin(sorted(rewrite))).select(*table.columns)
    path = _new_version_path(table)
    if not insert_new and changes.count() <= FEW_CHANGES:
        rows = _updated_rows(base, changes, table, null_keeps_old)
    else:
        rows = _merged_rows(base, changes, table, null_keeps_old, insert_new)
    _write_version(table, rows, path)
    return _commit(spark, table, path, sorted(rewrite), source)


def upsert(spark: SparkSession, table: KeyedTable, batch: DataFrame, on_repeat: str = "error",
           source: str | None = None) -> str:
    """Insert new keys, overwrite existing ones column by column, leave the rest alone.

    A null batch value keeps the stored value.  Applying the same batch
    again, or an empty batch, changes nothing, but makes a version too.  Creates
    the table when it does not exist yet.  ``source`` names where the rows came
    from in the table's history.  Returns the manifest for other sessions.
    """
    if not table_exists(spark, table.name):
        return create_keyed(spark, table, batch, on_repeat, source)
    return merge_batch(spark, table, check_batch(batch, table, on_repeat), source=source)


def set_values(spark: SparkSession, table: KeyedTable, changes: DataFrame, source: str | None = None) -> str:
    """Set the given columns of existing keys to the batch values, nulls included.

    ``changes`` holds the key and the columns to set, one row per key; keys
    not in the table change nothing and add no row.  Columns not in
    ``changes`` keep their stored values.
    """
    undeclared = [c for c in changes.columns if c not in table.columns]
    if undeclared:
        raise ValueError(f"columns {undeclared} are not declared by keyed table {table.name}")
    shared_root(changes.sparkSession)
    return merge_batch(spark, table, changes.checkpoint(eager=True), null_keeps_old=False,
                       insert_new=False, source=source)


def update_by_key(spark: SparkSession, table: KeyedTable, key_value: str, column: str,
                  value: str | None) -> str:
    """Set ``column`` of the row whose key equals ``key_value`` exactly.

    The key is a value, never SQL text.  Every other column and every other
    row stays; an unknown key changes nothing and adds no row.  In the
    bucketed layout only the key's bucket is rewritten.
    """
    change = spark.createDataFrame([(key_value, value)], f"{table.key} string, {column} string")
    return set_values(spark, table, change)


def insert_new_rows(spark: SparkSession, table: KeyedTable, rows: DataFrame,
                    check_absent: bool = True, source: str | None = None) -> str:
    """Add rows under keys that the table does not hold yet, beside the files of the others.

    With ``check_absent`` the batch keys are first checked against the
    table (a semi-join of the key column against the batch keys); any key
    already present is an error and nothing is written.  In the bucketed layout
    nothing is rewritten: each touched bucket gets one more folder.
    """
    batch = check_batch(rows, table, "error")
    if check_absent:
        stored = spark.table(table.name)
        if table.buckets:
            # Only the buckets of the new keys can hold them: at most the bucket count.
            hit = [r[0] for r in batch.select(table.bucket_of().alias("b")).distinct().collect()]
            stored = stored.where(F.col(BUCKET).isin(hit))
        clash = stored.select(table.key).join(
            batch.select(table.key), table.key, "left_semi"
        ).limit(1).count()
        if clash:
            raise ValueError(f"batch keys already present in {table.name}")
    path = _new_version_path(table)
    if not table.buckets:
        stored = keyed_scan(spark, table).withColumn(CHANGE, F.lit(None).cast("string"))
        _write_version(table, stored.unionByName(_new_rows(table, batch)), path)
        return _commit(spark, table, path, [0], source)
    _write_version(table, _new_rows(table, batch), path)
    touched = [r[0] for r in batch.select(table.bucket_of().alias("b")).distinct().collect()]
    return _commit(spark, table, path if touched else None, sorted(touched), source, replace=False)


def lookup(spark: SparkSession, table: KeyedTable, value: str) -> DataFrame:
    """The table's row whose key equals ``value`` exactly, or no row.

    In the bucketed layout the key's bucket is computed from the value and
    becomes a partition filter, so only that bucket's files are listed and
    read; within them the key equality is pushed to the Parquet scan.
    """
    rows = spark.table(table.name)
    if table.buckets:
        rows = rows.where(F.col(BUCKET) == table.bucket_of(F.lit(value)))
    return key_lookup(rows, table.key, value).select(*table.columns)


def key_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """The row whose ``key`` equals ``value`` as an exact string, or no row.

    The value is bound as a literal, so text such as ``"4 or true"`` is just
    a key that matches nothing.  The equality is pushed to the Parquet scan.
    """
    return df.where(F.col(key) == F.lit(value))
