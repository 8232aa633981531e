"""Streaming sources, sinks and run helpers.

Feeds are folders of Parquet files read with Spark's file stream source in
file order; ``max_files_per_trigger`` bounds a micro-batch.  Every query
keeps its progress in a checkpoint folder (on shared storage), so stopping
it at any point and starting it again with the same checkpoint resumes
without losing or repeating input.  Stateful operators keep their state in
the RocksDB state store when the session has not chosen another provider,
so state larger than memory spills to local disk and is checkpointed
incrementally.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already names a provider."""
    current = spark.conf.get(_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)


def parquet_feed(spark: SparkSession, folder: str, schema: StructType,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None,
                 with_position: bool = False) -> DataFrame:
    """A stream over the Parquet files of ``folder`` (optionally only names matching a glob).

    With ``with_position`` the rows carry ``_file`` and ``_row`` (their file
    and row index), which gives table order inside a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    if with_position:
        stream = stream.select(
            "*", F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return stream


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_parquet(stream: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def snapshot_sink(stream: DataFrame, sink: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep the complete result of an aggregation as versioned Parquet snapshots.

    Each micro-batch writes its full result to ``<sink>/batch=<id>``; a
    replayed batch rewrites the same folder, so the sink is idempotent.
    ``read_snapshot`` returns the newest one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete result written by ``snapshot_sink``.

    The newest batch folder is found from the file listing alone (no data
    is read to find it), then only that folder is read.
    """
    batches = {
        int(part.split("=", 1)[1])
        for path in spark.read.parquet(sink).inputFiles()
        for part in path.split("/")
        if part.startswith("batch=")
    }
    return spark.read.parquet(f"{sink}/batch={max(batches)}")


def for_each_batch(stream: DataFrame, apply: Callable[[DataFrame, int], None],
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``apply(batch, batch_id)`` on every micro-batch, with a checkpoint."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
