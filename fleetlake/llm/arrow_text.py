"""Running a function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.llm.corpus import text_or_empty
from fleetlake.llm.words import text_bytes

# Bytes of text handled at once within an Arrow batch, so that arrays made from them stay small.
BYTES_AT_ONCE = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python in Arrow batches of about ``BYTES_AT_ONCE`` bytes in all jobs that start meanwhile.

    By default a batch has 10,000 rows, which takes tens of megabytes outside the
    heap for each running task.  The session's own limit holds again afterwards.
    """
    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, f"{BYTES_AT_ONCE}b")
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)


def by_size(batch: pa.RecordBatch, column: int = -1, most: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` bytes in its text column; a longer text is one slice."""
    _, bounds = text_bytes(batch.column(column % batch.num_columns))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def map_texts(docs: DataFrame, schema: str, rows_of: Callable[[list, list], list[list]]) -> DataFrame:
    """Apply ``rows_of(doc_ids, texts)``, which returns one list per column of ``schema``.

    Reads only ``doc_id`` and ``text``; a null text is passed as ''.
    """
    out_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch):
                columns = rows_of(part.column(0).to_pylist(), part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, out_schema)], schema=out_schema
                )

    return docs.select(F.col("doc_id"), text_or_empty().alias("text")).mapInArrow(run, schema)
