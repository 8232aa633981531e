"""Shared working folders for jobs that write intermediate or result tables.

Jobs that persist data (keyed tables, load tables, checkpoints of long
lineages) write below the folder the session names in ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage (HDFS, S3, ...), so a
folder written by one executor can be read by any other and survives the
loss of executors.  Only a local-mode session without the setting gets a
fresh private folder, as in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a private one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage so that "
                "written tables and checkpoints survive executor loss"
            )
        root = tempfile.mkdtemp(prefix="fleetlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared root (created lazily by writers)."""
    return f"{shared_root(spark)}/fleetlake/{purpose}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier with a readable prefix."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
