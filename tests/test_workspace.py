"""Shared working folders and unique names."""

from __future__ import annotations

from fleetlake.workspace import new_work_dir, shared_root, unique_name


def test_work_dirs_live_below_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "keyed"), new_work_dir(spark, "keyed")
    assert a.startswith(root + "/fleetlake/keyed-") and a != b
    assert spark.sparkContext.getCheckpointDir() is not None


def test_unique_names_are_catalog_safe():
    names = {unique_name("driver") for _ in range(50)}
    assert len(names) == 50
    assert all(n.replace("_", "").isalnum() for n in names)
