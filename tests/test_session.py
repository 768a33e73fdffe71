"""Session helpers: spreading narrow inputs and the shared work folder."""

from __future__ import annotations

from tidemark.session import checkpoint_dir, spread, work_dir


def test_spread_widens_only_narrow_inputs(spark):
    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == target
    wide = spark.range(0, 100, 1, target * 2)
    assert spread(wide) is wide
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root.rstrip("/") + "/tidemark-work/job-") and a != b
