"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import work_dir


def stored(frame: DataFrame) -> DataFrame:
    """The frame, written once as a table and read back.

    This cuts its lineage like a checkpoint, but computes each row only once,
    compresses what it writes and lets later steps read single columns.
    """
    spark = frame.sparkSession
    path = work_dir(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
