"""Parquet table sinks.

A table is a folder of Parquet files.  Appends add files; an overwrite
replaces the folder's content; a *rewrite* (truncate-and-reload, delete of a
period, upsert, compaction) computes the new content from the current one,
cuts the lineage with a reliable ``checkpoint()`` into the shared checkpoint
folder and then overwrites, so the write never reads the files it replaces
and a lost executor recomputes from the checkpoint rather than from files
that are already gone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


@dataclass(frozen=True)
class WriteResult:
    """Outcome of one write: rows offered, rows written and whether any were."""
    rows_offered: int
    rows_written: int

    @property
    def written(self) -> bool:
        return self.rows_written > 0


def _counted(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append rows to a table and return how many were written.

    An empty input writes nothing, not even a file.
    """
    if df.isEmpty():
        return 0
    counted, obs = _counted(df, "append")
    writer = counted.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (),
              dynamic: bool = False) -> int:
    """Replace a table's content (or, if ``dynamic``, only the partitions written)."""
    counted, obs = _counted(df, "overwrite")
    writer = counted.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


def read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table back; with ``schema`` an empty or missing folder reads as no rows."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def truncate(spark: SparkSession, path: str, schema) -> None:
    """Empty a table, keeping its folder and schema."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def rewrite(spark: SparkSession, path: str, schema,
            transform: Callable[[DataFrame], DataFrame]) -> int:
    """Overwrite a table with ``transform(current content)``.

    The new content is checkpointed first (into the session's shared
    checkpoint folder), which both cuts the lineage to the files about to be
    replaced and makes the write restartable.
    """
    checkpoint_dir(spark)
    current = read(spark, path, schema)
    new = transform(current).checkpoint(eager=True)
    return overwrite(new, path)
