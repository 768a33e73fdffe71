"""Idempotent micro-batch sinks.

An append-only log gives every micro-batch its own ``_batch=<id>`` folder, so a
batch replayed after a failure replaces its own output instead of adding to it.
A *keyed* table is updated in place: an update-mode aggregation emits the full
current value of each key that it touched, which replaces the stored one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir

BATCH, PART = "_batch", "_part"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any shared store works."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by all batches (with the ``_batch`` column).

    A stream that never produced a batch reads as an empty table when
    ``schema`` is given.
    """
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("long"))
    return spark.read.parquet(path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """The rows, written once to a folder of their own that is removed afterwards."""
    spark = df.sparkSession
    path = work_dir(spark, "staged")
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class KeyedTable:
    """A table updated in place by key from a stream of micro-batches.

    Each micro-batch brings the current rows of the keys that it touched.  The
    table is partitioned by ``part``, a whole number derived from the keys, such
    as a day.  Only partitions that the batch touches are read and rewritten, in
    ``files`` files each, so the table holds one version of every key at rest.
    A replayed batch brings the same rows and leaves the same table.  NULL keys
    compare equal.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], part: Column, files: int = 2):
        self.spark, self.path, self.keys = spark, path, list(keys)
        self.part, self.files = F.coalesce(part.cast("long"), F.lit(-1)).alias(PART), files

    def _overwrite(self, rows: DataFrame) -> None:
        share = F.pmod(F.hash(*self.keys), F.lit(self.files))
        (rows.repartition(F.col(PART), share).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.path))

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select("*", self.part)
        if not path_exists(self.spark, self.path):
            self._overwrite(rows)
            return
        with staged(rows) as batch:
            # As literals, the partitions prune the scan; a batch touches few.
            parts = [row[0] for row in batch.select(PART).distinct().collect()]
            stored = self.spark.read.schema(rows.schema).parquet(self.path).where(F.col(PART).isin(parts))
            same = [stored[k].eqNullSafe(batch[k]) for k in self.keys]
            with staged(stored.join(batch.select(*self.keys), same, "left_anti")) as kept:
                self._overwrite(kept.unionByName(batch))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).drop(PART)


class BatchLog:
    """An append-only table where each micro-batch owns one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id)

    def read(self, schema=None) -> DataFrame:
        return read_batches(self.spark, self.path, schema).drop(BATCH)
