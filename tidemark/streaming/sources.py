"""Stored tables read as streams.

A table folder (or a single Parquet file of it) is read with Spark's file
stream source, which records in its checkpoint which files each micro-batch
consumed; a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas
from tidemark.session import table_path


DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def stream_files(spark: SparkSession, path: str, schema,
                 max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder, or one file) with ``schema``.

    A backlog is consumed in micro-batches of at most ``max_files_per_trigger``
    files, so a large table is not swallowed by one first batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path) or path.endswith(".parquet") and not os.path.isdir(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one stored table by name under a tables folder."""
    path = table_path(tables_dir, name)
    return stream_files(spark, path, schemas.TABLES[name],
                        max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER)
