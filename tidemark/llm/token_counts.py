"""Token counts of documents in flat files without an index.

The files hold nothing but token ids of a fixed width, each document followed
by an end id.  Blocks of every file are searched for the end id at once; a
prefix scan over the blocks' summaries then joins documents that cross from
one block into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_flat_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a folder: ``file`` (its path) and ``content``."""
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content")


def _scan(end_id: int, width: int, block_ids: int):
    """For each block, its place and size and where the end ids are in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file"), batch.column("content"), strict=True):
                buffer = content.as_buffer() if content.is_valid else pa.py_buffer(b"")
                ids = np.frombuffer(buffer, f"<u{width}", count=len(buffer) // width)
                starts = range(0, len(ids), block_ids)
                ends = [np.flatnonzero(ids[s:s + block_ids] == end_id) for s in starts]
                yield pa.RecordBatch.from_arrays([
                    pa.array([name.as_py()] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                    pa.array([min(block_ids, len(ids) - s) for s in starts], pa.int64()),
                    pa.array(ends, pa.list_(pa.int64()))], ["file", "block_start", "size", "ends"])
    return run


def count_tokens(files: DataFrame, end_id: int, width: int = 4, block_ids: int = 1 << 20) -> DataFrame:
    """The documents of flat token files, in the order of the files.

    ``files`` has ``file`` and ``content``; ids are little-endian unsigned
    numbers of ``width`` bytes.  Returns ``file``, ``doc_no`` (from 0 in each
    file), ``start`` (ids before the document) and ``n_tokens`` (without the end
    id).  Two end ids in a row enclose an empty document.  Ids after the last
    end id are a document that was cut off and count as one; bytes that don't
    fill an id are ignored, and an empty or null file has no documents.
    """
    blocks = files.select("file", "content").mapInArrow(
        _scan(end_id, width, block_ids), "file string, block_start long, size long, ends array<long>")
    # A block's first document began after the last end id of the blocks before it.
    earlier = Window.partitionBy("file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    last_end = F.when(F.size("ends") > 0, F.col("block_start") + F.element_at(F.col("ends"), -1) + 1)
    stitched = (blocks.withColumn("next_start", last_end).select(
        "file", "block_start", "size", "ends",
        F.coalesce(F.max("next_start").over(earlier), F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("docs_before"),
        F.lead("block_start").over(Window.partitionBy("file").orderBy("block_start")).isNull().alias("final")))
    # A document that the file cuts off ends where the file does.
    cut_off = F.col("final") & (F.coalesce(last_end, F.col("open")) < F.col("block_start") + F.col("size"))
    ends = F.when(cut_off, F.concat("ends", F.array("size"))).otherwise(F.col("ends"))
    return (stitched.withColumn("ends", ends)
            .select("file", "block_start", "open", "docs_before", "ends", F.posexplode("ends").alias("n", "end"))
            .withColumn("start", F.when(F.col("n") == 0, F.col("open"))
                        .otherwise(F.col("block_start") + F.try_element_at("ends", F.greatest("n", F.lit(1))) + 1))
            .select("file", (F.col("docs_before") + F.col("n")).alias("doc_no"), "start",
                    (F.col("block_start") + F.col("end") - F.col("start")).alias("n_tokens")))
