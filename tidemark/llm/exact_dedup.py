"""Exact deduplication of texts that stays even when one text fills a table.

Rows are combined three times, comparing the full text each time: first
within a task, then among the rows that share a digest and a salt, and last
among the salts' winners.  No step gathers all copies of a text, because each
earlier one leaves at most one row per text for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     salts: int = 16,
                     digest: Callable[[Column], Column] = lambda text: F.unhex(F.sha2(text, 256))) -> DataFrame:
    """For every row, the row that stays of those with an equal text.

    Returns ``doc_id``, ``digest``, ``keep_id`` (the largest id of the group),
    ``group_size`` (rows) and ``kept``.  A null text counts as empty.  Rows
    that repeat an id share its fate; a null id never wins against another,
    and a group with null ids only is kept whole.  Other columns are ignored,
    whatever their names.  An empty table gives an empty result.

    ``digest`` only sorts rows into groups: texts that share a digest are told
    apart by their content.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), text.alias("text"), digest(text).alias("digest"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(salts)).cast("int").alias("salt"))
    salted = (rows.groupBy("digest", "salt", "text")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("rows")))
    same_text, same_digest = Window.partitionBy("digest", "text"), Window.partitionBy("digest")
    winners = (salted.repartition("digest").select(
        "digest", "salt",
        F.max("keep_id").over(same_text).alias("keep_id"),
        F.sum("rows").over(same_text).alias("group_size"),
        F.when(F.min("text").over(same_digest) != F.max("text").over(same_digest),
               F.col("text")).alias("text"))
        .checkpoint())
    # The text is kept only where a digest stands for several texts.
    on = ["digest", "salt"]
    found = rows.drop("text").join(winners.where("text IS NULL").drop("text"), on)
    shared = winners.where("text IS NOT NULL")
    if not shared.isEmpty():
        found = found.unionByName(rows.join(shared, [*on, "text"]).drop("text"))
    return found.select("doc_id", "digest", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
