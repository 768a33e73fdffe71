"""Ordering report output on several keys.

Reports are unordered by default: at scale a global sort is a range
shuffle of the whole result, worth paying only when a reader needs it.
The direction of each key follows SQL's defaults: ascending keys put NULLs
last and descending keys put them first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND


def sort_multi_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sort by ``keys``; a key written ``"-name"`` sorts descending."""
    cols = []
    for k in keys:
        if k.startswith("-"):
            cols.append(F.col(k[1:]).desc_nulls_first())
        else:
            cols.append(F.col(k).asc_nulls_last())
    return df.orderBy(*cols)


def previous_row(rows: DataFrame, keys: Sequence[str], time: str, value: str, seconds: int, name: str,
                 descending: bool = False) -> DataFrame:
    """Add ``name``: the ``value`` of the row before it among those with the same keys.

    Rows are in order of ``value``, which ``time`` must follow; NULL keys
    compare equal.  Rows are windowed per key and ``seconds`` of time, so that no
    task holds a whole key; each span begins with what the one before ended with.
    """
    spans = [*keys, "_span"]
    cut = rows.withColumn("_span", F.floor(F.unix_micros(time) / F.lit(seconds * MICROS_PER_SECOND)))
    in_order = F.desc if descending else F.asc
    ends = cut.groupBy(*spans).agg((F.min if descending else F.max)(value).alias("_end"))
    led = ends.select(*spans, F.lag("_end").over(Window.partitionBy(*keys).orderBy(in_order("_span"))).alias(value))
    both = (cut.withColumn("_real", F.lit(True))
            .unionByName(led.where(F.col(value).isNotNull()).withColumn("_real", F.lit(False)), allowMissingColumns=True))
    before = F.lag(value).over(Window.partitionBy(*spans).orderBy("_real", in_order(value)))
    return both.withColumn(name, before).where("_real").select(*rows.columns, name)
