"""Minimum and maximum per group and wall-clock day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_then_label
from tidemark.operators.increments import MOSCOW


def min_max(samples: DataFrame, *, by: Sequence[str] = ("group_name",), unit: str = "day",
            tz: str = MOSCOW, ts: str = "ts", value: str = "value", bucket: str = "day_date",
            count_col: str | None = None) -> DataFrame:
    """Min and max of non-NULL values per ``by`` and local ``unit`` bucket.

    With the default ``by`` the metrics of a group are mixed on purpose;
    add ``metric`` to ``by`` for one row per series.  ``count_col`` adds the
    number of rows of each bucket.
    """
    aggs = [F.min(value).alias("min_value"), F.max(value).alias("max_value")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return bucket_then_label(samples, list(by), ts, unit, tz, bucket, aggs)
