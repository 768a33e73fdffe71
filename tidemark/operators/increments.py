"""Bucket-over-bucket increments of a per-bucket extreme.

Samples are bucketed by wall-clock time in a zone (``date_trunc(unit, ts AT
TIME ZONE tz)``), reduced to one value per present bucket (the minimum by
default), and each bucket is compared with the previous *present* bucket of
its series: missing buckets are skipped, not filled.  Rows whose previous
value is NULL are dropped, so the first bucket and a bucket following an
all-NULL one give no row; a NULL current value gives a NULL increment.

The aggregation runs before the window, so the window sorts one row per
series and bucket rather than raw samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_then_label

MOSCOW = "Europe/Moscow"
_AGGS = {"min": F.min, "max": F.max}


def bucket_extremes(samples: DataFrame, *, keys: Sequence[str] = ("group_name", "metric"),
                    unit: str = "hour", tz: str = MOSCOW, agg: str = "min",
                    ts: str = "ts", value: str = "value", bucket: str = "hour_start") -> DataFrame:
    """One row per series and present bucket with ``first_value``."""
    if agg not in _AGGS:
        raise ValueError(f"agg must be one of {sorted(_AGGS)}")
    return bucket_then_label(samples, list(keys), ts, unit, tz, bucket,
                             [_AGGS[agg](value).alias("first_value")])


def increments_from_extremes(extremes: DataFrame, *, keys: Sequence[str] = ("group_name", "metric"),
                             bucket: str = "hour_start") -> DataFrame:
    """Difference of each bucket's ``first_value`` from the previous present one."""
    w = Window.partitionBy(*keys).orderBy(bucket)
    return (extremes.withColumn("_prev", F.lag("first_value").over(w))
            .where(F.col("_prev").isNotNull())
            .select(*keys, bucket, (F.col("first_value") - F.col("_prev")).alias("increment")))


def increments(samples: DataFrame, *, keys: Sequence[str] = ("group_name", "metric"),
               unit: str = "hour", tz: str = MOSCOW, agg: str = "min",
               ts: str = "ts", value: str = "value", bucket: str = "hour_start") -> DataFrame:
    """Per series, ``increment = first_value - previous present first_value``."""
    ext = bucket_extremes(samples, keys=keys, unit=unit, tz=tz, agg=agg, ts=ts, value=value,
                          bucket=bucket)
    return increments_from_extremes(ext, keys=keys, bucket=bucket)
