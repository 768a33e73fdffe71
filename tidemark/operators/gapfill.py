"""Gap-filled sums over a time spine.

The report has one row for every (group, metric, bucket) cell, whether or
not the cell holds samples: empty cells sum to NULL, not 0.  Groups and
metrics are taken from the whole table (no time filter), and the spine
includes both its first and last bucket start.

Rather than joining raw samples to cells on a time range (which Spark would
evaluate pair by pair), samples are bucketed and summed first, so the only
join is an equality join of the grid with the much smaller per-cell sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND

# Largest domain side that may be broadcast to every task.
BROADCAST_ROWS = 100_000


def to_epoch_micros(t) -> int:
    """Epoch microseconds of a ``datetime`` or ISO text; naive values are UTC."""
    if isinstance(t, (int, float)):
        return int(t * MICROS_PER_SECOND)
    if isinstance(t, str):
        t = datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    delta = t - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def spine_size(first_us: int, last_us: int, step_us: int) -> int:
    """Number of bucket starts from ``first`` to ``last``, both included."""
    if step_us <= 0:
        raise ValueError("step must be positive")
    if last_us < first_us:
        return 0
    return (last_us - first_us) // step_us + 1


def dense_sum(samples: DataFrame, first, last, *, step_seconds: int = 3600,
              groups: Sequence[str] | None = None, group: str = "group_name",
              metric: str = "metric", ts: str = "ts", value: str = "value",
              bucket: str = "hour_start", out: str = "sum_value") -> DataFrame:
    """Sum ``value`` per (group, metric, bucket) over a gap-free grid.

    ``first`` and ``last`` are the first and last bucket starts (both
    included); bucket ``h`` covers ``[h, h + step)``.  ``groups=None`` takes
    every group; a list, even an empty one, is literal.  A reversed spine
    gives no rows.
    """
    step_us = step_seconds * MICROS_PER_SECOND
    first_us = to_epoch_micros(first)
    n = spine_size(first_us, to_epoch_micros(last), step_us)
    end_us = first_us + n * step_us

    domain = samples
    if groups is not None:
        domain = domain.where(F.col(group).isin(list(groups)))
    group_domain = domain.select(group).distinct()
    metric_domain = samples.select(metric).distinct()

    # Each metric carries its own copy of the spine, generated in place; this
    # small side (metrics x buckets) is counted before it is broadcast.
    if n == 0:
        small = metric_domain.select(metric, F.lit(None).cast("timestamp").alias(bucket)).where(F.lit(False))
    else:
        # Bucket starts in epoch micros, so no zone rule bends the step.
        spine = F.sequence(F.lit(first_us), F.lit(first_us + (n - 1) * step_us), F.lit(step_us))
        small = metric_domain.select(metric, F.explode(F.transform(spine, F.timestamp_micros)).alias(bucket))
    if metric_domain.count() * n <= BROADCAST_ROWS:
        small = F.broadcast(small)
    # The report's output is the full grid, groups x metrics x buckets.
    cells = group_domain.crossJoin(small)

    start_ts = F.timestamp_micros(F.lit(first_us))
    end_ts = F.timestamp_micros(F.lit(end_us))
    in_spine = samples.where((F.col(ts) >= start_ts) & (F.col(ts) < end_ts))
    if groups is not None:
        in_spine = in_spine.where(F.col(group).isin(list(groups)))
    us = F.unix_micros(F.col(ts)) - F.lit(first_us)
    sums = (in_spine
            .withColumn(bucket, F.timestamp_micros(
                F.lit(first_us) + (us - F.pmod(us, F.lit(step_us)))))
            .groupBy(group, metric, bucket)
            .agg(F.sum(value).alias(out)))
    return cells.join(sums, on=[group, metric, bucket], how="left").select(group, metric, bucket, out)
