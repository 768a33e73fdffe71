"""Prefix sums at query points, computed by a sorted sweep.

``prefix_before`` answers, for every query row, the sum of event values of
the same key with a time strictly before the query's time.  This turns
range sums ("the facts of a group between two instants") into two lookups
of a running total, with no range join and no pair of rows formed.

The sweep is split by key *and* time bucket: inside a bucket a window
accumulates the events up to each query; the events of earlier buckets come
from per-bucket totals summed over the key's buckets.  A key holding a large
share of the events is therefore spread over as many tasks as it has
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_before(events: DataFrame, queries: DataFrame, key: str, t: str,
                  values: Sequence[str], bucket: int) -> DataFrame:
    """For each query row, sums of ``values`` over events with the same key and ``t < query t``.

    ``events`` has ``key``, ``t`` (a long) and the ``values`` columns;
    ``queries`` has ``key``, ``t`` and any other columns, which are kept.
    The output is the query rows with one ``<value>_before`` column per
    value (0 when no event precedes).  ``bucket`` is the width of a sweep
    bucket in units of ``t``.
    """
    values = list(values)
    qcols = [c for c in queries.columns if c not in (key, t)]
    ev = events.select(F.col(key), F.col(t), F.lit(1).alias("_k"),
                       *[F.col(v) for v in values],
                       *[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in qcols])
    qs = queries.select(F.col(key), F.col(t), F.lit(0).alias("_k"),
                        *[F.lit(None).cast(events.schema[v].dataType).alias(v) for v in values],
                        *[F.col(c) for c in qcols])
    both = ev.unionByName(qs).withColumn("_b", F.floor(F.col(t) / F.lit(bucket)))

    # Every bucket holding an event or a query gets a total, so the running
    # total reaches buckets that hold queries only.
    totals = (both.groupBy(key, "_b")
              .agg(*[F.coalesce(F.sum(F.when(F.col("_k") == 1, F.col(v))), F.lit(0)).alias(f"_tot_{v}")
                     for v in values]))
    wb = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "_b", *[F.coalesce(F.sum(f"_tot_{v}").over(wb), F.lit(0))
                                        .alias(f"_pre_{v}") for v in values])

    # Queries sort before events at the same time, so only earlier events count.
    w = (Window.partitionBy(key, "_b").orderBy(t, "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = both
    for v in values:
        swept = swept.withColumn(f"_in_{v}", F.coalesce(
            F.sum(F.when(F.col("_k") == 1, F.col(v))).over(w), F.lit(0)))
    swept = swept.where(F.col("_k") == 0)
    joined = swept.join(before, on=[key, "_b"], how="left")
    return joined.select(key, t, *qcols, *[
        (F.col(f"_in_{v}") + F.coalesce(F.col(f"_pre_{v}"), F.lit(0))).alias(f"{v}_before")
        for v in values])
