"""Operators over the stored rollup table: repeats, summaries and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import ROLLUP_COLUMNS


def distinct_with_copies(rows: DataFrame, cols=ROLLUP_COLUMNS) -> DataFrame:
    """One row per distinct row with the number of ``copies``."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def summary(rows: DataFrame) -> DataFrame:
    """Per group: rows, distinct rows, total over distinct rows, time covered."""
    d = distinct_with_copies(rows)
    return d.groupBy("group_name").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("cnt").cast("long")).alias("total_cnt"),
        F.min("from_ts").alias("first_from_ts"),
        F.max("to_ts").alias("last_to_ts"))


# Event kinds of the overlap sweep, in their order at equal times.
_QUERY_START, _END, _START, _QUERY_END = 0, 1, 2, 3


def overlaps(rows: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Distinct rows whose closed range overlaps another distinct row's.

    For a range ``[s, e]`` of a group, the overlapping ranges number
    ``#(starts <= e) - #(ends < s)``, itself included, because every range
    ending before ``s`` also starts before ``e``.  No pair of rows is ever
    formed: both counts come from a sorted sweep of start and end events.

    The sweep is split by group *and* time bucket so that a group holding a
    large share of the rows is spread over many tasks.  Within a bucket a
    window counts the events up to each query point; the events of earlier
    buckets come from per-bucket totals, summed over the (few) buckets of
    the group.
    """
    d = distinct_with_copies(rows)
    step = bucket_seconds * 1_000_000
    ident = [F.col(c) for c in ROLLUP_COLUMNS] + [F.col("copies")]

    def events(t, kind):
        return d.select(*ident, F.unix_micros(F.col(t)).alias("_t"), F.lit(kind).alias("_k"))

    ev = (events("from_ts", _QUERY_START).unionByName(events("to_ts", _END))
          .unionByName(events("from_ts", _START)).unionByName(events("to_ts", _QUERY_END))
          .withColumn("_b", F.floor(F.col("_t") / F.lit(step))))
    is_start = F.when(F.col("_k") == _START, 1).otherwise(0)
    is_end = F.when(F.col("_k") == _END, 1).otherwise(0)

    # Events of earlier buckets: per-bucket totals, summed over the preceding buckets.
    totals = ev.groupBy("group_name", "_b").agg(F.sum(is_start).alias("_bs"), F.sum(is_end).alias("_be"))
    wb = (Window.partitionBy("group_name").orderBy("_b")
          .rowsBetween(Window.unboundedPreceding, -1))
    before = totals.select("group_name", "_b",
                           F.coalesce(F.sum("_bs").over(wb), F.lit(0)).alias("_starts_before"),
                           F.coalesce(F.sum("_be").over(wb), F.lit(0)).alias("_ends_before"))

    # Events of the same bucket up to each query point.
    w = (Window.partitionBy("group_name", "_b").orderBy("_t", "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = (ev.withColumn("_starts", F.sum(is_start).over(w))
             .withColumn("_ends", F.sum(is_end).over(w))
             .where(F.col("_k").isin(_QUERY_START, _QUERY_END))
             .join(before, on=["group_name", "_b"])
             .withColumn("_starts", F.col("_starts") + F.col("_starts_before"))
             .withColumn("_ends", F.col("_ends") + F.col("_ends_before")))
    per_row = swept.groupBy(*ROLLUP_COLUMNS, "copies").agg(
        F.max(F.when(F.col("_k") == _QUERY_END, F.col("_starts"))).alias("_s_le_e"),
        F.max(F.when(F.col("_k") == _QUERY_START, F.col("_ends"))).alias("_e_lt_s"))
    return (per_row.select(*ROLLUP_COLUMNS,
                           (F.col("_s_le_e") - F.col("_e_lt_s") - 1).cast("long").alias("overlaps"),
                           "copies")
            .where(F.col("overlaps") > 0))


MATCHES_PERIOD = "period"
MATCHES_OBSERVED = "observed"
MISMATCH = "mismatch"


def reconcile(rows: DataFrame, facts: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Each distinct stored rollup next to the fact sums it should hold.

    For a rollup ``[from_ts, to_ts]`` of a group, ``period_cnt`` sums the
    group's facts with ``from <= ts < to`` (the bounds read as a requested
    period) and ``observed_cnt`` those with ``from <= ts <= to`` (the bounds
    read as first and last observed fact); each is NULL when no fact with a
    count falls inside.  ``status`` says which reading the stored count
    matches, ``period`` first, or ``mismatch``: rollups that double count,
    or miss facts that arrived late.

    Both sums come from running totals of the facts at the rollup bounds,
    so no fact is joined to the rollups whose ranges cover it.
    """
    from tidemark.operators.sweep import prefix_before

    d = distinct_with_copies(rows)
    ev = (facts.where(F.col("ts").isNotNull() & F.col("group_name").isNotNull())
          .groupBy("group_name", "ts")
          .agg(F.sum("cnt").alias("s"), F.count("cnt").alias("n")))
    lo, hi = F.unix_seconds("from_ts"), F.unix_seconds("to_ts")
    ident = [F.col(c) for c in ROLLUP_COLUMNS] + [F.col("copies")]
    # Three query points per rollup; the rollup's own columns identify it.
    q = (d.select(*ident, lo.alias("ts"), F.lit("lo").alias("_q"))
         .unionByName(d.select(*ident, hi.alias("ts"), F.lit("hi").alias("_q")))
         .unionByName(d.select(*ident, (hi + 1).alias("ts"), F.lit("hi1").alias("_q"))))
    p = prefix_before(ev, q, "group_name", "ts", ["s", "n"], bucket_seconds)
    at = p.groupBy(*ROLLUP_COLUMNS, "copies").agg(*[
        F.max(F.when(F.col("_q") == tag, F.col(f"{v}_before"))).alias(f"{v}_{tag}")
        for tag in ("lo", "hi", "hi1") for v in ("s", "n")])
    out = at.select(
        *ROLLUP_COLUMNS, "copies",
        F.when(F.col("n_hi") > F.col("n_lo"), F.col("s_hi") - F.col("s_lo")).cast("long").alias("period_cnt"),
        F.when(F.col("n_hi1") > F.col("n_lo"), F.col("s_hi1") - F.col("s_lo")).cast("long")
        .alias("observed_cnt"))
    status = (F.when(F.col("cnt") == F.col("period_cnt"), F.lit(MATCHES_PERIOD))
              .when(F.col("cnt") == F.col("observed_cnt"), F.lit(MATCHES_OBSERVED))
              .otherwise(F.lit(MISMATCH)))
    return out.select(*ROLLUP_COLUMNS, "copies", "period_cnt", "observed_cnt", status.alias("status"))
