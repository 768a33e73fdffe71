"""Profiles of metric series: catalogs, coverage, gaps, conflicts, deltas.

A series is the samples of one ``(group_name, metric)``; names compare
exactly.  Everything here is an aggregation with a partial step before the
shuffle, or a window over already-aggregated rows, except ``deltas``, which
windows raw samples and therefore splits each series into time buckets so a
series holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_date, utc_hour

SERIES = ("group_name", "metric")
HOUR_US = SECONDS_PER_HOUR * MICROS_PER_SECOND
DAY_US = SECONDS_PER_DAY * MICROS_PER_SECOND


def catalog(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Every series with its number of samples, non-NULL values and time range."""
    return samples.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("value").alias("non_null"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def hourly_stats(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series and UTC hour with samples: counts, sum, minimum, maximum."""
    return (samples.withColumn("hour_start", utc_hour("ts"))
            .groupBy(*keys, "hour_start")
            .agg(F.count(F.lit(1)).alias("samples"),
                 F.count("value").alias("non_null"),
                 F.sum("value").alias("sum_value"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def hourly_coverage(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series and UTC day: distinct hours holding a row, and rows.

    The hours of a day are folded into a 24-bit mask, an aggregate that
    combines partially before the shuffle, unlike a distinct count.
    """
    us = F.unix_micros("ts")
    hour_of_day = F.floor(F.pmod(us, F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int")
    return (samples.withColumn("day", utc_date("ts"))
            .withColumn("_h", hour_of_day)
            .withColumn("_bit", F.expr("shiftleft(CAST(1 AS BIGINT), _h)"))
            .groupBy(*keys, "day")
            .agg(F.bit_or("_bit").alias("_mask"),
                 F.count(F.lit(1)).alias("samples"))
            .select(*keys, "day", F.expr("bit_count(_mask)").cast("int").alias("hours_covered"),
                    "samples"))


def gaps(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Maximal runs of empty UTC hours between a series' first and last hour."""
    hours = samples.select(*keys, F.unix_micros(utc_hour("ts")).alias("_h")).distinct()
    w = Window.partitionBy(*keys).orderBy("_h")
    return (hours.withColumn("_prev", F.lag("_h").over(w))
            .where(F.col("_h") - F.col("_prev") > F.lit(HOUR_US))
            .select(*keys,
                    F.timestamp_micros(F.col("_prev") + F.lit(HOUR_US)).alias("gap_start"),
                    F.timestamp_micros(F.col("_h")).alias("gap_end"),
                    ((F.col("_h") - F.col("_prev")) / F.lit(HOUR_US) - 1).cast("long")
                    .alias("missing_hours")))


def last_seen(samples: DataFrame, as_of, keys: Sequence[str] = SERIES) -> DataFrame:
    """Latest sample per series and whole seconds of silence at ``as_of``.

    ``last_value`` is the largest non-NULL value among the rows at the
    latest ``ts``: the maximum of ``(ts, value)`` pairs, where a NULL value
    orders below any number.
    """
    as_of_us = F.unix_micros(F.lit(as_of).cast("timestamp"))
    last = (samples.groupBy(*keys)
            .agg(F.max(F.struct(F.col("ts").alias("t"), F.col("value").alias("v"))).alias("_m")))
    return last.select(
        *keys,
        F.col("_m.t").alias("last_ts"),
        F.col("_m.v").alias("last_value"),
        F.floor((as_of_us - F.unix_micros(F.col("_m.t"))) / F.lit(MICROS_PER_SECOND))
        .cast("long").alias("silent_seconds"))


def conflicts(samples: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Series instants stored more than once: repeats versus conflicting values."""
    return (samples.groupBy(*keys, "ts")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("value").alias("distinct_values"),
                 F.max(F.col("value").isNull()).alias("has_null"),
                 F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"))
            .where(F.col("copies") > 1))


def deltas(samples: DataFrame, keys: Sequence[str] = SERIES, bucket_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """For each sample, the previous sample of its series and the difference.

    Order within a series is ``ts``, then ``value`` ascending with NULL
    first.  Rows are windowed per series *and* ``bucket_seconds`` of time, so
    that no task holds a whole series and a lone sample far from the others
    has no effect on them.  The first row of each bucket takes its predecessor
    from the last row of the previous non-empty bucket, which is added to the
    bucket as a leading sentinel row.
    """
    keys = list(keys)
    rows = (samples.select(*keys, "ts", "value")
            .withColumn("_b", F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * MICROS_PER_SECOND)))
            .withColumn("_real", F.lit(True)))
    last = (rows.groupBy(*keys, "_b")
            .agg(F.max(F.struct(F.col("ts").alias("t"), F.col("value").alias("v"))).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy("_b")
    sentinels = (last.withColumn("_p", F.lag("_last").over(wb))
                 .where(F.col("_p").isNotNull())
                 .select(*keys, F.col("_p.t").alias("ts"), F.col("_p.v").alias("value"), "_b",
                         F.lit(False).alias("_real")))
    w = (Window.partitionBy(*keys, "_b")
         .orderBy(F.col("_real").asc(), F.col("ts").asc(), F.col("value").asc_nulls_first()))
    both = rows.unionByName(sentinels)
    return (both.withColumn("prev_ts", F.lag("ts").over(w))
            .withColumn("prev_value", F.lag("value").over(w))
            .where(F.col("_real"))
            .select(*keys, "ts", "value", "prev_ts", "prev_value",
                    (F.col("value") - F.col("prev_value")).alias("delta")))
