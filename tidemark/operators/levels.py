"""Levels of hosts and series: each period reduced to its highest value.

A level is the maximum non-NULL value of a period, so repeated rows change
nothing and a host weighs the same however often it reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import SECONDS_PER_DAY, utc_date, utc_hour

SERIES = ("group_name", "metric")


def levels(samples: DataFrame, period: Column, name: str, keys: Sequence[str] = SERIES) -> DataFrame:
    """The highest value of every series in every period that has one."""
    return (samples.where(F.col("value").isNotNull()).groupBy(*keys, period.alias(name))
            .agg(F.max("value").alias("level")))


def anomalies(samples: DataFrame, *, days: int = 7, least_hours: int = 24, limit: float = 3.0) -> DataFrame:
    """Hours whose level lies over ``limit`` standard deviations from the series' recent mean.

    The baseline of an hour holds the levels of the ``days`` before it, by time
    and not by number of rows.  Hours with fewer than ``least_hours`` of them,
    or none that differ, are not judged.
    """
    recent = (Window.partitionBy(*SERIES).orderBy(F.unix_seconds("hour_start"))
              .rangeBetween(-days * SECONDS_PER_DAY, -1))
    judged = levels(samples, utc_hour("ts"), "hour_start").select(
        *SERIES, "hour_start", "level",
        F.count(F.lit(1)).over(recent).alias("baseline_hours"),
        F.avg("level").over(recent).alias("baseline_mean"),
        F.stddev_samp("level").over(recent).alias("baseline_stddev"))
    return (judged.where((F.col("baseline_hours") >= least_hours) & (F.col("baseline_stddev") > 0))
            .withColumn("score", (F.col("level") - F.col("baseline_mean")) / F.col("baseline_stddev"))
            .where(F.abs("score") > limit))


def fleet_percentiles(samples: DataFrame) -> DataFrame:
    """Per metric and hour: hosts, median, 95th percentile, highest level and who has it.

    Percentiles are levels that occur: the smallest that at least that share of
    the levels don't exceed, found by counting hosts upwards in whole numbers.
    """
    hour = ["metric", "hour_start"]
    # One shuffle by hour serves the counts per level, the running count and the summary.
    counts = (levels(samples, utc_hour("ts"), "hour_start").repartition(*hour)
              .groupBy(*hour, "level").agg(F.count(F.lit(1)).alias("n"), F.min("group_name").alias("first_host")))
    whole = Window.partitionBy(*hour)
    ranked = (counts.withColumn("upto", F.sum("n").over(whole.orderBy("level")))
              .withColumn("hosts", F.sum("n").over(whole)))

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("hosts") * percent, F.col("level")))
    return ranked.groupBy(*hour).agg(
        F.max("hosts").alias("hosts"), percentile(50).alias("p50"), percentile(95).alias("p95"),
        F.max("level").alias("max_value"), F.max_by("first_host", "level").alias("top_host"))


def linear_forecast(samples: DataFrame, on: str, keys: Sequence[str] = ("group_name",)) -> DataFrame:
    """The least-squares line through each key's daily peaks, read off at the date ``on``.

    Days are counted from ``on``, which makes the forecast the line's intercept.
    All sums are whole numbers in decimals, so the only rounding is in the last
    division, however large the values are.
    """
    day = F.datediff("day", F.lit(on).cast("date")).cast("decimal(10,0)")
    peak = F.col("level").cast("decimal(19,0)")
    sums = levels(samples, utc_date("ts"), "day", keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.max("day").alias("last_day"), F.max_by("level", "day").alias("last_peak"),
        F.sum(day).cast("decimal(12,0)").alias("x"), F.sum(day * day).cast("decimal(15,0)").alias("xx"),
        F.sum(peak).cast("decimal(22,0)").alias("y"), F.sum(day * peak).cast("decimal(23,0)").alias("xy"))
    above = F.expr("y * xx - x * xy").cast("double")
    below = F.expr("days * xx - x * x").cast("double")
    return sums.where("days >= 2").select(*keys, "days", "last_day", "last_peak", (above / below).alias("forecast"))


def thin_by_age(samples: DataFrame, daily_before: str, hourly_before: str) -> DataFrame:
    """Recent samples as they are, older ones summed up by hour, the oldest by day.

    Every row says for how many ``samples`` it stands, so totals over the output
    equal those over the input.
    """
    old, middle = (F.lit(t).cast("timestamp") for t in (daily_before, hourly_before))
    value = F.col("value")
    raw = samples.where(F.col("ts") >= middle).select(
        *SERIES, F.lit("raw").alias("resolution"), F.col("ts").alias("period_start"), F.lit(1).cast("long").alias("samples"),
        value.isNotNull().cast("long").alias("non_null"), value.alias("sum_value"), value.alias("min_value"),
        value.alias("max_value"))
    is_old = F.col("ts") < old
    start = F.when(is_old, F.timestamp_seconds(F.unix_date(utc_date("ts")).cast("long") * SECONDS_PER_DAY))
    summed = (samples.where(F.col("ts") < middle)
              .groupBy(*SERIES, F.when(is_old, "day").otherwise("hour").alias("resolution"),
                       start.otherwise(utc_hour("ts")).alias("period_start"))
              .agg(F.count(F.lit(1)).alias("samples"), F.count("value").alias("non_null"), F.sum("value").alias("sum_value"),
                   F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    return raw.unionByName(summed)
