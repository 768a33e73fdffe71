"""Time-series report jobs over the stored metric samples.

Each job takes the session and the tables folder and returns the report.
Periods are half-open; instants are written with their offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import parse_instant, utc_date
from tidemark.operators import gapfill, increments, minmax, topk
from tidemark.operators.order import sort_multi_key
from tidemark.plans.sqltext import naive_utc
from tidemark.sources.tables import metric_samples

WEEK_START = "2025-01-08 00:00:00+00:00"
WEEK_END = "2025-01-15 00:00:00+00:00"


def samples_in_period(samples: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Samples with ``start <= ts < end`` (instants written with an offset)."""
    s = parse_instant(start) if start is not None else None
    e = parse_instant(end) if end is not None else None
    cond = F.col("ts").isNotNull()
    if s is not None:
        cond = cond & (F.col("ts") >= s)
    if e is not None:
        cond = cond & (F.col("ts") < e)
    return samples.where(cond)


def report_top_values(spark: SparkSession, tables_dir: str, *, start: str = WEEK_START,
                      end: str = WEEK_END, k: int = 3, ignore_nulls: bool = False,
                      ordered: bool = False) -> DataFrame:
    """Top ``k`` samples of every series within ``[start, end)``, highest first.

    NULL values rank first unless ``ignore_nulls``; ties go to the earlier
    ts.  ``ordered`` sorts the rows by series, then value descending.
    """
    s = samples_in_period(metric_samples(spark, tables_dir), start, end)
    out = topk.top_values(s, k, ignore_nulls=ignore_nulls).select("group_name", "metric", "ts", "value")
    return sort_multi_key(out, "group_name", "metric", "-value", "ts") if ordered else out


def report_top_values_ignore_nulls(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Top samples of every series within a period, NULL values removed first."""
    return report_top_values(spark, tables_dir, ignore_nulls=True, **kw)


def top_values_per_day(spark: SparkSession, tables_dir: str, *, k: int = 3) -> DataFrame:
    """Top ``k`` samples of every series on every UTC day of the whole table."""
    s = metric_samples(spark, tables_dir).withColumn("day", utc_date("ts"))
    return (topk.top_values(s, k, keys=("group_name", "metric", "day"), rank_col="rn")
            .select("group_name", "metric", "day", F.col("rn").cast("int"), "ts", "value"))


def report_hourly_sum(spark: SparkSession, tables_dir: str, *,
                      first: str = "2025-01-10 00:00:00+00:00", last: str = "2025-01-11 00:00:00+00:00",
                      groups: Sequence[str] | None = ("edge-gw-01", "edge-gw-02"),
                      step_seconds: int = 3600, ordered: bool = False) -> DataFrame:
    """Gap-filled hourly sums of the selected groups and every metric.

    Buckets run from ``first`` to ``last`` inclusive; ``groups=None`` means
    every group in the table.
    """
    out = gapfill.dense_sum(metric_samples(spark, tables_dir), first, last,
                            step_seconds=step_seconds, groups=groups)
    return sort_multi_key(out, "group_name", "metric", "hour_start") if ordered else out


def report_hourly_sum_all_groups(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Gap-filled hourly sums of every group and every metric over one day."""
    return report_hourly_sum(spark, tables_dir, groups=None, **kw)


def report_hourly_increment(spark: SparkSession, tables_dir: str, *, group: str = "edge-gw-02",
                            metric: str = "ram", agg: str = "min",
                            tz: str = increments.MOSCOW, ordered: bool = False) -> DataFrame:
    """Change of one series' hourly minimum (or maximum) from the previous present hour."""
    s = metric_samples(spark, tables_dir).where(
        (F.col("group_name") == group) & (F.col("metric") == metric))
    out = (increments.increments(s, keys=("group_name", "metric"), unit="hour", tz=tz, agg=agg)
           .select("hour_start", "increment"))
    return sort_multi_key(out, "hour_start") if ordered else out


def report_hourly_increment_max(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """Change of one series' hourly maximum from the previous present hour."""
    return report_hourly_increment(spark, tables_dir, agg="max", **kw)


def hourly_increment_all_series(spark: SparkSession, tables_dir: str, *,
                                tz: str = increments.MOSCOW) -> DataFrame:
    """Hour-over-hour change of the hourly minimum of every series."""
    return increments.increments(metric_samples(spark, tables_dir), unit="hour", tz=tz)


def daily_increment_all_series(spark: SparkSession, tables_dir: str, *,
                               tz: str = increments.MOSCOW) -> DataFrame:
    """Day-over-day change of the daily minimum of every series, by local day."""
    return increments.increments(metric_samples(spark, tables_dir), unit="day", tz=tz,
                                 bucket="day_date")


def report_daily_min_max(spark: SparkSession, tables_dir: str, *, group: str = "edge-gw-01",
                         start: str = "2025-01-08 00:00:00+03:00",
                         end: str = "2025-01-15 00:00:00+03:00",
                         tz: str = increments.MOSCOW, ordered: bool = False) -> DataFrame:
    """Min and max of one group per local day within a period, all metrics mixed."""
    s = samples_in_period(metric_samples(spark, tables_dir), start, end).where(
        F.col("group_name") == group)
    out = minmax.min_max(s, by=("group_name",), tz=tz)
    return sort_multi_key(out, "group_name", "day_date") if ordered else out


def daily_min_max_all_groups(spark: SparkSession, tables_dir: str, *,
                             tz: str = increments.MOSCOW) -> DataFrame:
    """Min and max of every group per local day over the whole table."""
    return minmax.min_max(metric_samples(spark, tables_dir), by=("group_name",), tz=tz)


def daily_min_max_per_metric(spark: SparkSession, tables_dir: str, *,
                             tz: str = increments.MOSCOW) -> DataFrame:
    """Min, max and sample count of every series per local day."""
    return (minmax.min_max(metric_samples(spark, tables_dir), by=("group_name", "metric"), tz=tz,
                           count_col="samples")
            .select("group_name", "metric", "day_date", "min_value", "max_value", "samples"))


def period_extract(spark: SparkSession, tables_dir: str, *,
                   start: str = "2025-02-01 00:00:00+00:00",
                   end: str = "2025-02-08 00:00:00+00:00") -> DataFrame:
    """The samples of ``[start, end)`` unchanged: a scan with a pushed-down filter."""
    return samples_in_period(metric_samples(spark, tables_dir), start, end)



# Reference SQL (DuckDB) for the reports above, over the stored tables.

_top_values_sql = """
SELECT group_name, metric, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY group_name, metric
                               ORDER BY value DESC NULLS FIRST, ts) AS rn
  FROM metric_samples
  WHERE ts >= TIMESTAMPTZ '2025-01-08 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-15 00:00:00+00'
) WHERE rn <= 3
"""

_top_non_null_values_sql = """
SELECT group_name, metric, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY group_name, metric ORDER BY value DESC, ts) AS rn
  FROM metric_samples
  WHERE ts >= TIMESTAMPTZ '2025-01-08 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-15 00:00:00+00'
    AND value IS NOT NULL
) WHERE rn <= 3
"""

_daily_top_values_sql = """
SELECT group_name, metric, day, CAST(rn AS INTEGER) AS rn, ts, value FROM (
  SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day,
         row_number() OVER (PARTITION BY group_name, metric, CAST(timezone('UTC', ts) AS DATE)
                            ORDER BY value DESC NULLS FIRST, ts) AS rn
  FROM metric_samples
) WHERE rn <= 3
"""

_INCREMENT_TEMPLATE = """
WITH b AS (
  SELECT group_name, metric, date_trunc('{unit}', timezone('Europe/Moscow', ts)) AS {bucket},
         {agg}(value) AS first_value
  FROM metric_samples {where}
  GROUP BY 1, 2, 3
), l AS (
  SELECT *, lag(first_value) OVER (PARTITION BY group_name, metric ORDER BY {bucket}) AS prev
  FROM b
)
SELECT {cols}, first_value - prev AS increment FROM l WHERE prev IS NOT NULL
"""

HOURLY_MIN_INCREMENT_SQL = _INCREMENT_TEMPLATE.format(
    unit="hour", bucket="hour_start", agg="min", cols="hour_start",
    where="WHERE group_name = 'edge-gw-02' AND metric = 'ram'")

HOURLY_MAX_INCREMENT_SQL = _INCREMENT_TEMPLATE.format(
    unit="hour", bucket="hour_start", agg="max", cols="hour_start",
    where="WHERE group_name = 'edge-gw-02' AND metric = 'ram'")

HOURLY_MIN_INCREMENT_ALL_SERIES_SQL = _INCREMENT_TEMPLATE.format(
    unit="hour", bucket="hour_start", agg="min", cols="group_name, metric, hour_start", where="")

DAILY_MIN_INCREMENT_ALL_SERIES_SQL = _INCREMENT_TEMPLATE.format(
    unit="day", bucket="day_date", agg="min", cols="group_name, metric, day_date", where="")

GROUP_DAILY_MIN_MAX_IN_PERIOD_SQL = """
SELECT group_name, date_trunc('day', timezone('Europe/Moscow', ts)) AS day_date,
       min(value) AS min_value, max(value) AS max_value
FROM metric_samples
WHERE group_name = 'edge-gw-01'
  AND ts >= TIMESTAMPTZ '2025-01-08 00:00:00+03' AND ts < TIMESTAMPTZ '2025-01-15 00:00:00+03'
GROUP BY 1, 2
"""

DAILY_MIN_MAX_ALL_GROUPS_SQL = """
SELECT group_name, date_trunc('day', timezone('Europe/Moscow', ts)) AS day_date,
       min(value) AS min_value, max(value) AS max_value
FROM metric_samples GROUP BY 1, 2
"""

DAILY_MIN_MAX_PER_SERIES_SQL = """
SELECT group_name, metric, date_trunc('day', timezone('Europe/Moscow', ts)) AS day_date,
       min(value) AS min_value, max(value) AS max_value, count(*) AS samples
FROM metric_samples GROUP BY 1, 2, 3
"""

_period_samples_sql = """
SELECT ts, group_name, metric, value FROM metric_samples
WHERE ts >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-02-08 00:00:00+00'
"""

# Instants in the reference SQL come out as UTC wall-clock timestamps.
TOP_VALUES_SQL = naive_utc(_top_values_sql, 'ts')
TOP_NON_NULL_VALUES_SQL = naive_utc(_top_non_null_values_sql, 'ts')
DAILY_TOP_VALUES_SQL = naive_utc(_daily_top_values_sql, 'ts')
PERIOD_SAMPLES_SQL = naive_utc(_period_samples_sql, 'ts')
