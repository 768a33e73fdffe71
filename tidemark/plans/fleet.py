"""Jobs over the metrics of all hosts: anomalies, percentiles, forecasts, traffic and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND, SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_hour
from tidemark.operators import levels
from tidemark.operators.intervals import latest_mark
from tidemark.operators.order import previous_row
from tidemark.plans.sqltext import naive_utc
from tidemark.session import work_dir
from tidemark.sinks import tables
from tidemark.sources.tables import metric_samples

HOST_METRICS = ("cpu", "ram", "hdd", "net_in", "net_out", "swap", "load1", "iops", "temp")
HOUR_US = SECONDS_PER_HOUR * MICROS_PER_SECOND


def clocked(samples: DataFrame) -> DataFrame:
    """Samples with a value whose clock was set; an unset one says 1970-01-01 00:00:00 UTC."""
    return samples.where(F.col("value").isNotNull() & (F.col("ts") != F.timestamp_seconds(F.lit(0))))


def series_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a series strayed far from its own level of the past week."""
    return levels.anomalies(metric_samples(spark, tables_dir))


def fleet_hourly_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric and hour, the median host, the 95th percentile and the worst host."""
    return levels.fleet_percentiles(metric_samples(spark, tables_dir))


def disk_usage_forecast(spark: SparkSession, tables_dir: str, *, on: str = "2025-04-01") -> DataFrame:
    """Every host's disk usage on a coming day, from the line through its daily peaks."""
    return levels.linear_forecast(clocked(metric_samples(spark, tables_dir)).where("metric = 'hdd'"), on)


def metrics_retention(spark: SparkSession, tables_dir: str, *, daily_before: str = "2025-01-30 00:00:00+00:00",
                      hourly_before: str = "2025-02-22 00:00:00+00:00", out: str | None = None) -> DataFrame:
    """Write the metrics table anew, its samples thinned out by age.

    The table is partitioned by resolution, so that a reader of recent samples
    doesn't scan the summaries.
    """
    out = out or work_dir(spark, "metrics_retention")
    thinned = levels.thin_by_age(metric_samples(spark, tables_dir), daily_before, hourly_before)
    tables.overwrite(thinned, out, partition_by=["resolution"])
    return tables.read(spark, out, thinned.schema).select(thinned.columns)


def traffic(samples: DataFrame) -> DataFrame:
    """Per host and hour, the bytes that its two counters moved.

    The difference of two successive readings is spread evenly over the time
    between them.  A reading below half the one before means that the counter
    began anew; a smaller drop is jitter and moves nothing.
    """
    keys = ("group_name", "metric")
    readings = (clocked(samples).where(F.col("metric").isin("net_in", "net_out") & (F.col("value") >= 0))
                .groupBy(*keys, "ts").agg(F.max("value").alias("value"))
                .select(*keys, "ts", F.struct("ts", "value").alias("reading")))
    pairs = previous_row(readings, keys, "ts", "reading", SECONDS_PER_DAY, "before").where("before IS NOT NULL").select(
        *keys, F.unix_micros("before.ts").alias("start"), F.unix_micros("ts").alias("end"),
        F.col("before.value").alias("old"), F.col("reading.value").alias("new"))
    moved = (F.when(F.col("new") < F.col("old") - F.col("new"), F.col("new"))
             .otherwise(F.greatest(F.col("new") - F.col("old"), F.lit(0))))
    hour = F.col("hour") * F.lit(HOUR_US)
    shared = F.least(F.col("end"), hour + F.lit(HOUR_US)) - F.greatest(F.col("start"), hour)
    shares = (pairs.withColumn("moved", moved)
              .withColumn("hour", F.explode(F.sequence(F.expr(f"start div {HOUR_US}"), F.expr(f"(end - 1) div {HOUR_US}"))))
              .select("group_name", "metric", "hour", (F.col("moved") * (shared / (F.col("end") - F.col("start")))).alias("bytes")))

    def total(metric: str):
        return F.sum(F.when(F.col("metric") == metric, F.col("bytes")))
    return (shares.groupBy("group_name", "hour").agg(total("net_in").alias("bytes_in"), total("net_out").alias("bytes_out"))
            .select("group_name", F.timestamp_micros(hour).alias("hour_start"), "bytes_in", "bytes_out"))


def host_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that every host received and sent in each hour."""
    return traffic(metric_samples(spark, tables_dir))


def hourly_state(samples: DataFrame, metrics=HOST_METRICS) -> DataFrame:
    """Per host and hour, the latest known value of every metric.

    Rows are made only for hours with readings first.  Each then takes over what
    it lacks from the row before it, and stands for all hours up to the next.
    """
    readings = clocked(samples).where(F.col("metric").isin(*metrics))
    reading = F.struct("ts", "value")
    present = readings.groupBy("group_name", utc_hour("ts").alias("hour_start")).agg(
        *[F.max(F.when(F.col("metric") == m, reading)).alias(m) for m in metrics], F.max("ts").alias("last_reading_at"))
    by_host = Window.partitionBy("group_name").orderBy("hour_start")
    known = present.select(
        "group_name", "hour_start", "last_reading_at",
        F.lead("hour_start").over(by_host).alias("next"),
        *[F.last(m, ignorenulls=True).over(by_host)["value"].alias(m) for m in metrics])
    hours = F.expr("sequence(hour_start, coalesce(next - INTERVAL 1 HOUR, hour_start), INTERVAL 1 HOUR)")
    return known.select("group_name", F.explode(hours).alias("hour_start"), *metrics, "last_reading_at")


def host_hourly_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host's state hour by hour, silent stretches filled with the last known value."""
    return hourly_state(metric_samples(spark, tables_dir))


def load_alerts(readings: DataFrame, open_at: int = 90, close_below: int = 80) -> DataFrame:
    """Per host, the times from a reading of ``open_at`` or more to the next below ``close_below``.

    ``readings`` has one ``value`` for each ``group_name`` and ``ts``.  Readings
    between the limits neither open nor close an alert, nor are they its peak.
    """
    host = ["group_name"]
    reading = F.struct("ts", (F.col("value") >= open_at).alias("high"), "value")
    decisive = readings.where((F.col("value") >= open_at) | (F.col("value") < close_below)).select(
        "group_name", "ts", reading.alias("reading"))
    known = previous_row(decisive, host, "ts", "reading", SECONDS_PER_DAY, "before")
    turns = known.where(F.col("reading.high") != F.coalesce("before.high", F.lit(False))).select(
        "group_name", F.unix_micros("ts").alias("at"), F.col("reading.high").alias("opens"))
    opened = turns.withColumn("end", F.lead("at").over(Window.partitionBy(*host).orderBy("at"))).where("opens").select(
        "group_name", "at", F.struct("at", "end").alias("alert"))
    highs = decisive.where("reading.high").select("group_name", F.unix_micros("ts").alias("at"), "reading.value")
    return (latest_mark(highs, opened, host, "at", "alert", SECONDS_PER_DAY * MICROS_PER_SECOND)
            .groupBy("group_name", "alert").agg(F.max("value").alias("peak"))
            .select("group_name", F.timestamp_micros("alert.at").alias("opened_at"),
                    F.timestamp_micros("alert.end").alias("closed_at"), "peak"))


# Reference SQL (DuckDB) for the jobs above.

_UTC_HOUR = "to_timestamp(floor(epoch_us(ts) / 3600000000.0) * 3600)"

_anomalies_sql = f"""
WITH levels AS (
  SELECT group_name, metric, {_UTC_HOUR} AS hour_start, max(value) AS level
  FROM metric_samples WHERE value IS NOT NULL GROUP BY 1, 2, 3
), judged AS (
  SELECT a.group_name, a.metric, a.hour_start, a.level, count(*) AS baseline_hours, avg(b.level) AS baseline_mean,
         stddev_samp(b.level) AS baseline_stddev
  FROM levels a JOIN levels b ON a.group_name = b.group_name AND a.metric = b.metric
   AND b.hour_start < a.hour_start AND b.hour_start >= a.hour_start - INTERVAL 7 DAY
  GROUP BY 1, 2, 3, 4
)
SELECT *, (level - baseline_mean) / baseline_stddev AS score FROM judged
WHERE baseline_hours >= 24 AND baseline_stddev > 0 AND abs((level - baseline_mean) / baseline_stddev) > 3
"""

_fleet_percentiles_sql = f"""
WITH levels AS (
  SELECT metric, {_UTC_HOUR} AS hour_start, group_name, max(value) AS level
  FROM metric_samples WHERE value IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY metric, hour_start ORDER BY level) AS n,
         count(*) OVER (PARTITION BY metric, hour_start) AS hosts FROM levels
)
SELECT metric, hour_start, max(hosts) AS hosts, min(level) FILTER (WHERE 2 * n >= hosts) AS p50,
       min(level) FILTER (WHERE 20 * n >= 19 * hosts) AS p95, max(level) AS max_value,
       (array_agg(group_name ORDER BY level DESC, group_name))[1] AS top_host
FROM ranked GROUP BY 1, 2
"""

_DISK_FORECAST = """
WITH peaks AS (
  SELECT group_name, CAST(timezone('UTC', ts) AS DATE) AS day, max(value) AS peak
  FROM metric_samples WHERE metric = 'hdd' AND value IS NOT NULL AND epoch_us(ts) <> 0 GROUP BY 1, 2
), centred AS (
  SELECT *, day - DATE '2025-04-01' AS x, avg(day - DATE '2025-04-01') OVER w AS mx, avg(peak) OVER w AS my
  FROM peaks WINDOW w AS (PARTITION BY group_name)
)
"""

DISK_FORECAST_SQL = _DISK_FORECAST + """
SELECT group_name, count(*) AS days, max(day) AS last_day, max_by(peak, day) AS last_peak,
       any_value(my) - any_value(mx) * sum((x - mx) * (peak - my)) / sum((x - mx) * (x - mx)) AS forecast
FROM centred GROUP BY 1 HAVING count(*) >= 2
"""

_thinned_samples_sql = """
WITH aged AS (
  SELECT group_name, metric, value, ts,
         CASE WHEN ts >= TIMESTAMPTZ '2025-02-22 00:00:00+00' THEN 'raw'
              WHEN ts >= TIMESTAMPTZ '2025-01-30 00:00:00+00' THEN 'hour' ELSE 'day' END AS resolution,
         row_number() OVER () AS id
  FROM metric_samples
)
SELECT group_name, metric, resolution,
       CASE resolution WHEN 'raw' THEN ts WHEN 'hour' THEN to_timestamp(floor(epoch_us(ts) / 3600000000.0) * 3600)
                       ELSE to_timestamp(floor(epoch_us(ts) / 86400000000.0) * 86400) END AS period_start,
       count(*) AS samples, count(value) AS non_null, CAST(sum(value) AS BIGINT) AS sum_value,
       min(value) AS min_value, max(value) AS max_value
FROM aged GROUP BY 1, 2, 3, 4, CASE WHEN resolution = 'raw' THEN id END
"""

_host_traffic_sql = """
WITH readings AS (
  SELECT group_name, metric, epoch_us(ts) AS t, max(value) AS value FROM metric_samples
  WHERE metric IN ('net_in', 'net_out') AND value >= 0 AND epoch_us(ts) <> 0 GROUP BY 1, 2, 3
), pairs AS (
  SELECT group_name, metric, lag(t) OVER w AS a, t AS b, lag(value) OVER w AS old, value AS new
  FROM readings WINDOW w AS (PARTITION BY group_name, metric ORDER BY t)
), shares AS (
  SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h,
         CASE WHEN new < old / 2.0 THEN new WHEN new < old THEN 0 ELSE new - old END AS moved
  FROM pairs WHERE a IS NOT NULL
), bytes AS (
  SELECT group_name, metric, h, sum(moved * ((least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) / (b - a))) AS n
  FROM shares GROUP BY 1, 2, 3
)
SELECT group_name, to_timestamp(h * 3600) AS hour_start, sum(n) FILTER (WHERE metric = 'net_in') AS bytes_in,
       sum(n) FILTER (WHERE metric = 'net_out') AS bytes_out
FROM bytes GROUP BY 1, 2
"""

_READINGS = f"""
WITH readings AS (
  SELECT group_name, metric, ts, max(value) AS value FROM metric_samples
  WHERE metric IN {HOST_METRICS} AND value IS NOT NULL AND epoch_us(ts) <> 0 GROUP BY 1, 2, 3
), hours AS (
  SELECT group_name, to_timestamp(unnest(range(min(epoch_us(ts)) // 3600000000, max(epoch_us(ts)) // 3600000000 + 1)) * 3600)
           AS hour_start
  FROM readings GROUP BY 1
)
"""

# One as-of join for each metric: the latest reading before the end of the hour.
_host_state_sql = _READINGS + "SELECT h.group_name, h.hour_start, " + ", ".join(
    f"{m}.value AS {m}" for m in HOST_METRICS) + ", latest.ts AS last_reading_at FROM hours h " + " ".join(
    f"""ASOF LEFT JOIN (SELECT * FROM readings WHERE metric = '{m}') {m}
  ON {m}.group_name = h.group_name AND h.hour_start + INTERVAL 1 HOUR > {m}.ts""" for m in HOST_METRICS) + """
ASOF LEFT JOIN (SELECT DISTINCT group_name, ts FROM readings) latest
  ON latest.group_name = h.group_name AND h.hour_start + INTERVAL 1 HOUR > latest.ts"""

_load_alerts_sql = """
WITH readings AS (
  SELECT group_name, ts, max(value) AS value FROM metric_samples
  WHERE metric = 'cpu' AND value IS NOT NULL AND epoch_us(ts) <> 0 GROUP BY 1, 2
), closings AS (
  SELECT group_name, ts FROM readings WHERE value < 80
), highs AS (
  SELECT r.*, (SELECT min(c.ts) FROM closings c WHERE c.group_name = r.group_name AND c.ts > r.ts) AS closed_at
  FROM readings r WHERE value >= 90
)
SELECT group_name, min(ts) AS opened_at, closed_at, max(value) AS peak FROM highs GROUP BY group_name, closed_at
"""

# Instants in the reference SQL come out as UTC wall-clock timestamps.
ANOMALIES_SQL = naive_utc(_anomalies_sql, 'hour_start')
FLEET_PERCENTILES_SQL = naive_utc(_fleet_percentiles_sql, 'hour_start')
THINNED_SAMPLES_SQL = naive_utc(_thinned_samples_sql, 'period_start')
HOST_TRAFFIC_SQL = naive_utc(_host_traffic_sql, 'hour_start')
HOST_STATE_SQL = naive_utc(_host_state_sql, 'hour_start', 'last_reading_at')
LOAD_ALERTS_SQL = naive_utc(_load_alerts_sql, 'opened_at', 'closed_at')
