"""Jobs that maintain the rollup and metrics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.operators import rollup as rollup_ops
from tidemark.operators.constraints import all_rollup_violations, metric_violation
from tidemark.plans.sqltext import naive_utc
from tidemark.schemas import METRIC_COLUMNS, METRIC_SAMPLE, ROLLUP_COLUMNS, ROLLUP_FILE
from tidemark.session import work_dir
from tidemark.sinks import json_files, tables
from tidemark.sinks.rollup_table import RollupTable
from tidemark.sources.tables import fact_feed, metric_samples, rollup_history

FEB_1 = 1738368000  # 2025-02-01 00:00 UTC
FEB_2 = 1738454400
FEB_8 = 1738972800


def _history_table(spark: SparkSession, tables_dir: str, name: str, out: str | None) -> RollupTable:
    out = out or work_dir(spark, name)
    table = RollupTable(spark, f"{out}/rollups", quarantine_path=f"{out}/rejected")
    table.create(rollup_history(spark, tables_dir))
    return table


def _observed_rollups(spark: SparkSession, tables_dir: str, start: int, end: int) -> DataFrame:
    facts = rollup_ops.filter_period(fact_feed(spark, tables_dir), start, end)
    return rollup_ops.to_instants(rollup_ops.rollup(facts, bounds=rollup_ops.OBSERVED))


def sink_append_rollups(spark: SparkSession, tables_dir: str, *, start: int = FEB_1, end: int = FEB_2,
                        out: str | None = None) -> DataFrame:
    """Append one period's valid per-group rollups to the existing rollup table."""
    table = _history_table(spark, tables_dir, "sink_append_rollups", out)
    table.append(_observed_rollups(spark, tables_dir, start, end))
    return table.read()


def rollup_daily_reload(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Truncate the rollup table and reload it with daily rollups of the whole feed."""
    table = _history_table(spark, tables_dir, "rollup_daily_reload", out)
    daily = rollup_ops.daily_rollup(fact_feed(spark, tables_dir))
    start, end = rollup_ops.day_bounds("day")
    table.reload(daily.select(start.alias("from_ts"), end.alias("to_ts"), "group_name", "cnt"))
    return table.read()


def rollup_history_dedupe(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Compact the rollup table, collapsing rows appended more than once.

    The table is rewritten without repeats; the copies of each row are
    counted on the way into a side table, which is returned.
    """
    out = out or work_dir(spark, "rollup_history_dedupe")
    table = _history_table(spark, tables_dir, "rollup_history_dedupe", out)
    table.compact(copies_path=f"{out}/copies")
    return tables.read(spark, f"{out}/copies").select(*ROLLUP_COLUMNS, "copies")


def rollup_upsert(spark: SparkSession, tables_dir: str, *, start: int = FEB_1, end: int = FEB_2,
                  out: str | None = None) -> DataFrame:
    """Merge one day's fresh rollups into the table by (group, from_ts, to_ts)."""
    table = _history_table(spark, tables_dir, "rollup_upsert", out)
    facts = rollup_ops.filter_period(fact_feed(spark, tables_dir), start, end)
    fresh = rollup_ops.to_instants(rollup_ops.rollup(facts, bounds=rollup_ops.PERIOD, start=start, end=end))
    table.upsert(fresh)
    return table.read()


def rollup_period_replace(spark: SparkSession, tables_dir: str, *, start: int = FEB_1, end: int = FEB_8,
                          out: str | None = None) -> DataFrame:
    """Rerun a period: delete stored rows inside it, append fresh rollups."""
    table = _history_table(spark, tables_dir, "rollup_period_replace", out)
    table.replace_period(start, end, _observed_rollups(spark, tables_dir, start, end))
    return table.read()


def rollup_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: rows, distinct rows, total over distinct rows, time covered."""
    return history.summary(rollup_history(spark, tables_dir))


def rollup_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rollups whose range overlaps another rollup of the same group."""
    return history.overlaps(rollup_history(spark, tables_dir))


def metrics_table_load(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Truncate and reload the typed metrics table, rejecting invalid samples."""
    out = out or work_dir(spark, "metrics_table_load")
    target, rejects = f"{out}/metrics", f"{out}/rejected"
    tables.truncate(spark, target, METRIC_SAMPLE)
    # Two scans rather than a cache of the whole table: rejects are rare, and
    # the second pass keeps only them.
    flagged = metric_samples(spark, tables_dir).withColumn("reason", metric_violation())
    tables.append(flagged.where(F.col("reason").isNull()).select(*METRIC_COLUMNS), target)
    tables.append(flagged.where(F.col("reason").isNotNull()), rejects)
    return tables.read(spark, target, METRIC_SAMPLE).select(*METRIC_COLUMNS)


def json_file_ingest(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Write the feed's facts as JSON array files and read them back by schema."""
    out = out or work_dir(spark, "json_file_ingest")
    facts = fact_feed(spark, tables_dir).select("ts", "group_name", "cnt", "source_id")
    json_files.write_json_arrays(facts, out)
    return json_files.read_json_arrays(spark, out)


def import_rollup_files(spark: SparkSession, path: str, table: RollupTable) -> DataFrame:
    """Append the valid records of JSON array files to the rollup table.

    The others are written as they are to the table's quarantine, with all the
    rules that each one breaks, and returned.  Records are checked before
    anything is written.
    """
    records = json_files.read_json_arrays(spark, path, ROLLUP_FILE).withColumn("violations", all_rollup_violations())
    valid = records.where("violations = ''").select(
        F.timestamp_seconds("from_ts").alias("from_ts"), F.timestamp_seconds("to_ts").alias("to_ts"), "group_name",
        F.col("cnt").cast("int"))
    tables.append(valid, table.path)
    tables.append(records.where("violations <> ''"), table.quarantine_path)
    return tables.read(spark, table.quarantine_path, records.schema)


# Reference SQL (DuckDB) for the table jobs above.

_VALID = """group_name IS NOT NULL AND length(group_name) <= 200 AND cnt IS NOT NULL
  AND cnt BETWEEN -2147483648 AND 2147483647"""

_history_plus_day_rollups_sql = f"""
WITH n AS (
  SELECT group_name, CAST(sum(cnt) AS BIGINT) AS cnt, min(ts) AS f, max(ts) AS t
  FROM fact_feed WHERE ts >= 1738368000 AND ts < 1738454400 GROUP BY group_name
)
SELECT from_ts, to_ts, group_name, cnt FROM rollup_history
UNION ALL
SELECT to_timestamp(f), to_timestamp(t), group_name, CAST(cnt AS INTEGER) FROM n WHERE {_VALID}
"""

_daily_rollups_sql = f"""
WITH d AS (
  SELECT CAST(floor(ts / 86400.0) AS BIGINT) * 86400 AS day_start, group_name,
         CAST(sum(cnt) AS BIGINT) AS cnt
  FROM fact_feed WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT to_timestamp(day_start) AS from_ts, to_timestamp(day_start + 86400) AS to_ts,
       group_name, CAST(cnt AS INTEGER) AS cnt
FROM d WHERE {_VALID}
"""

_distinct_history_sql = """
SELECT from_ts, to_ts, group_name, cnt, count(*) AS copies
FROM rollup_history GROUP BY from_ts, to_ts, group_name, cnt
"""

_history_merged_with_day_sql = f"""
WITH n AS (
  SELECT to_timestamp(1738368000) AS from_ts, to_timestamp(1738454400) AS to_ts, group_name,
         CAST(sum(cnt) AS BIGINT) AS cnt
  FROM fact_feed WHERE ts >= 1738368000 AND ts < 1738454400 GROUP BY group_name
), a AS (SELECT from_ts, to_ts, group_name, CAST(cnt AS INTEGER) AS cnt FROM n WHERE {_VALID})
SELECT h.from_ts, h.to_ts, h.group_name, h.cnt FROM rollup_history h
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.group_name = h.group_name
                  AND a.from_ts = h.from_ts AND a.to_ts = h.to_ts)
UNION ALL SELECT * FROM a
"""

_history_with_week_replaced_sql = f"""
WITH n AS (
  SELECT group_name, CAST(sum(cnt) AS BIGINT) AS cnt, min(ts) AS f, max(ts) AS t
  FROM fact_feed WHERE ts >= 1738368000 AND ts < 1738972800 GROUP BY group_name
)
SELECT from_ts, to_ts, group_name, cnt FROM rollup_history
WHERE NOT (from_ts >= to_timestamp(1738368000) AND to_ts <= to_timestamp(1738972800))
UNION ALL
SELECT to_timestamp(f), to_timestamp(t), group_name, CAST(cnt AS INTEGER) FROM n WHERE {_VALID}
"""

_history_summary_sql = """
WITH d AS (SELECT from_ts, to_ts, group_name, cnt, count(*) AS copies
           FROM rollup_history GROUP BY ALL)
SELECT group_name, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(cnt) AS BIGINT) AS total_cnt, min(from_ts) AS first_from_ts, max(to_ts) AS last_to_ts
FROM d GROUP BY group_name
"""

_overlapping_rollups_sql = """
WITH d AS (SELECT from_ts, to_ts, group_name, cnt, count(*) AS copies
           FROM rollup_history GROUP BY ALL)
SELECT a.from_ts, a.to_ts, a.group_name, a.cnt, count(*) AS overlaps, a.copies
FROM d a JOIN d b ON a.group_name = b.group_name
 AND NOT (a.from_ts = b.from_ts AND a.to_ts = b.to_ts AND a.cnt = b.cnt)
 AND a.from_ts <= b.to_ts AND b.from_ts <= a.to_ts
GROUP BY a.from_ts, a.to_ts, a.group_name, a.cnt, a.copies
"""

_valid_samples_sql = """
SELECT ts, group_name, metric, value FROM metric_samples
WHERE ts IS NOT NULL AND group_name IS NOT NULL AND length(group_name) <= 200
  AND metric IS NOT NULL AND length(metric) <= 200
"""

FEED_FACT_FIELDS_SQL = "SELECT ts, group_name, cnt, source_id FROM fact_feed"


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored rollup next to the fact sums it should hold."""
    return history.reconcile(rollup_history(spark, tables_dir), fact_feed(spark, tables_dir))


_rollup_reconciliation_sql = """
WITH d AS (SELECT from_ts, to_ts, group_name, cnt, count(*) AS copies
           FROM rollup_history GROUP BY ALL),
s AS (
  SELECT d.from_ts, d.to_ts, d.group_name, d.cnt, d.copies,
         CAST(sum(f.cnt) FILTER (WHERE f.ts < epoch(d.to_ts)) AS BIGINT) AS period_cnt,
         CAST(sum(f.cnt) AS BIGINT) AS observed_cnt
  FROM d LEFT JOIN fact_feed f
    ON f.group_name = d.group_name AND f.ts >= epoch(d.from_ts) AND f.ts <= epoch(d.to_ts)
  GROUP BY ALL
)
SELECT *, CASE WHEN cnt = period_cnt THEN 'period' WHEN cnt = observed_cnt THEN 'observed'
               ELSE 'mismatch' END AS status
FROM s
"""

# Instants in the reference SQL come out as UTC wall-clock timestamps.
HISTORY_PLUS_DAY_ROLLUPS_SQL = naive_utc(_history_plus_day_rollups_sql, 'from_ts', 'to_ts')
DAILY_ROLLUPS_SQL = naive_utc(_daily_rollups_sql, 'from_ts', 'to_ts')
DISTINCT_HISTORY_SQL = naive_utc(_distinct_history_sql, 'from_ts', 'to_ts')
HISTORY_MERGED_WITH_DAY_SQL = naive_utc(_history_merged_with_day_sql, 'from_ts', 'to_ts')
HISTORY_WITH_WEEK_REPLACED_SQL = naive_utc(_history_with_week_replaced_sql, 'from_ts', 'to_ts')
HISTORY_SUMMARY_SQL = naive_utc(_history_summary_sql, 'first_from_ts', 'last_to_ts')
OVERLAPPING_ROLLUPS_SQL = naive_utc(_overlapping_rollups_sql, 'from_ts', 'to_ts')
VALID_SAMPLES_SQL = naive_utc(_valid_samples_sql, 'ts')
ROLLUP_RECONCILIATION_SQL = naive_utc(_rollup_reconciliation_sql, 'from_ts', 'to_ts')
