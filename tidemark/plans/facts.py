"""Jobs over the flat fact feed: rollups, copies, lateness and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import in_open_period
from tidemark.functions.time import epoch_utc_date
from tidemark.operators import facts as fact_ops
from tidemark.operators import rollup as rollup_ops
from tidemark.plans.sqltext import naive_utc
from tidemark.session import work_dir
from tidemark.sinks import tables
from tidemark.sources.tables import api_sources, fact_feed

WEEK = (1736294400, 1736899200)  # 2025-01-08 to 2025-01-15 UTC


def fact_rollup_observed_bounds(spark: SparkSession, tables_dir: str, *,
                                start: int = WEEK[0], end: int = WEEK[1]) -> DataFrame:
    """Sum facts per group over ``[start, end)``, labelled with observed bounds."""
    facts = rollup_ops.filter_period(fact_feed(spark, tables_dir), start, end)
    return rollup_ops.rollup(facts, bounds=rollup_ops.OBSERVED)


def fact_rollup_period_bounds(spark: SparkSession, tables_dir: str, *,
                              start: int = WEEK[0], end: int = WEEK[1]) -> DataFrame:
    """Sum facts per group over ``[start, end)``, labelled with the period."""
    facts = rollup_ops.filter_period(fact_feed(spark, tables_dir), start, end)
    return rollup_ops.rollup(facts, bounds=rollup_ops.PERIOD, start=start, end=end)


def fact_rollup_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and group, sum facts inside the source's configured period.

    The configuration table is small and fixed in size, so Spark broadcasts
    it by its statistics; the join then runs inside each scan task.
    """
    src = api_sources(spark, tables_dir).select(
        "source_id", F.col("from_ts").alias("_from"), F.col("to_ts").alias("_to"))
    facts = fact_feed(spark, tables_dir).where(F.col("ts").isNotNull()).join(src, on="source_id")
    kept = facts.where(in_open_period("ts", "_from", "_to"))
    return rollup_ops.rollup(kept, keys=("source_id", "group_name"))


def fact_dedupe(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Write the feed without redelivered copies (first arrival kept) and read it back."""
    out = out or work_dir(spark, "fact_dedupe")
    tables.overwrite(fact_ops.dedupe(fact_feed(spark, tables_dir)), out)
    return tables.read(spark, out).select("source_id", "ts", "group_name", "cnt", "received_at", "copies")


def deduped_period_rollup(spark: SparkSession, tables_dir: str, *, period_seconds: int = 3600) -> DataFrame:
    """Hourly per-group sums after removing redelivered copies.

    Copies are removed by all their columns, which spreads a busy group and
    hour over many tasks; the sums then move only one partial row per task.
    """
    f = fact_feed(spark, tables_dir).where(F.col("ts").isNotNull())
    f = f.withColumn("_p", F.col("ts") - F.pmod(F.col("ts"), F.lit(period_seconds)))
    distinct = f.select("_p", "group_name", "source_id", "ts", "cnt").distinct()
    return (distinct.groupBy("_p", "group_name")
            .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("facts"))
            .select(F.timestamp_seconds("_p").alias("period_start"),
                    F.timestamp_seconds(F.col("_p") + F.lit(period_seconds)).alias("period_end"),
                    "group_name", "cnt", "facts"))


def late_fact_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: facts with a time, those over an hour late, worst delay."""
    return fact_ops.late_profile(fact_feed(spark, tables_dir))


def late_fact_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late facts add to hourly group totals that were published before, by day of booking."""
    return fact_ops.late_corrections(fact_feed(spark, tables_dir))


def group_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group names that differ only in case, surrounding white space or Unicode form."""
    return fact_ops.spelling_variants(fact_feed(spark, tables_dir))


def top_groups_per_day(spark: SparkSession, tables_dir: str, *, k: int = 5) -> DataFrame:
    """The ``k`` groups with the largest summed count on each UTC day."""
    return fact_ops.top_groups_per_day(fact_feed(spark, tables_dir), k)


def approx_distinct_groups_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct groups reporting facts on each UTC day."""
    f = fact_feed(spark, tables_dir).where(F.col("ts").isNotNull() & F.col("group_name").isNotNull())
    return fact_ops.approx_distinct_per_day(f, epoch_utc_date(F.col("ts")), ["group_name"],
                                            "groups_estimate")


# Reference SQL (DuckDB) for the fact-feed jobs above.

WEEK_ROLLUP_OBSERVED_SQL = """
SELECT group_name, CAST(sum(cnt) AS BIGINT) AS cnt, min(ts) AS from_ts, max(ts) AS to_ts
FROM fact_feed WHERE ts >= 1736294400 AND ts < 1736899200 GROUP BY group_name
"""

WEEK_ROLLUP_PERIOD_SQL = """
SELECT group_name, CAST(sum(cnt) AS BIGINT) AS cnt,
       CAST(1736294400 AS BIGINT) AS from_ts, CAST(1736899200 AS BIGINT) AS to_ts
FROM fact_feed WHERE ts >= 1736294400 AND ts < 1736899200 GROUP BY group_name
"""

SOURCE_PERIOD_ROLLUP_SQL = """
SELECT f.source_id, f.group_name, CAST(sum(f.cnt) AS BIGINT) AS cnt,
       min(f.ts) AS from_ts, max(f.ts) AS to_ts
FROM fact_feed f JOIN api_sources s ON s.source_id = f.source_id
WHERE f.ts IS NOT NULL AND (s.from_ts IS NULL OR f.ts >= s.from_ts)
  AND (s.to_ts IS NULL OR f.ts < s.to_ts)
GROUP BY f.source_id, f.group_name
"""

_distinct_facts_sql = """
SELECT source_id, ts, group_name, cnt, min(received_at) AS received_at, count(*) AS copies
FROM fact_feed GROUP BY source_id, ts, group_name, cnt
"""

_deduped_hourly_rollup_sql = """
WITH d AS (SELECT DISTINCT source_id, ts, group_name, cnt FROM fact_feed WHERE ts IS NOT NULL)
SELECT to_timestamp(p) AS period_start, to_timestamp(p + 3600) AS period_end,
       group_name, CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS facts
FROM (SELECT *, CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS p FROM d) GROUP BY p, group_name
"""

LATE_FACTS_SQL = """
WITH d AS (
  SELECT source_id, ts,
         CAST(floor((epoch_us(received_at) - ts * 1000000) / 1000000.0) AS BIGINT) AS delay
  FROM fact_feed)
SELECT source_id, count(ts) AS facts, count(*) FILTER (WHERE delay > 3600) AS late_facts,
       max(delay) AS max_delay_seconds
FROM d GROUP BY source_id
"""

_late_corrections_sql = """
WITH d AS (
  SELECT source_id, ts, group_name, cnt, min(received_at) AS received_at, CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS p
  FROM fact_feed WHERE ts IS NOT NULL GROUP BY ALL
), late AS (
  SELECT p, group_name, CAST(timezone('UTC', received_at) AS DATE) AS booked_on, count(*) AS late_facts,
         CAST(sum(cnt) AS BIGINT) AS correction
  FROM d WHERE received_at >= to_timestamp(p + 7200) GROUP BY 1, 2, 3
)
SELECT to_timestamp(l.p) AS period_start, l.group_name, l.booked_on, l.late_facts, l.correction,
       CAST(sum(d.cnt) AS BIGINT) AS total_after
FROM late l JOIN d ON d.p = l.p AND d.group_name IS NOT DISTINCT FROM l.group_name
 AND CAST(timezone('UTC', d.received_at) AS DATE) <= l.booked_on
GROUP BY ALL
"""

# The characters Python's str.strip() removes: Unicode white space.
_WHITE_SPACE = ("chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)"
                " || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)"
                " || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)"
                " || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)"
                " || chr(8287) || chr(12288)")

SPELLING_VARIANTS_SQL = f"""
WITH s AS (
  SELECT group_name, lower(trim(nfc_normalize(group_name), {_WHITE_SPACE})) AS normalized_name,
         count(*) AS facts
  FROM fact_feed WHERE group_name IS NOT NULL GROUP BY group_name
)
SELECT normalized_name, group_name, facts FROM (
  SELECT *, count(*) OVER (PARTITION BY normalized_name) AS n FROM s
) WHERE n >= 2
"""

TOP_GROUPS_PER_DAY_SQL = """
WITH sums AS (
  SELECT CAST(timezone('UTC', to_timestamp(floor(ts / 86400.0) * 86400)) AS DATE) AS day, group_name,
         CAST(sum(cnt) AS BIGINT) AS cnt
  FROM fact_feed WHERE ts IS NOT NULL AND group_name IS NOT NULL
  GROUP BY 1, 2 HAVING count(cnt) > 0
)
SELECT day, CAST(row_number() OVER w AS INTEGER) AS rank, group_name, cnt FROM sums
WINDOW w AS (PARTITION BY day ORDER BY cnt DESC, group_name)
QUALIFY row_number() OVER w <= 5
"""

# Instants in the reference SQL come out as UTC wall-clock timestamps.
DISTINCT_FACTS_SQL = naive_utc(_distinct_facts_sql, 'received_at')
DEDUPED_HOURLY_ROLLUP_SQL = naive_utc(_deduped_hourly_rollup_sql, 'period_start', 'period_end')
LATE_CORRECTIONS_SQL = naive_utc(_late_corrections_sql, 'period_start')
