"""Ingestion jobs: parse API responses, roll them up and append to the sink."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import in_open_period, in_period
from tidemark.functions.time import epoch_to_instant
from tidemark.plans import polling
from tidemark.plans.sqltext import naive_utc
from tidemark.session import checkpoint_dir, spread, work_dir
from tidemark.sinks import tables
from tidemark.sinks.rollup_table import RollupTable, SinkResult
from tidemark.sources import payloads
from tidemark.sources.tables import api_responses, api_sources

log = logging.getLogger(__name__)

FACT_COLUMNS = ("response_id", "pos", "source_id", "ts", "group_name", "cnt")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded responses, spread over the cluster for parsing."""
    return spread(api_responses(spark, tables_dir))


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed relation of all recorded responses."""
    return polling.parse(responses(spark, tables_dir))


def parse_payload_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable response body flattened into typed fact rows."""
    return polling.facts(parsed(spark, tables_dir)).select(*FACT_COLUMNS)


def payload_quarantine(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Write the responses that yield no facts, with the reason, to a quarantine table."""
    out = out or work_dir(spark, "payload_quarantine")
    failed = polling.quarantined(polling.parse(api_responses(spark, tables_dir)))
    tables.overwrite(failed, out)
    return tables.read(spark, out).select("response_id", "source_id", "http_status", "reason")


def source_period_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of each source restricted to the source's configured period."""
    facts = polling.facts(parsed(spark, tables_dir))
    src = api_sources(spark, tables_dir).select(
        "source_id", F.col("from_ts").alias("_from"), F.col("to_ts").alias("_to"))
    return (facts.join(src, on="source_id")
            .where(in_open_period("ts", "_from", "_to"))
            .select(*FACT_COLUMNS))


def poll_rollup_append(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                       period_bounds: bool = False) -> DataFrame:
    """One iteration per response: roll up, validate, quarantine, append.

    Bodies are parsed once into a small per-response summary; accepted
    rollups are appended to the rollup table, rejected ones and failed
    responses to quarantine tables, and per-response counts are recorded
    next to them.  Returns the accepted rows.
    """
    out = out or work_dir(spark, "poll_rollup_append")
    checkpoint_dir(spark)
    # One parse of the bodies feeds a small per-response summary, written to
    # the shared checkpoint folder; every output below reads that summary.
    summary = polling.summary(parsed(spark, tables_dir)).checkpoint(eager=True)
    rollups = polling.summary_rollups(summary, period_bounds=period_bounds)
    tables.append(polling.sink_rows(rollups, require_bounds=period_bounds), f"{out}/rollups")
    tables.append(polling.rejected_rollups(rollups, require_bounds=period_bounds), f"{out}/rejected")
    tables.append(polling.summary_quarantine(summary), f"{out}/quarantine")
    tables.overwrite(polling.summary_run_counts(summary, period_bounds), f"{out}/run_counts")
    return tables.read(spark, f"{out}/rollups").select(
        "response_id", "source_id", "group_name", "cnt", "from_ts", "to_ts")


def poll_rollup_period_bounds(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    """The polling iteration with rollups labelled by the requested period."""
    return poll_rollup_append(spark, tables_dir, period_bounds=True, **kw)


def rollup_quarantine(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Write the per-response rollups the sink would reject, with the reason."""
    out = out or work_dir(spark, "rollup_quarantine")
    rejected = polling.rejected_rollups(polling.rollups(parsed(spark, tables_dir)))
    tables.overwrite(rejected, out)
    return tables.read(spark, out).select("response_id", "group_name", "cnt", "reason")


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per response: rows fetched, groups rolled up, rows written, written flag."""
    return polling.run_counts(parsed(spark, tables_dir)).select(
        "response_id", "rows_fetched", "groups", "rows_written", "written")


def latest_poll_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and requested period, the rollup of only the latest usable fetch."""
    return polling.latest_rollups(parsed(spark, tables_dir)).select(
        "source_id", "requested_from", "requested_to", "group_name", "response_id",
        "cnt", "first_ts", "last_ts")


def source_fetch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured source: fetch outcomes, facts, facts outside, repeats."""
    return polling.fetch_summary(parsed(spark, tables_dir), api_sources(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured source: latest fetch, latest usable fetch, latest fact and lag."""
    return polling.freshness(parsed(spark, tables_dir), api_sources(spark, tables_dir))


def repeat_poll_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source periods fetched more than once."""
    return polling.repeat_polls(api_responses(spark, tables_dir)).select(
        "source_id", "requested_from", "requested_to", "fetches", "usable_fetches",
        "distinct_bodies", "first_fetched_at", "last_fetched_at")


# ---------------------------------------------------------------- named source


@dataclass(frozen=True)
class SourceConfig:
    """A configured source: its id, name, endpoint and half-open period."""
    source_id: int
    source_name: str
    url: str
    from_ts: int | None
    to_ts: int | None
    timeout_ms: int = 1000
    poll_seconds: int = 10


def lookup_source(sources: DataFrame, name: str) -> SourceConfig:
    """The configuration of the source called ``name``, matched exactly.

    An unknown name is an error rather than a fallback to some default.
    """
    rows = sources.where(F.col("source_name") == name).limit(2).collect()
    if not rows:
        raise KeyError(f"unknown source {name!r}")
    if len(rows) > 1:
        raise ValueError(f"source name {name!r} is not unique")
    r = rows[0]
    return SourceConfig(r.source_id, r.source_name, r.url, r.from_ts, r.to_ts,
                        r.timeout_ms, r.poll_seconds)


def source_rollups(responses: DataFrame, cfg: SourceConfig) -> DataFrame:
    """Rollups of one source over its configured period, repeat polls counted once.

    Only the latest usable fetch of each requested period contributes.
    """
    mine = responses.where(F.col("source_id") == F.lit(cfg.source_id))
    facts = payloads.explode_facts(polling.latest_usable(mine), keep=["response_id"])
    kept = facts.where(in_period("ts", cfg.from_ts, cfg.to_ts))
    return (kept.groupBy("group_name")
            .agg(F.sum("cnt").alias("cnt"), F.min("ts").alias("from_ts"), F.max("ts").alias("to_ts"))
            .select("group_name", "cnt", epoch_to_instant("from_ts").alias("from_ts"),
                    epoch_to_instant("to_ts").alias("to_ts")))


def iteration(spark: SparkSession, tables_dir: str, source_name: str, sink: RollupTable) -> SinkResult:
    """One fetch, roll-up and append run for the named source."""
    cfg = lookup_source(api_sources(spark, tables_dir), source_name)
    rollups = source_rollups(responses(spark, tables_dir), cfg)
    return sink.append(rollups)


def named_source_iteration(spark: SparkSession, tables_dir: str, *, source_name: str = "pos-north-1",
                           out: str | None = None) -> DataFrame:
    """Run one iteration for the named source and return what it appended."""
    out = out or work_dir(spark, "named_source_iteration")
    sink = RollupTable(spark, f"{out}/rollups", quarantine_path=f"{out}/rejected")
    sink.create()
    iteration(spark, tables_dir, source_name, sink)
    return sink.read().select("group_name", "cnt", "from_ts", "to_ts")


@dataclass
class TickLog:
    """What happened on each tick of a cyclic run."""
    results: list = field(default_factory=list)
    failures: list = field(default_factory=list)


def run_cyclic(tick: Callable[[], object], ticks: int, interval_seconds: float = 10.0,
               sleep: Callable[[float], None] = time.sleep,
               clock: Callable[[], float] = time.monotonic) -> TickLog:
    """Run ``tick`` ``ticks`` times at a fixed rate of one per interval.

    Ticks never overlap: a tick that overruns the interval delays the next
    one.  A failing tick is logged and recorded, and the loop goes on.
    """
    log_ = TickLog()
    start = clock()
    for i in range(ticks):
        due = start + i * interval_seconds
        wait = due - clock()
        if wait > 0:
            sleep(wait)
        try:
            log_.results.append(tick())
        except Exception as exc:  # a failed tick must not stop the loop
            log.error("tick %d failed: %s", i, exc)
            log_.failures.append((i, repr(exc)))
    return log_


def cyclic_iteration_append(spark: SparkSession, tables_dir: str, *, source_name: str = "pos-north-1",
                            ticks: int = 2, interval_seconds: float = 10.0,
                            out: str | None = None) -> DataFrame:
    """Repeat the named source's iteration on every tick, appending each time.

    The period never advances and no state is kept, so each tick appends
    the same rows again.
    """
    out = out or work_dir(spark, "cyclic_iteration_append")
    sink = RollupTable(spark, f"{out}/rollups", quarantine_path=f"{out}/rejected")
    sink.create()
    lookup_source(api_sources(spark, tables_dir), source_name)  # an unknown name fails here, not on each tick
    run_cyclic(lambda: iteration(spark, tables_dir, source_name, sink), ticks, interval_seconds)
    return sink.read().select("group_name", "cnt", "from_ts", "to_ts")


# Reference SQL (DuckDB) for the ingestion jobs above.  ``RESPONSE_FACTS_SQL``
# classifies every response and flattens the usable ones into typed facts.

RESPONSE_FACTS_SQL = """
WITH r AS (
  SELECT *,
         CASE WHEN http_status IS NULL THEN 'timeout'
              WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'unparsable'
              WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
  FROM api_responses
), e AS (
  SELECT response_id, source_id, requested_from, requested_to, fetched_at,
         unnest(json_extract(body, '$[*]')) AS el,
         generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS pos
  FROM r WHERE reason IS NULL
), facts AS (
  SELECT response_id, CAST(pos AS INTEGER) AS pos, source_id, requested_from, requested_to, fetched_at,
         CASE WHEN json_type(el, '$.ts') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(el, '$.ts') AS BIGINT) END AS ts,
         CASE WHEN json_type(el, '$.group_name') = 'VARCHAR'
              THEN json_extract_string(el, '$.group_name') END AS group_name,
         CASE WHEN json_type(el, '$.cnt') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(el, '$.cnt') AS BIGINT) END AS cnt
  FROM e WHERE json_type(el) = 'OBJECT'
), kept AS (
  SELECT * FROM facts
  WHERE ts IS NOT NULL AND (requested_from IS NULL OR ts >= requested_from)
    AND (requested_to IS NULL OR ts < requested_to)
), rollups AS (
  SELECT response_id, source_id, group_name, CAST(sum(cnt) AS BIGINT) AS cnt,
         min(ts) AS from_ts, max(ts) AS to_ts
  FROM kept GROUP BY response_id, source_id, group_name
)
"""

_PASSES_SINK_RULES = """group_name IS NOT NULL AND length(group_name) <= 200 AND cnt IS NOT NULL
  AND cnt BETWEEN -2147483648 AND 2147483647"""

PAYLOAD_FACTS_SQL = RESPONSE_FACTS_SQL + """
SELECT response_id, pos, source_id, ts, group_name, cnt FROM facts
"""

FAILED_RESPONSES_SQL = RESPONSE_FACTS_SQL + """
SELECT response_id, source_id, http_status, reason FROM r WHERE reason IS NOT NULL
"""

SOURCE_PERIOD_FACTS_SQL = RESPONSE_FACTS_SQL + """
SELECT f.response_id, f.pos, f.source_id, f.ts, f.group_name, f.cnt
FROM facts f JOIN api_sources s ON s.source_id = f.source_id
WHERE f.ts IS NOT NULL AND (s.from_ts IS NULL OR f.ts >= s.from_ts)
  AND (s.to_ts IS NULL OR f.ts < s.to_ts)
"""

_accepted_response_rollups_sql = RESPONSE_FACTS_SQL + f"""
SELECT response_id, source_id, group_name, CAST(cnt AS INTEGER) AS cnt,
       to_timestamp(from_ts) AS from_ts, to_timestamp(to_ts) AS to_ts
FROM rollups WHERE {_PASSES_SINK_RULES}
"""

_accepted_response_period_rollups_sql = RESPONSE_FACTS_SQL + f"""
SELECT response_id, source_id, group_name, CAST(cnt AS INTEGER) AS cnt,
       to_timestamp(requested_from) AS from_ts, to_timestamp(requested_to) AS to_ts
FROM (SELECT response_id, source_id, requested_from, requested_to, group_name,
             CAST(sum(cnt) AS BIGINT) AS cnt
      FROM kept GROUP BY ALL)
WHERE {_PASSES_SINK_RULES} AND requested_from IS NOT NULL AND requested_to IS NOT NULL
"""

REJECTED_RESPONSE_ROLLUPS_SQL = RESPONSE_FACTS_SQL + """
SELECT response_id, group_name, cnt, reason FROM (
  SELECT *, CASE WHEN group_name IS NULL THEN 'null_group'
                 WHEN length(group_name) > 200 THEN 'name_too_long'
                 WHEN cnt IS NULL THEN 'null_cnt'
                 WHEN cnt NOT BETWEEN -2147483648 AND 2147483647 THEN 'cnt_out_of_range' END AS reason
  FROM rollups
) WHERE reason IS NOT NULL
"""

RESPONSE_RUN_COUNTS_SQL = RESPONSE_FACTS_SQL + f"""
, per AS (
  SELECT response_id, count(*) AS groups, count(*) FILTER (WHERE {_PASSES_SINK_RULES}) AS rows_written
  FROM rollups GROUP BY response_id
)
SELECT r.response_id,
       CASE WHEN r.reason IS NULL THEN CAST(json_array_length(r.body) AS BIGINT) ELSE 0 END AS rows_fetched,
       coalesce(p.groups, 0) AS groups, coalesce(p.rows_written, 0) AS rows_written,
       coalesce(p.rows_written, 0) > 0 AS written
FROM r LEFT JOIN per p ON p.response_id = r.response_id
"""

_LATEST_USABLE = """
, chosen AS (
  SELECT response_id FROM (
    SELECT response_id, row_number() OVER (
             PARTITION BY source_id, requested_from, requested_to
             ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM r WHERE reason IS NULL
  ) WHERE rn = 1
)
"""

LATEST_FETCH_ROLLUPS_SQL = RESPONSE_FACTS_SQL + _LATEST_USABLE + """
SELECT k.source_id, k.requested_from, k.requested_to, k.group_name, k.response_id,
       CAST(sum(k.cnt) AS BIGINT) AS cnt, min(k.ts) AS first_ts, max(k.ts) AS last_ts
FROM kept k JOIN chosen c ON c.response_id = k.response_id
GROUP BY k.source_id, k.requested_from, k.requested_to, k.group_name, k.response_id
"""

FETCH_SUMMARY_SQL = RESPONSE_FACTS_SQL + """
, per_source AS (
  SELECT source_id, count(*) AS responses, count(*) FILTER (WHERE reason IS NULL) AS usable,
         count(*) FILTER (WHERE reason = 'timeout') AS timeouts,
         count(*) FILTER (WHERE reason = 'http_error') AS http_errors,
         count(*) FILTER (WHERE reason = 'unparsable') AS unparsable,
         count(*) FILTER (WHERE reason = 'not_array') AS not_array,
         count(*) - count(DISTINCT (requested_from, requested_to)) AS repeat_fetches
  FROM r GROUP BY source_id
), per_source_facts AS (
  SELECT source_id, count(*) AS facts,
         count(*) FILTER (WHERE ts IS NOT NULL AND NOT (
             (requested_from IS NULL OR ts >= requested_from)
             AND (requested_to IS NULL OR ts < requested_to))) AS facts_outside,
         count(*) FILTER (WHERE ts IS NULL) AS null_ts
  FROM facts GROUP BY source_id
)
SELECT s.source_id, s.source_name,
       coalesce(p.responses, 0) AS responses, coalesce(p.usable, 0) AS usable,
       coalesce(p.timeouts, 0) AS timeouts, coalesce(p.http_errors, 0) AS http_errors,
       coalesce(p.unparsable, 0) AS unparsable, coalesce(p.not_array, 0) AS not_array,
       coalesce(f.facts, 0) AS facts, coalesce(f.facts_outside, 0) AS facts_outside,
       coalesce(f.null_ts, 0) AS null_ts, coalesce(p.repeat_fetches, 0) AS repeat_fetches
FROM api_sources s
LEFT JOIN per_source p ON p.source_id = s.source_id
LEFT JOIN per_source_facts f ON f.source_id = s.source_id
"""

_repeat_polls_sql = RESPONSE_FACTS_SQL + """
SELECT source_id, requested_from, requested_to, count(*) AS fetches,
       count(*) FILTER (WHERE reason IS NULL) AS usable_fetches,
       count(DISTINCT body) AS distinct_bodies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM r GROUP BY source_id, requested_from, requested_to HAVING count(*) > 1
"""

_source_freshness_sql = RESPONSE_FACTS_SQL + """
, per_source AS (
  SELECT source_id, max(fetched_at) AS last_fetched_at,
         max(fetched_at) FILTER (WHERE reason IS NULL) AS last_usable_fetched_at
  FROM r GROUP BY source_id
), fact_max AS (SELECT source_id, max(ts) AS last_fact_ts FROM facts GROUP BY source_id)
SELECT s.source_id, s.source_name, p.last_fetched_at, p.last_usable_fetched_at, f.last_fact_ts,
       CAST(floor((epoch_us(p.last_usable_fetched_at) - f.last_fact_ts * 1000000) / 1000000.0) AS BIGINT)
         AS fact_lag_seconds,
       (SELECT count(*) FROM r WHERE r.source_id = s.source_id
          AND (p.last_usable_fetched_at IS NULL OR r.fetched_at > p.last_usable_fetched_at)) AS failed_since_usable
FROM api_sources s
LEFT JOIN per_source p ON p.source_id = s.source_id
LEFT JOIN fact_max f ON f.source_id = s.source_id
"""

_NAMED_SOURCE_ROLLUP = RESPONSE_FACTS_SQL + _LATEST_USABLE + f"""
, cfg AS (SELECT * FROM api_sources WHERE source_name = 'pos-north-1')
, mine AS (
  SELECT f.group_name, CAST(sum(f.cnt) AS BIGINT) AS cnt, min(f.ts) AS from_ts, max(f.ts) AS to_ts
  FROM facts f JOIN chosen c ON c.response_id = f.response_id
  JOIN cfg ON cfg.source_id = f.source_id
  WHERE f.ts IS NOT NULL AND (cfg.from_ts IS NULL OR f.ts >= cfg.from_ts)
    AND (cfg.to_ts IS NULL OR f.ts < cfg.to_ts)
  GROUP BY f.group_name
)
, tick AS (
  SELECT group_name, CAST(cnt AS INTEGER) AS cnt, to_timestamp(from_ts) AS from_ts,
         to_timestamp(to_ts) AS to_ts
  FROM mine WHERE {_PASSES_SINK_RULES}
)
"""

_named_source_rollup_sql = _NAMED_SOURCE_ROLLUP + "SELECT * FROM tick"

_two_ticks_of_named_source_sql = _NAMED_SOURCE_ROLLUP + """
SELECT * FROM tick UNION ALL SELECT * FROM tick
"""


# ------------------------------------------------------------------ web APIs


def source_configs(sources: DataFrame) -> list[dict]:
    """The configuration rows of the sources to fetch.

    The configuration table holds one small row per configured endpoint;
    Spark's planner needs it on the driver to cut the input partitions.
    """
    cols = ["source_id", "url", "from_ts", "to_ts", "timeout_ms"]
    return [r.asDict() for r in sources.select(*cols).collect()]


def fetch_sources(spark: SparkSession, sources: DataFrame, *, slice_seconds: int = 3600,
                  max_partitions: int | None = None) -> DataFrame:
    """Fetch every configured source's period from its web API, slice by slice.

    At most ``max_partitions`` tasks fetch at a time, by default as many as the
    cluster has cores for.
    """
    from tidemark.sources import http

    http.register(spark)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    return (spark.read.format(http.FORMAT)
            .option("sources", http.sources_option(source_configs(sources)))
            .option("slice_seconds", slice_seconds)
            .option("max_partitions", max_partitions or spark.sparkContext.defaultParallelism)
            .option("filter_pushdown", pushdown)
            .load())


def http_source_fetch(spark: SparkSession, tables_dir: str, *, slice_seconds: int = 3600) -> DataFrame:
    """Fetch the configured period of each source in ``api_sources`` from its web API."""
    return fetch_sources(spark, api_sources(spark, tables_dir), slice_seconds=slice_seconds)


def stream_sources(spark: SparkSession, sources: DataFrame, *, slice_seconds: int = 3600,
                   settle_seconds: int = 10, until: int | None = None) -> DataFrame:
    """Poll every configured source as a stream of advancing epoch-second periods.

    Each micro-batch reads, per source, the whole slices between the last
    committed offset and now minus ``settle_seconds`` (or ``until``).
    """
    from tidemark.sources import http

    http.register(spark)
    reader = (spark.readStream.format(http.FORMAT)
              .option("sources", http.sources_option(source_configs(sources)))
              .option("slice_seconds", slice_seconds)
              .option("max_partitions", spark.sparkContext.defaultParallelism)
              .option("settle_seconds", settle_seconds))
    if until is not None:
        reader = reader.option("until", until)
    return reader.load()

# Instants in the reference SQL come out as UTC wall-clock timestamps.
ACCEPTED_RESPONSE_ROLLUPS_SQL = naive_utc(_accepted_response_rollups_sql, 'from_ts', 'to_ts')
ACCEPTED_RESPONSE_PERIOD_ROLLUPS_SQL = naive_utc(_accepted_response_period_rollups_sql, 'from_ts', 'to_ts')
REPEAT_POLLS_SQL = naive_utc(_repeat_polls_sql, 'first_fetched_at', 'last_fetched_at')
NAMED_SOURCE_ROLLUP_SQL = naive_utc(_named_source_rollup_sql, 'from_ts', 'to_ts')
TWO_TICKS_OF_NAMED_SOURCE_SQL = naive_utc(_two_ticks_of_named_source_sql, 'from_ts', 'to_ts')
SOURCE_FRESHNESS_SQL = naive_utc(_source_freshness_sql, 'last_fetched_at', 'last_usable_fetched_at')
