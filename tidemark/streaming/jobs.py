"""Streaming jobs over the fact feed, the metric samples and API responses.

Each ``start_*`` function builds and starts a streaming query and returns
it; each job function of (spark, tables_dir) runs the query until the input
is exhausted (``availableNow``) and returns the resulting table.  Every
query keeps its progress and state in a checkpoint folder under the shared
checkpoint location, so it can be stopped at any point and restarted
without losing or repeating a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.time import (MICROS_PER_SECOND, SECONDS_PER_DAY, epoch_utc_date, ntz_from_micros, utc_hour,
                                     wall_clock_bucket_micros)
from tidemark.operators.increments import MOSCOW, increments_from_extremes
from tidemark.plans import fleet, polling
from tidemark.plans.sqltext import naive_utc
from tidemark.session import spread, work_dir
from tidemark.streaming import sinks
from tidemark.streaming.sources import stream_table

AVAILABLE_NOW = {"availableNow": True}
EVERY_10_SECONDS = {"processingTime": "10 seconds"}


def _start(df: DataFrame, name: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
           trigger: dict, output_mode: str = "update") -> StreamingQuery:
    return (df.writeStream.queryName(name)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(on_batch)
            .start())


def run(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")


def _day(seconds):
    """The day number of epoch seconds, by which keyed tables are partitioned."""
    return F.floor(seconds / F.lit(SECONDS_PER_DAY))


def _keyed_aggregate(stream: DataFrame, keys, aggs, out: str, checkpoint: str, name: str,
                     trigger: dict, day) -> StreamingQuery:
    """Start an update-mode aggregation whose current rows land in a keyed table."""
    table = sinks.KeyedTable(stream.sparkSession, out, keys, day)
    agg = stream.groupBy(*keys).agg(*aggs)
    return _start(agg, name, checkpoint, table.write, trigger)


# ------------------------------------------------------------------ fact feed


def _period_start(period_seconds: int):
    return F.col("ts") - F.pmod(F.col("ts"), F.lit(period_seconds))


def start_period_rollup(facts: DataFrame, out: str, checkpoint: str, *, period_seconds: int = 3600,
                        trigger: dict = AVAILABLE_NOW, name: str = "period_rollup") -> StreamingQuery:
    """Per-group sums over half-open periods of a fact stream.

    Every fact counts however late it arrives: the state holds one row per
    period and group, which is the size of the result itself.
    """
    s = facts.where(F.col("ts").isNotNull()).withColumn("_p", _period_start(period_seconds))
    return _keyed_aggregate(s, ["_p", "group_name"],
                            [F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("facts")],
                            out, checkpoint, name, trigger, _day(F.col("_p")))


def read_period_rollup(spark: SparkSession, out: str, period_seconds: int = 3600) -> DataFrame:
    t = spark.read.parquet(out)
    return t.select(F.timestamp_seconds("_p").alias("period_start"),
                    F.timestamp_seconds(F.col("_p") + F.lit(period_seconds)).alias("period_end"),
                    "group_name", "cnt", "facts")


def stream_period_rollup(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly per-group sums maintained while reading the fact feed as a stream."""
    out = out or work_dir(spark, "stream_period_rollup")
    facts = stream_table(spark, tables_dir, "fact_feed", max_files_per_trigger)
    run(start_period_rollup(facts, f"{out}/table", f"{out}/checkpoint"))
    return read_period_rollup(spark, f"{out}/table")


def start_period_rollup_late_cut(facts: DataFrame, out: str, late_out: str, checkpoint: str, *,
                                 period_seconds: int = 3600, allowed_lateness_seconds: int = 3600,
                                 trigger: dict = AVAILABLE_NOW) -> tuple[StreamingQuery, StreamingQuery]:
    """Period sums that count a fact only if it arrived within the allowance.

    A fact is late when ``received_at >= period_end + allowance``; the rule
    depends only on the fact itself, so the result does not depend on how
    the stream is cut into micro-batches.  Late facts are appended to a
    side table by a second query with its own checkpoint.
    """
    s = facts.where(F.col("ts").isNotNull()).withColumn("_p", _period_start(period_seconds))
    deadline = F.timestamp_seconds(F.col("_p") + F.lit(period_seconds + allowed_lateness_seconds))
    s = s.withColumn("_late", F.col("received_at") >= deadline)
    counted = s.where(~F.col("_late")).drop("_late")
    late = s.where(F.col("_late")).drop("_late", "_p")
    q1 = _keyed_aggregate(counted, ["_p", "group_name"],
                          [F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("facts")],
                          out, f"{checkpoint}/counted", "period_rollup_counted", trigger, _day(F.col("_p")))
    log = sinks.BatchLog(facts.sparkSession, late_out)
    q2 = _start(late, "period_rollup_late", f"{checkpoint}/late", log.write, trigger, "append")
    return q1, q2


def stream_period_rollup_late_cut(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly sums with a one-hour lateness allowance; late facts to a side table."""
    out = out or work_dir(spark, "stream_period_rollup_late_cut")
    facts = stream_table(spark, tables_dir, "fact_feed", max_files_per_trigger)
    for q in start_period_rollup_late_cut(facts, f"{out}/table", f"{out}/late", f"{out}/checkpoint"):
        run(q)
    return read_period_rollup(spark, f"{out}/table")


def start_fact_dedupe(facts: DataFrame, out: str, checkpoint: str, *,
                      trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Distinct facts with their first arrival and copy count, kept by key."""
    return _keyed_aggregate(facts, ["source_id", "ts", "group_name", "cnt"],
                            [F.min("received_at").alias("received_at"),
                             F.count(F.lit(1)).alias("copies")],
                            out, checkpoint, "fact_dedupe", trigger, _day(F.col("ts")))


def stream_fact_dedupe(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Redelivered facts dropped from the fact stream, first arrival kept."""
    out = out or work_dir(spark, "stream_fact_dedupe")
    facts = stream_table(spark, tables_dir, "fact_feed", max_files_per_trigger)
    run(start_fact_dedupe(facts, f"{out}/table", f"{out}/checkpoint"))
    keys = ["source_id", "ts", "group_name", "cnt"]
    return spark.read.parquet(f"{out}/table").select(*keys, "received_at", "copies")


DAILY_KEYS = ["group_name", "day"]


def start_daily_rollup(facts: DataFrame, out: str, checkpoint: str, *,
                       trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Per group and UTC day: sum, facts, first and last ts, updated in place.

    The table is partitioned by day; each micro-batch rewrites only the days
    it touched, replacing the rows of the groups it updated.
    """
    s = facts.where(F.col("ts").isNotNull()).withColumn("day", epoch_utc_date(F.col("ts")))
    table = sinks.KeyedTable(facts.sparkSession, out, DAILY_KEYS, F.unix_date("day"))
    agg = s.groupBy(*DAILY_KEYS).agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("facts"),
                                     F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return _start(agg, "daily_rollup", checkpoint, table.write, trigger)


def read_daily_rollup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("group_name", "day", "cnt", "facts", "first_ts", "last_ts")


def stream_daily_rollup_upsert(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """A per-group daily rollup table maintained from the fact stream."""
    out = out or work_dir(spark, "stream_daily_rollup_upsert")
    facts = stream_table(spark, tables_dir, "fact_feed", max_files_per_trigger)
    run(start_daily_rollup(facts, f"{out}/table", f"{out}/checkpoint"))
    return read_daily_rollup(spark, f"{out}/table")


# ------------------------------------------------------------- metric samples

SERIES = ["group_name", "metric"]


def start_hourly_stats(samples: DataFrame, out: str, checkpoint: str, *,
                       trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Per series and UTC hour: counts, sum, min and max, updated in place."""
    s = samples.withColumn("hour_start", utc_hour("ts"))
    return _keyed_aggregate(s, [*SERIES, "hour_start"],
                            [F.count(F.lit(1)).alias("samples"), F.count("value").alias("non_null"),
                             F.sum("value").alias("sum_value"), F.min("value").alias("min_value"),
                             F.max("value").alias("max_value")],
                            out, checkpoint, "hourly_stats", trigger, _day(F.unix_seconds("hour_start")))


def stream_hourly_stats(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly series statistics maintained while reading the samples as a stream."""
    out = out or work_dir(spark, "stream_hourly_stats")
    samples = stream_table(spark, tables_dir, "metric_samples", max_files_per_trigger)
    run(start_hourly_stats(samples, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(
        *SERIES, "hour_start", "samples", "non_null", "sum_value", "min_value", "max_value")


def start_daily_min_max(samples: DataFrame, out: str, checkpoint: str, *, tz: str = MOSCOW,
                        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Per group and local day: min and max over all metrics, updated in place."""
    s = samples.withColumn("_day_us", wall_clock_bucket_micros("ts", "day", tz))
    return _keyed_aggregate(s, ["group_name", "_day_us"],
                            [F.min("value").alias("min_value"), F.max("value").alias("max_value")],
                            out, checkpoint, "daily_min_max", trigger, _day(F.col("_day_us") / MICROS_PER_SECOND))


def stream_daily_min_max(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily min and max per group in Moscow time, over the samples as a stream."""
    out = out or work_dir(spark, "stream_daily_min_max")
    samples = stream_table(spark, tables_dir, "metric_samples", max_files_per_trigger)
    run(start_daily_min_max(samples, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(
        "group_name", ntz_from_micros("_day_us").alias("day_date"), "min_value", "max_value")


def start_hourly_minima(samples: DataFrame, out: str, checkpoint: str, *, tz: str = MOSCOW,
                        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Per series and local hour, the minimum value, updated in place."""
    s = samples.withColumn("_hour_us", wall_clock_bucket_micros("ts", "hour", tz))
    return _keyed_aggregate(s, [*SERIES, "_hour_us"], [F.min("value").alias("first_value")],
                            out, checkpoint, "hourly_minima", trigger, _day(F.col("_hour_us") / MICROS_PER_SECOND))


def stream_hourly_increment(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Hour-over-hour change of every series' hourly minimum, kept over a stream.

    The stream maintains the hourly minima (late samples update the hour
    they belong to); increments between present hours are derived from
    that table, since a lag across rows is not a streaming operator.
    """
    out = out or work_dir(spark, "stream_hourly_increment")
    samples = stream_table(spark, tables_dir, "metric_samples", max_files_per_trigger)
    run(start_hourly_minima(samples, f"{out}/table", f"{out}/checkpoint"))
    minima = spark.read.parquet(f"{out}/table").select(
        *SERIES, ntz_from_micros("_hour_us").alias("hour_start"), "first_value")
    return increments_from_extremes(minima, keys=SERIES, bucket="hour_start")


def _top_k_state(k: int):
    """The per-series state function of the streaming top-k.

    Built in a closure so it travels to the Python workers by value.  The
    state holds at most ``k`` (ts, value) pairs; each incoming chunk is
    folded into it, so a series of any size needs ``k`` rows of memory plus
    one chunk.  NULL values rank first, then higher values, then earlier ts.
    """
    import pandas as pd

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        return (pdf.sort_values(["value_null", "value", "ts_us"], ascending=[False, False, True],
                                kind="mergesort")
                .head(k))

    def fn(key, chunks, state):
        cols = ["ts_us", "value", "value_null"]
        if state.exists:
            ts, vals, nulls = state.get
            top = pd.DataFrame({"ts_us": list(ts), "value": list(vals), "value_null": list(nulls)})
        else:
            top = pd.DataFrame({c: pd.Series(dtype=t) for c, t in
                                zip(cols, ["int64", "int64", "bool"])})
        for chunk in chunks:
            top = rank(pd.concat([top, chunk[cols]], ignore_index=True))
        state.update((top["ts_us"].tolist(), top["value"].tolist(), top["value_null"].tolist()))
        yield pd.DataFrame({"group_name": [key[0]] * len(top), "metric": [key[1]] * len(top),
                            "ts_us": top["ts_us"].astype("int64"), "value": top["value"].astype("int64"),
                            "value_null": top["value_null"].astype("bool")})

    return fn


def _partial_top_k(k: int):
    """Per input partition, the top ``k`` rows of each series (a map-side pre-selection).

    Built in a closure so it travels to the Python workers by value.
    """
    def fn(batches):
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            ranked = pdf.sort_values(["value_null", "value", "ts_us"], ascending=[False, False, True],
                                     kind="mergesort")
            yield ranked.groupby(["group_name", "metric"], sort=False, dropna=False).head(k)

    return fn


TOP_ROWS = "group_name string, metric string, ts_us long, value long, value_null boolean"


def start_top_values(samples: DataFrame, out: str, checkpoint: str, *, k: int = 3,
                     trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """The current top ``k`` samples of every series, kept as streaming state.

    Each input partition first keeps only its own top ``k`` rows per series,
    so a series holding a large share of a micro-batch sends at most ``k``
    rows per partition to the stateful step.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    s = samples.select(*SERIES, F.unix_micros("ts").alias("ts_us"),
                       F.coalesce("value", F.lit(0).cast("long")).alias("value"),
                       F.col("value").isNull().alias("value_null"))
    s = s.mapInPandas(_partial_top_k(k), TOP_ROWS)
    top = s.groupBy(*SERIES).applyInPandasWithState(
        _top_k_state(k),
        outputStructType=TOP_ROWS,
        stateStructType="ts array<long>, value array<long>, value_null array<boolean>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout)
    # A series has no day of its own; its few rows lie in one of some equal shares.
    table = sinks.KeyedTable(samples.sparkSession, out, SERIES, F.pmod(F.hash(*SERIES), F.lit(16)))
    return _start(top, "top_values", checkpoint, table.write, trigger)


def stream_top_values(spark: SparkSession, tables_dir: str, *, k: int = 3, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Top three samples of every series, kept while reading the samples as a stream."""
    out = out or work_dir(spark, "stream_top_values")
    samples = stream_table(spark, tables_dir, "metric_samples", max_files_per_trigger)
    run(start_top_values(samples, f"{out}/table", f"{out}/checkpoint", k=k))
    t = spark.read.parquet(f"{out}/table")
    return t.select(*SERIES, F.timestamp_micros("ts_us").alias("ts"),
                    F.when(~F.col("value_null"), F.col("value")).alias("value"))


def start_cpu_alerts(samples: DataFrame, out: str, checkpoint: str, *,
                     trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Alerts of overloaded processors, corrected as samples arrive in any order.

    The stream keeps the highest reading of every host and instant in a table.
    The alerts of the hosts that a micro-batch touches are then found anew from
    their readings and replace the stored ones.  A host without alerts keeps one
    row without a time, so that alerts which a late sample removes are replaced too.
    """
    spark = samples.sparkSession
    share = F.pmod(F.hash("group_name"), F.lit(64))
    readings = sinks.KeyedTable(spark, f"{out}/readings", ["group_name", "ts"], share)
    alerts = sinks.KeyedTable(spark, f"{out}/alerts", ["group_name"], share, files=1)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with sinks.staged(batch) as new:
            readings.write(new, batch_id)
            hosts = new.select("group_name").distinct()
            found = fleet.load_alerts(readings.read().join(hosts, "group_name", "left_semi"))
            alerts.write(hosts.join(found, "group_name", "left"), batch_id)

    cpu = fleet.clocked(samples).where("metric = 'cpu'").groupBy("group_name", "ts").agg(F.max("value").alias("value"))
    return _start(cpu, "cpu_alerts", checkpoint, on_batch, trigger)


def stream_cpu_alerts(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """When every host's processor was overloaded, kept while reading the samples as a stream."""
    out = out or work_dir(spark, "stream_cpu_alerts")
    samples = stream_table(spark, tables_dir, "metric_samples", max_files_per_trigger)
    run(start_cpu_alerts(samples, out, f"{out}/checkpoint"))
    return (spark.read.parquet(f"{out}/alerts").where("opened_at IS NOT NULL")
            .select("group_name", "opened_at", "closed_at", "peak"))


# -------------------------------------------------------------- API responses


def start_micro_batch_rollup(responses: DataFrame, out: str, checkpoint: str, *,
                             trigger: dict = EVERY_10_SECONDS) -> StreamingQuery:
    """The polling loop as a stream: each response's valid rollups, exactly once.

    Each micro-batch rolls up only its own responses (no state carries over)
    into a small per-response summary staged in the shared folder for as long as
    the batch takes, then appends accepted rows, rejected rollups, failed responses
    and per-response counts, each into the batch's own folder; a replayed
    batch overwrites its folders, so nothing is written twice.
    """
    spark = responses.sparkSession
    accepted_log = sinks.BatchLog(spark, f"{out}/rollups")
    rejected_log = sinks.BatchLog(spark, f"{out}/rejected")
    failed_log = sinks.BatchLog(spark, f"{out}/quarantine")
    counts_log = sinks.BatchLog(spark, f"{out}/run_counts")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with sinks.staged(polling.summary(polling.parse(spread(batch)))) as summary:
            rollups = polling.summary_rollups(summary)
            accepted_log.write(polling.sink_rows(rollups), batch_id)
            rejected_log.write(polling.rejected_rollups(rollups), batch_id)
            failed_log.write(polling.summary_quarantine(summary), batch_id)
            counts_log.write(polling.summary_run_counts(summary), batch_id)

    return _start(responses, "micro_batch_rollup", checkpoint, on_batch, trigger, "append")


def stream_micro_batch_rollup(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                              trigger: dict = AVAILABLE_NOW,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Read API responses as a stream and append each response's valid rollups once."""
    out = out or work_dir(spark, "stream_micro_batch_rollup")
    responses = stream_table(spark, tables_dir, "api_responses", max_files_per_trigger)
    run(start_micro_batch_rollup(responses, out, f"{out}/checkpoint", trigger=trigger))
    schema = "response_id long, source_id long, group_name string, cnt int, from_ts timestamp, to_ts timestamp"
    return sinks.BatchLog(spark, f"{out}/rollups").read(schema).select(
        "response_id", "source_id", "group_name", "cnt", "from_ts", "to_ts")


def start_payload_facts(responses: DataFrame, out: str, checkpoint: str, *,
                        trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Parsed facts of each response appended once; failed responses quarantined."""
    spark = responses.sparkSession
    facts_log = sinks.BatchLog(spark, f"{out}/facts")
    failed_log = sinks.BatchLog(spark, f"{out}/quarantine")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rel = polling.parse(spread(batch)).cache()
        try:
            facts_log.write(polling.facts(rel).select(
                "response_id", "pos", "source_id", "ts", "group_name", "cnt"), batch_id)
            failed_log.write(polling.quarantined(rel), batch_id)
        finally:
            rel.unpersist()

    return _start(responses, "payload_facts", checkpoint, on_batch, trigger, "append")


def stream_payload_facts(spark: SparkSession, tables_dir: str, *, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Read API responses as a stream and append their parsed facts, each once."""
    out = out or work_dir(spark, "stream_payload_facts")
    responses = stream_table(spark, tables_dir, "api_responses", max_files_per_trigger)
    run(start_payload_facts(responses, out, f"{out}/checkpoint"))
    schema = "response_id long, pos int, source_id long, ts long, group_name string, cnt long"
    return sinks.BatchLog(spark, f"{out}/facts").read(schema).select(
        "response_id", "pos", "source_id", "ts", "group_name", "cnt")


# Reference SQL (DuckDB) for the final state of the streams above; the other
# streams end in the same tables as their batch forms.

_hourly_rollup_sql = """
SELECT to_timestamp(p) AS period_start, to_timestamp(p + 3600) AS period_end, group_name,
       CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS facts
FROM (SELECT *, CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS p FROM fact_feed WHERE ts IS NOT NULL)
GROUP BY p, group_name
"""

_hourly_rollup_with_late_cut_sql = """
SELECT to_timestamp(p) AS period_start, to_timestamp(p + 3600) AS period_end, group_name,
       CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS facts
FROM (SELECT *, CAST(floor(ts / 3600.0) AS BIGINT) * 3600 AS p FROM fact_feed WHERE ts IS NOT NULL)
WHERE received_at < to_timestamp(p + 7200)
GROUP BY p, group_name
"""

DAILY_FACT_ROLLUP_SQL = """
SELECT group_name, CAST(timezone('UTC', to_timestamp(floor(ts / 86400.0) * 86400)) AS DATE) AS day,
       CAST(sum(cnt) AS BIGINT) AS cnt, count(*) AS facts, min(ts) AS first_ts, max(ts) AS last_ts
FROM fact_feed WHERE ts IS NOT NULL GROUP BY 1, 2
"""

_top_values_whole_table_sql = """
SELECT group_name, metric, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY group_name, metric
                               ORDER BY value DESC NULLS FIRST, ts) AS rn
  FROM metric_samples
) WHERE rn <= 3
"""

# Instants in the reference SQL come out as UTC wall-clock timestamps.
HOURLY_ROLLUP_SQL = naive_utc(_hourly_rollup_sql, 'period_start', 'period_end')
HOURLY_ROLLUP_WITH_LATE_CUT_SQL = naive_utc(_hourly_rollup_with_late_cut_sql, 'period_start', 'period_end')
TOP_VALUES_WHOLE_TABLE_SQL = naive_utc(_top_values_whole_table_sql, 'ts')
