"""The polling iteration over recorded API responses.

One iteration fetches a source for a requested period, sums each group's
facts inside that period and appends the valid rollups to the rollup table.
Here every recorded response is one iteration.  Bodies are parsed once on
the executors into a *parsed* relation with one row per array element (or
one row for a response without elements); facts, rollups, quarantine rows
and per-response counts all derive from it, so a job that needs several of
them caches that relation instead of parsing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import in_open_period
from tidemark.functions.time import epoch_to_instant
from tidemark.operators.constraints import rollup_violation, stored_rollup_violation
from tidemark.sources import payloads

PERIOD_KEYS = ("source_id", "requested_from", "requested_to")
RESPONSE_KEYS = ("response_id", "source_id", "requested_from", "requested_to", "fetched_at", "http_status")


def parse(responses: DataFrame) -> DataFrame:
    """The parsed relation of a set of responses.

    Columns: the response keys, ``reason`` (NULL when usable),
    ``rows_fetched`` (array length, 0 unless usable), ``pos`` (NULL for the
    single row of a response without elements), ``is_fact`` (the element is
    a JSON object) and the typed ``ts``, ``group_name`` and ``cnt``.
    """
    c = payloads.classify(responses)
    x = c.select(*RESPONSE_KEYS, "reason", payloads.element_count().alias("rows_fetched"),
                 F.posexplode_outer("elements").alias("pos", "_el"))
    el = F.col("_el")
    is_fact = F.coalesce(el.isNotNull() & F.schema_of_variant(el).startswith("OBJECT"), F.lit(False))
    return (x.withColumn("is_fact", is_fact)
            .select(*RESPONSE_KEYS, "reason", "rows_fetched", F.col("pos").cast("int").alias("pos"),
                    "is_fact",
                    F.when(F.col("is_fact"), payloads.typed_integer(el, "ts")).alias("ts"),
                    F.when(F.col("is_fact"), payloads.typed_string(el, "group_name")).alias("group_name"),
                    F.when(F.col("is_fact"), payloads.typed_integer(el, "cnt")).alias("cnt")))


def facts(parsed: DataFrame) -> DataFrame:
    """Facts of every usable response, with the response's keys and period."""
    return parsed.where(F.col("is_fact")).select(
        "response_id", "pos", "source_id", "requested_from", "requested_to", "fetched_at",
        "ts", "group_name", "cnt")


def kept_facts(parsed: DataFrame) -> DataFrame:
    """Facts inside their response's requested period; NULL ``ts`` dropped."""
    return facts(parsed).where(in_open_period("ts", "requested_from", "requested_to"))


def rollups(parsed: DataFrame) -> DataFrame:
    """One rollup per (response, group) with observed bounds, before sink rules.

    Columns: ``response_id, source_id, group_name, cnt`` (64-bit) and
    ``from_ts, to_ts`` as epoch seconds.
    """
    return (kept_facts(parsed)
            .groupBy("response_id", "source_id", "group_name")
            .agg(F.sum("cnt").alias("cnt"), F.min("ts").alias("from_ts"), F.max("ts").alias("to_ts")))


def sink_rows(rollup_rows: DataFrame, require_bounds: bool = False) -> DataFrame:
    """Rollups that pass the sink rules, in the appended shape.

    ``cnt`` narrowed to 32 bits and bounds converted to instants.
    """
    violation = stored_rollup_violation() if require_bounds else rollup_violation()
    return (rollup_rows.where(violation.isNull())
            .select("response_id", "source_id", "group_name",
                    F.col("cnt").cast("int").alias("cnt"),
                    epoch_to_instant("from_ts").alias("from_ts"),
                    epoch_to_instant("to_ts").alias("to_ts")))


def rejected_rollups(rollup_rows: DataFrame, require_bounds: bool = False) -> DataFrame:
    """Rollups the sink would reject, with the first failing rule."""
    return (rollup_rows.withColumn("reason", stored_rollup_violation() if require_bounds else rollup_violation())
            .where(F.col("reason").isNotNull())
            .select("response_id", "group_name", "cnt", "reason"))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Responses that yield no facts, with the reason (one row each)."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("response_id", "source_id", "http_status", "reason"))


def run_counts(parsed: DataFrame) -> DataFrame:
    """Per response: elements fetched, groups rolled up, rows written, a flag.

    Element rows that are not facts inside the period are kept under a
    separate key, so a response without facts still gets its row.
    """
    in_period = F.col("is_fact") & F.coalesce(
        in_open_period("ts", "requested_from", "requested_to"), F.lit(False))
    per_group = (parsed.withColumn("_fact", in_period)
                 .groupBy("response_id", "_fact", F.when(F.col("_fact"), F.col("group_name")).alias("_g"))
                 .agg(F.max("rows_fetched").alias("rows_fetched"),
                      F.sum(F.when(F.col("_fact"), F.col("cnt"))).alias("cnt")))
    ok = rollup_violation("_g", "cnt").isNull()
    return (per_group.groupBy("response_id")
            .agg(F.max("rows_fetched").alias("rows_fetched"),
                 F.count(F.when(F.col("_fact"), True)).alias("groups"),
                 F.count(F.when(F.col("_fact") & ok, True)).alias("rows_written"))
            .withColumn("written", F.col("rows_written") > 0))


def latest_usable(responses: DataFrame) -> DataFrame:
    """Per (source, requested period) the usable response fetched last.

    Ties on ``fetched_at`` go to the higher ``response_id``; NULL bounds
    compare equal.  Every response takes part, ordered first by whether it
    is usable, so a period whose fetches all failed picks a failed one
    whose ``elements`` are NULL and yields no facts.  Ranking instead of
    filtering keeps the parse in one place in the plan, and ``max_by``
    combines partially before the shuffle, so repeat polls of one period
    collapse on the map side.
    """
    c = payloads.classify(responses)
    order = F.struct(F.col("reason").isNull().alias("usable"), "fetched_at", "response_id")
    picked = (c.groupBy(*PERIOD_KEYS)
              .agg(F.max_by(F.struct("response_id", "elements"), order).alias("_pick")))
    return picked.select(*PERIOD_KEYS, F.col("_pick.response_id").alias("response_id"),
                         F.col("_pick.elements").alias("elements"))


def response_totals(parsed: DataFrame) -> DataFrame:
    """The group totals of every usable response, over its facts in the requested period.

    Rows that are no such facts form one more row (``is_fact`` false), so a
    response without facts is there too.  A response's rows lie together, so
    they are summed up before anything is shuffled.
    """
    counts = F.col("is_fact") & F.coalesce(in_open_period("ts", "requested_from", "requested_to"), F.lit(False))
    return (parsed.where(F.col("reason").isNull()).withColumn("is_fact", counts)
            .groupBy("response_id", *PERIOD_KEYS, "fetched_at", "is_fact",
                     F.when(F.col("is_fact"), F.col("group_name")).alias("group_name"))
            .agg(F.sum(F.when(F.col("is_fact"), F.col("cnt"))).alias("cnt"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def latest_rollups(parsed: DataFrame) -> DataFrame:
    """Rollups of the latest usable fetch of each source and requested period.

    Ties on ``fetched_at`` go to the higher ``response_id``; NULL bounds compare
    equal.
    """
    latest = F.max(F.struct("fetched_at", "response_id")).over(Window.partitionBy(*PERIOD_KEYS))
    return (response_totals(parsed).withColumn("latest", latest)
            .where("is_fact AND latest.response_id = response_id").drop("latest"))


def fetch_summary(parsed: DataFrame, sources: DataFrame) -> DataFrame:
    """Per configured source: outcomes, facts, facts outside the period, repeats."""
    fact = F.col("is_fact")
    outside = fact & F.col("ts").isNotNull() & ~in_open_period("ts", "requested_from", "requested_to")
    per_response = parsed.groupBy("response_id", "source_id", "requested_from", "requested_to", "reason").agg(
        F.count(F.when(fact, True)).alias("facts"),
        F.count(F.when(outside, True)).alias("facts_outside"),
        F.count(F.when(fact & F.col("ts").isNull(), True)).alias("null_ts"))

    def n_reason(r):
        return F.count(F.when(F.col("reason") == r, True))

    per_source = per_response.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("reason").isNull(), True)).alias("usable"),
        n_reason(payloads.TIMEOUT).alias("timeouts"),
        n_reason(payloads.HTTP_ERROR).alias("http_errors"),
        n_reason(payloads.UNPARSABLE).alias("unparsable"),
        n_reason(payloads.NOT_ARRAY).alias("not_array"),
        F.sum("facts").alias("facts"),
        F.sum("facts_outside").alias("facts_outside"),
        F.sum("null_ts").alias("null_ts"),
        F.count_distinct(F.struct("requested_from", "requested_to")).alias("_periods"))
    counts = ["responses", "usable", "timeouts", "http_errors", "unparsable", "not_array",
              "facts", "facts_outside", "null_ts"]
    out = sources.select("source_id", "source_name").join(per_source, on="source_id", how="left")
    return out.select(
        "source_id", "source_name",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in counts],
        F.coalesce(F.col("responses") - F.col("_periods"), F.lit(0)).cast("long").alias("repeat_fetches"))


def repeat_polls(responses: DataFrame) -> DataFrame:
    """Source periods fetched more than once, with usable and distinct bodies.

    Bodies are compared through a pair of hashes, so the aggregation moves
    16 bytes per response rather than the body.
    """
    c = payloads.classify(responses)
    return (c.groupBy(*PERIOD_KEYS)
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count(F.when(F.col("reason").isNull(), True)).alias("usable_fetches"),
                 F.count_distinct(F.xxhash64("body"), F.sha2("body", 256)).alias("distinct_bodies"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("fetches") > 1))


def freshness(parsed: DataFrame, sources: DataFrame) -> DataFrame:
    """Per configured source: how recent its fetches and facts are.

    ``last_fetched_at`` is the latest fetch of any outcome and
    ``last_usable_fetched_at`` the latest usable one; ``last_fact_ts`` is the
    latest fact time in any usable body and ``fact_lag_seconds`` the whole
    seconds from it to the latest usable fetch.  ``failed_since_usable``
    counts the fetches after the latest usable one (all fetches when none
    was usable): a source that keeps failing shows a growing count.
    """
    from tidemark.session import checkpoint_dir

    checkpoint_dir(parsed.sparkSession)
    # One row per response, read twice below: checkpointed so bodies are
    # parsed once and the lineage to them is cut.
    per_response = (parsed.groupBy("response_id", "source_id", "fetched_at", "reason")
                    .agg(F.max(F.when(F.col("is_fact"), F.col("ts"))).alias("_max_ts"))
                    .checkpoint(eager=True))
    usable = F.col("reason").isNull()
    per_source = per_response.groupBy("source_id").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(F.when(usable, F.col("fetched_at"))).alias("last_usable_fetched_at"),
        F.max("_max_ts").alias("last_fact_ts"))
    # One row per source: joining it back lets each fetch be compared with
    # its source's latest usable fetch without a window over the source.
    tail = (per_response.join(per_source.select("source_id", "last_usable_fetched_at"), on="source_id")
            .groupBy("source_id")
            .agg(F.count(F.when(F.col("last_usable_fetched_at").isNull()
                                | (F.col("fetched_at") > F.col("last_usable_fetched_at")), True))
                 .alias("failed_since_usable")))
    lag = F.floor((F.unix_micros("last_usable_fetched_at") - F.col("last_fact_ts") * 1_000_000) / 1_000_000)
    return (sources.select("source_id", "source_name")
            .join(per_source, on="source_id", how="left")
            .join(tail, on="source_id", how="left")
            .select("source_id", "source_name", "last_fetched_at", "last_usable_fetched_at", "last_fact_ts",
                    lag.cast("long").alias("fact_lag_seconds"),
                    F.coalesce("failed_since_usable", F.lit(0)).cast("long").alias("failed_since_usable")))


SUMMARY_KEYS = ("response_id", "source_id", "requested_from", "requested_to", "http_status", "reason",
                "rows_fetched")


def summary(parsed: DataFrame) -> DataFrame:
    """Per response and group, the rollup of its facts in period; one row for a response without.

    This small relation carries everything the polling iteration writes:
    rollups (rows with ``is_fact``), the quarantine of failed responses
    (rows with a ``reason``) and per-response counts.  Materializing it
    once lets all three be written from one parse of the bodies without
    keeping the parsed bodies themselves.
    """
    fact = F.col("is_fact") & F.coalesce(in_open_period("ts", "requested_from", "requested_to"), F.lit(False))
    return (parsed.withColumn("_fact", fact)
            .groupBy(*SUMMARY_KEYS, F.col("_fact").alias("is_fact"),
                     F.when(F.col("_fact"), F.col("group_name")).alias("group_name"))
            .agg(F.sum(F.when(F.col("_fact"), F.col("cnt"))).alias("cnt"),
                 F.min(F.when(F.col("_fact"), F.col("ts"))).alias("from_ts"),
                 F.max(F.when(F.col("_fact"), F.col("ts"))).alias("to_ts")))


def summary_rollups(s: DataFrame, period_bounds: bool = False) -> DataFrame:
    """The rollups of a summary, labelled with observed or requested bounds."""
    rows = s.where(F.col("is_fact"))
    if period_bounds:
        return rows.select("response_id", "source_id", "group_name", "cnt",
                           F.col("requested_from").alias("from_ts"), F.col("requested_to").alias("to_ts"))
    return rows.select("response_id", "source_id", "group_name", "cnt", "from_ts", "to_ts")


def summary_quarantine(s: DataFrame) -> DataFrame:
    """The failed responses of a summary, with the reason."""
    return s.where(F.col("reason").isNotNull()).select("response_id", "source_id", "http_status", "reason")


def summary_run_counts(s: DataFrame, period_bounds: bool = False) -> DataFrame:
    """Per-response counts from a summary; with requested bounds, an open period writes nothing."""
    ok = rollup_violation().isNull()
    if period_bounds:
        ok = ok & F.col("requested_from").isNotNull() & F.col("requested_to").isNotNull()
    return (s.groupBy("response_id")
            .agg(F.max("rows_fetched").alias("rows_fetched"),
                 F.count(F.when(F.col("is_fact"), True)).alias("groups"),
                 F.count(F.when(F.col("is_fact") & ok, True)).alias("rows_written"))
            .withColumn("written", F.col("rows_written") > 0))
