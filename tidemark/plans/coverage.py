"""What the stored API responses say together: history, gaps, changes and fields.

The polling jobs treat each response on its own.  These jobs weigh all
responses of a source against each other, where their periods repeat, overlap
or leave stretches out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import in_open_period
from tidemark.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_utc_date
from tidemark.operators import intervals
from tidemark.operators.order import previous_row
from tidemark.plans import polling
from tidemark.plans.ingest import RESPONSE_FACTS_SQL, parsed, responses
from tidemark.plans.sqltext import naive_utc
from tidemark.session import checkpoint_dir, work_dir
from tidemark.sinks import tables
from tidemark.sources import payloads
from tidemark.sources.tables import api_sources


def decided_facts(usable: DataFrame) -> DataFrame:
    """The facts of the parsed usable responses whose own response decides their moment.

    Of a source's responses that ask for a moment, one decides it: those with
    both bounds first, as a source may cut an open request short, then the one
    fetched last, then the highest id.
    """
    start, end = intervals.bounded("requested_from", "requested_to")
    closed = F.col("requested_from").isNotNull() & F.col("requested_to").isNotNull()
    periods = (usable.groupBy("source_id", start.alias("start"), end.alias("end"))
               .agg(F.max(F.struct(closed.alias("closed"), "fetched_at", "response_id")).alias("rank")))
    # Who decides can change only where a period starts or ends.
    moments = periods.select("source_id", F.explode(F.array("start", "end")).alias("ts")).distinct()
    decided = intervals.covering(moments, periods, ["source_id"], "ts", "start", "end", largest=["rank"])
    facts = (usable.where(F.col("is_fact") & in_open_period("ts", "requested_from", "requested_to"))
             .select("source_id", "response_id", "ts", "group_name", "cnt"))
    return intervals.latest_mark(
        facts, decided.select("source_id", "ts", F.col("rank.response_id").alias("deciding")),
        ["source_id"], "ts", "deciding", bucket=SECONDS_PER_HOUR).where("response_id = deciding").drop("deciding")


def source_history_rebuild(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Write every source's daily group totals, each moment taken from a single response.

    Polls of the same or of overlapping periods therefore never count twice.
    Bodies are parsed once into a table of facts that the steps after it read.
    """
    out = out or work_dir(spark, "source_history_rebuild")
    usable = parsed(spark, tables_dir).where(F.col("reason").isNull()).select(
        "source_id", "response_id", "requested_from", "requested_to", "fetched_at",
        "is_fact", "ts", "group_name", "cnt")
    tables.overwrite(usable, f"{out}/facts")
    totals = (decided_facts(tables.read(spark, f"{out}/facts"))
              .groupBy("source_id", epoch_utc_date("ts").alias("day"), "group_name")
              .agg(F.sum("cnt").alias("cnt"), F.count(F.lit(1)).alias("facts")))
    tables.overwrite(totals, f"{out}/totals")
    return tables.read(spark, f"{out}/totals")


def backfill_plan(sources: DataFrame, fetches: DataFrame) -> DataFrame:
    """The stretches of each source's configured period that no usable fetch covers.

    ``fetches`` has ``source_id``, ``start`` and ``end`` (epoch seconds, start
    before end), ``fetched_at`` and ``usable``.  Each stretch carries the number
    of failed fetches that asked for any second of it, and the latest of them.
    """
    start, end = intervals.bounded("from_ts", "to_ts")
    wanted = sources.select("source_id", start.alias("start"), end.alias("end"))
    gaps = intervals.uncovered(wanted, fetches.where("usable"), ["source_id"], "start", "end",
                               bucket=SECONDS_PER_DAY).checkpoint(eager=True)
    failed = fetches.where("NOT usable").select(
        "source_id", "start", "end", F.lit(1).alias("failed"), F.col("fetched_at").alias("last_failed"))
    # A failed fetch meets a gap by starting in it, or by holding its start and starting before.
    starting = (intervals.latest_mark(failed, gaps.select("source_id", "start", F.struct("start", "end").alias("gap")),
                                      ["source_id"], "start", "gap", bucket=SECONDS_PER_DAY)
                .where("start < gap.end").select("source_id", F.col("gap.start").alias("start"), "failed", "last_failed"))
    holding = intervals.covering(gaps.select("source_id", "start"), failed.withColumn("start", F.col("start") + 1),
                                 ["source_id"], "start", "start", "end", largest=["last_failed"], total=["failed"])
    met = (starting.unionByName(holding).groupBy("source_id", "start")
           .agg(F.sum("failed").alias("failed_fetches"), F.max("last_failed").alias("last_failed_at")))
    return (sources.select("source_id", "source_name").join(gaps, "source_id").join(met, ["source_id", "start"], "left")
            .select("source_id", "source_name", intervals.unbounded(F.col("start")).alias("gap_from"),
                    intervals.unbounded(F.col("end")).alias("gap_to"), "failed_fetches", "last_failed_at"))


def source_backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is still missing of every configured period, to be fetched again.

    Requests without both bounds don't count as coverage, as a source may cut
    them short.
    """
    checkpoint_dir(spark)
    asked = responses(spark, tables_dir).where(F.col("requested_from") < F.col("requested_to"))
    fetches = payloads.classify(asked).select(
        "source_id", F.col("requested_from").alias("start"), F.col("requested_to").alias("end"), "fetched_at",
        F.col("reason").isNull().alias("usable")).checkpoint(eager=True)
    return backfill_plan(api_sources(spark, tables_dir), fetches)


def change_feed(totals: DataFrame) -> DataFrame:
    """Inserted, updated and deleted group totals between successive fetches of a period.

    ``totals`` has the period keys, ``response_id`` and ``fetched_at``, and one
    row per group (``is_fact``) with its ``cnt``; a response without facts has
    one row that is none.  Each total is set against that of the same group in
    the fetch after it, without a join of the two fetches.
    """
    fetch = F.struct("fetched_at", "response_id")
    fetches = totals.select(*polling.PERIOD_KEYS, "fetched_at", fetch.alias("fetch")).distinct()
    # Read backwards, the previous row is the fetch that follows.
    following = (previous_row(fetches, polling.PERIOD_KEYS, "fetched_at", "fetch", SECONDS_PER_DAY, "next", descending=True)
                 .select(F.col("fetch.response_id").alias("response_id"), "next"))
    groups = totals.where("is_fact").select(
        *polling.PERIOD_KEYS, "response_id", fetch.alias("fetch"), "group_name", F.struct("cnt").alias("total"))
    none = F.lit(None).cast("struct<cnt:bigint>")
    sides = groups.select(*polling.PERIOD_KEYS, "fetch", "group_name", F.col("total").alias("new"), none.alias("old")).union(
        groups.join(following, "response_id").where("next IS NOT NULL")
        .select(*polling.PERIOD_KEYS, "next", "group_name", none, "total"))
    both = sides.groupBy(*polling.PERIOD_KEYS, "fetch", "group_name").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~F.col("new.cnt").eqNullSafe(F.col("old.cnt")), "update"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "fetch.response_id", *polling.PERIOD_KEYS, "fetch.fetched_at", "group_name", "change",
        F.col("old.cnt").alias("previous_cnt"), F.col("new.cnt").alias("cnt"))


def source_change_feed(spark: SparkSession, tables_dir: str, *, out: str | None = None) -> DataFrame:
    """Write how the group totals of every requested period changed from fetch to fetch."""
    out = out or work_dir(spark, "source_change_feed")
    totals = polling.response_totals(parsed(spark, tables_dir)).drop("first_ts", "last_ts")
    tables.overwrite(totals, f"{out}/totals")
    tables.overwrite(change_feed(tables.read(spark, f"{out}/totals")), f"{out}/changes")
    return tables.read(spark, f"{out}/changes")


def json_type(value: Column) -> Column:
    """The JSON type of a variant; numbers with a fraction or exponent are decimal.

    Integers beyond 64 bits are kept as decimals of at least 19 digits.
    """
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "string")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when((kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer").otherwise("decimal"))


def source_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the fields of its elements, their types, and when each was seen.

    Elements of the same make, that is with the same fields and types, are
    counted first; there are few makes, whatever the number of elements.  A
    field that some make of its source lacks has the type ``absent`` there.
    """
    checkpoint_dir(spark)
    elements = payloads.classify(responses(spark, tables_dir)).select(
        "source_id", "fetched_at", F.explode("elements").alias("element"))
    fields = F.map_entries(F.variant_get("element", "$", "map<string,variant>"))
    makes = (elements.where(F.schema_of_variant("element").startswith("OBJECT"))
             .select("source_id", "fetched_at", F.array_sort(F.transform(
                 fields, lambda e: F.struct(e["key"].alias("field"), json_type(e["value"]).alias("type")))).alias("fields"))
             .groupBy("source_id", "fields").agg(
                 F.count(F.lit(1)).alias("elements"), F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen")).checkpoint(eager=True))
    seen = makes.select("*", F.explode("fields").alias("f")).select("source_id", "f.*", "elements", "first_seen", "last_seen")
    absent = (makes.join(seen.select("source_id", "field").distinct(), "source_id")
              .where("NOT exists(fields, f -> f.field = field)")
              .select("source_id", "field", F.lit("absent").alias("type"), "elements", "first_seen", "last_seen"))
    return seen.unionByName(absent).groupBy("source_id", "field", "type").agg(
        F.sum("elements").alias("elements"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


# Reference SQL (DuckDB) for the jobs above.

DECIDED_DAILY_TOTALS_SQL = RESPONSE_FACTS_SQL + """
, ranked AS (
  SELECT *, (requested_from IS NOT NULL AND requested_to IS NOT NULL) AS closed FROM r WHERE reason IS NULL
)
SELECT f.source_id, CAST(timezone('UTC', to_timestamp(f.ts)) AS DATE) AS day, f.group_name,
       CAST(sum(f.cnt) AS BIGINT) AS cnt, count(*) AS facts
FROM kept f JOIN ranked mine ON mine.response_id = f.response_id
WHERE NOT EXISTS (
  SELECT 1 FROM ranked o WHERE o.source_id = f.source_id
   AND (o.requested_from IS NULL OR f.ts >= o.requested_from) AND (o.requested_to IS NULL OR f.ts < o.requested_to)
   AND (o.closed, o.fetched_at, o.response_id) > (mine.closed, mine.fetched_at, mine.response_id))
GROUP BY 1, 2, 3
"""

_backfill_plan_sql = RESPONSE_FACTS_SQL + """
, asked AS (SELECT * FROM r WHERE requested_from < requested_to)
, ends AS (
  SELECT source_id, from_ts AS t FROM api_sources UNION SELECT source_id, to_ts FROM api_sources
  UNION SELECT source_id, requested_from FROM asked WHERE reason IS NULL
  UNION SELECT source_id, requested_to FROM asked WHERE reason IS NULL
  UNION SELECT source_id, CAST(-1e15 AS BIGINT) FROM api_sources UNION SELECT source_id, CAST(1e15 AS BIGINT) FROM api_sources
), pieces AS (
  SELECT source_id, t AS a, lead(t) OVER (PARTITION BY source_id ORDER BY t) AS b FROM ends WHERE t IS NOT NULL
), free AS (
  SELECT p.* FROM pieces p JOIN api_sources s ON s.source_id = p.source_id
  WHERE b IS NOT NULL AND (s.from_ts IS NULL OR a >= s.from_ts) AND (s.to_ts IS NULL OR b <= s.to_ts)
    AND NOT EXISTS (SELECT 1 FROM asked u WHERE u.source_id = p.source_id AND u.reason IS NULL
                    AND u.requested_from <= p.a AND u.requested_to >= p.b)
), marked AS (
  SELECT *, CASE WHEN lag(b) OVER w = a THEN 0 ELSE 1 END AS fresh FROM free WINDOW w AS (PARTITION BY source_id ORDER BY a)
), numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY source_id ORDER BY a) AS n FROM marked
), gaps AS (SELECT source_id, min(a) AS a, max(b) AS b FROM numbered GROUP BY source_id, n)
SELECT g.source_id, s.source_name, nullif(g.a, CAST(-1e15 AS BIGINT)) AS gap_from, nullif(g.b, CAST(1e15 AS BIGINT)) AS gap_to,
       count(x.response_id) AS failed_fetches, max(x.fetched_at) AS last_failed_at
FROM gaps g JOIN api_sources s ON s.source_id = g.source_id
LEFT JOIN asked x ON x.source_id = g.source_id AND x.reason IS NOT NULL AND x.requested_from < g.b AND x.requested_to > g.a
GROUP BY g.source_id, s.source_name, g.a, g.b
"""

_change_feed_sql = RESPONSE_FACTS_SQL + """
, fetches AS (
  SELECT *, lag(response_id) OVER (PARTITION BY source_id, requested_from, requested_to
                                   ORDER BY fetched_at, response_id) AS previous
  FROM r WHERE reason IS NULL
), new AS (
  SELECT f.response_id, k.group_name, k.cnt FROM fetches f JOIN rollups k ON k.response_id = f.response_id
), old AS (
  SELECT f.response_id, k.group_name, k.cnt FROM fetches f JOIN rollups k ON k.response_id = f.previous
), changes AS (
  SELECT coalesce(n.response_id, o.response_id) AS response_id,
         CASE WHEN n.response_id IS NULL THEN o.group_name ELSE n.group_name END AS group_name,
         CASE WHEN o.response_id IS NULL THEN 'insert' WHEN n.response_id IS NULL THEN 'delete'
              WHEN n.cnt IS DISTINCT FROM o.cnt THEN 'update' END AS change,
         o.cnt AS previous_cnt, n.cnt AS cnt
  FROM new n FULL JOIN old o ON n.response_id = o.response_id AND n.group_name IS NOT DISTINCT FROM o.group_name
)
SELECT c.response_id, f.source_id, f.requested_from, f.requested_to, f.fetched_at, c.group_name, c.change,
       c.previous_cnt, c.cnt
FROM changes c JOIN fetches f ON f.response_id = c.response_id WHERE c.change IS NOT NULL
"""

_field_report_sql = RESPONSE_FACTS_SQL + """
, objects AS (
  SELECT row_number() OVER () AS id, source_id, fetched_at, el FROM e WHERE json_type(el) = 'OBJECT'
), present AS (
  SELECT DISTINCT ON (id, field) id, source_id, field, CASE json_type(json_extract(el, '$."' || replace(field, '"', '\\"') || '"'))
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' ELSE 'decimal' END AS type
  FROM (SELECT id, source_id, el, unnest(json_keys(el)) AS field FROM objects)
), fields AS (SELECT DISTINCT source_id, field FROM present)
SELECT o.source_id, f.field, coalesce(p.type, 'absent') AS type, count(*) AS elements,
       min(o.fetched_at) AS first_seen, max(o.fetched_at) AS last_seen
FROM objects o JOIN fields f ON f.source_id = o.source_id
LEFT JOIN present p ON p.id = o.id AND p.field = f.field
GROUP BY 1, 2, 3
"""

# Instants in the reference SQL come out as UTC wall-clock timestamps.
BACKFILL_PLAN_SQL = naive_utc(_backfill_plan_sql, 'last_failed_at')
CHANGE_FEED_SQL = naive_utc(_change_feed_sql, 'fetched_at')
FIELD_REPORT_SQL = naive_utc(_field_report_sql, 'first_seen', 'last_seen')
