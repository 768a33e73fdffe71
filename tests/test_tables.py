"""Rollup and metrics table maintenance: reloads, merges, reruns and file round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.plans import tables
from tidemark.sinks import json_files
from tidemark.sinks.rollup_table import RollupTable, SinkResult
from tidemark.sources.tables import fact_feed, metric_samples, rollup_history
from tidemark.schemas import FACT_FILE, ROLLUP_FILE

from tests.helpers import bag


def test_upsert_is_idempotent(spark, sf001, scratch):
    once = tables.rollup_upsert(spark, sf001, out=f"{scratch}/a")
    first = bag(once.collect())
    table = RollupTable(spark, f"{scratch}/a/rollups")
    facts = fact_feed(spark, sf001).where((F.col("ts") >= tables.FEB_1) & (F.col("ts") < tables.FEB_2))
    fresh = facts.groupBy("group_name").agg(F.sum("cnt").alias("cnt")).select(
        F.timestamp_seconds(F.lit(tables.FEB_1)).alias("from_ts"),
        F.timestamp_seconds(F.lit(tables.FEB_2)).alias("to_ts"), "group_name", "cnt")
    table.upsert(fresh)
    assert bag(table.read().collect()) == first


def test_period_replace_is_idempotent(spark, sf001, scratch):
    once = bag(tables.rollup_period_replace(spark, sf001, out=f"{scratch}/a").collect())
    table = RollupTable(spark, f"{scratch}/a/rollups")
    from tidemark.operators import rollup

    facts = rollup.filter_period(fact_feed(spark, sf001), tables.FEB_1, tables.FEB_8)
    table.replace_period(tables.FEB_1, tables.FEB_8, rollup.to_instants(rollup.rollup(facts)))
    assert bag(table.read().collect()) == once


def test_reload_removes_history(spark, sf001, scratch):
    got = tables.rollup_daily_reload(spark, sf001, out=scratch)
    history = bag(rollup_history(spark, sf001).collect())
    assert not (bag(got.collect()) & history) or all(
        r.to_ts - r.from_ts == dt.timedelta(days=1) for r in got.collect())
    assert got.where(F.col("to_ts") - F.col("from_ts") != F.expr("INTERVAL 1 DAY")).count() == 0


def test_compaction_drops_repeats(spark, sf001, scratch):
    table = RollupTable(spark, f"{scratch}/rollups")
    table.create(rollup_history(spark, sf001))
    table.compact()
    assert bag(table.read().collect()) == bag(rollup_history(spark, sf001).distinct().collect())


def test_json_round_trip_with_odd_rows(spark, odd, scratch):
    facts = fact_feed(spark, odd).select("ts", "group_name", "cnt", "source_id")
    json_files.write_json_arrays(facts, scratch, file_chars=50_000)
    files = [f for _, _, fs in os.walk(scratch) for f in fs if f.endswith(".txt")]
    assert len(files) > 1
    sample = open(next(os.path.join(r, f) for r, _, fs in os.walk(scratch) for f in fs
                       if f.endswith(".txt")), encoding="utf-8").read()
    assert sample.startswith("[\n") and sample.rstrip().endswith("]")
    back = json_files.read_json_arrays(spark, scratch, FACT_FILE)
    assert bag(back.collect()) == bag(facts.collect())
    few = facts.where("source_id = 1")
    json_files.write_json_arrays(few, scratch)
    assert bag(json_files.read_json_arrays(spark, scratch, FACT_FILE).collect()) == bag(few.collect())


def test_rejected_rollups_are_counted_and_kept(spark, scratch):
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    offered = spark.createDataFrame([(start, end, "a", 1), (start, end, None, 2), (start, end, "b", 2**40)],
                                    "from_ts timestamp, to_ts timestamp, group_name string, cnt long")
    table = RollupTable(spark, f"{scratch}/rollups")
    table.create()
    for load in (table.append, table.upsert, lambda r: table.replace_period(1735689600, 1735776000, r), table.reload):
        assert load(offered) == SinkResult(rows_offered=3, rows_written=1, rows_rejected=2)
        assert [r.group_name for r in table.read().collect()] == ["a"]
    assert spark.read.parquet(table.quarantine_path).count() == 8


def test_import_reports_every_broken_rule(spark, scratch):
    records = [(1735689600, 1735776000, "a", 5), (None, None, None, None), (1735689600, None, "x" * 201, 2**31),
               (1735689600, 1735776000, "é" * 200, -2**31), (1735689600, 1735776000, "", -2**31 - 1), (None, None, None, None)]
    written = spark.createDataFrame(records, ROLLUP_FILE)
    json_files.write_json_arrays(written, f"{scratch}/files", file_chars=100)
    table = RollupTable(spark, f"{scratch}/rollups", quarantine_path=f"{scratch}/rejected")
    table.create()
    rejected = tables.import_rollup_files(spark, f"{scratch}/files", table)
    everything = "null_from_ts,null_to_ts,null_group,null_cnt"
    assert bag(rejected.collect()) == bag([(*records[1], everything), (*records[5], everything),
                                           (*records[2], "null_to_ts,name_too_long,cnt_out_of_range"),
                                           (*records[4], "cnt_out_of_range")])
    assert sorted(r.group_name for r in table.read().collect()) == ["a", "é" * 200]


def test_metrics_load_rejects_long_names(spark, scratch):
    rows = [(dt.datetime(2025, 1, 1), "h", "cpu", 1), (dt.datetime(2025, 1, 1), "h" * 201, "cpu", 2),
            (dt.datetime(2025, 1, 1), "h", "m" * 201, None)]
    d = f"{scratch}/tables"
    spark.createDataFrame(rows, "ts timestamp, group_name string, metric string, value long") \
        .write.parquet(f"{d}/metric_samples.parquet")
    got = tables.metrics_table_load(spark, d, out=f"{scratch}/out")
    assert [r.value for r in got.collect()] == [1]
    rejected = spark.read.parquet(f"{scratch}/out/rejected").collect()
    assert sorted(r.reason for r in rejected) == ["metric_too_long", "name_too_long"]
