"""Streams end in the same tables as their batch forms, across restarts and replays."""

from __future__ import annotations

import os

import pytest

from tidemark.operators import rollup as rollup_ops
from tidemark.plans import facts as fact_jobs
from tidemark.plans import ingest, reports
from tidemark.sources.tables import api_responses, fact_feed, metric_samples
from tidemark.streaming import jobs, sinks
from tidemark.streaming.sources import stream_files
from tidemark import schemas

from tests.helpers import bag


def _split(df, out: str, n: int):
    """Write a table as ``n`` files so a stream sees several micro-batches."""
    df.repartition(n).write.mode("overwrite").parquet(out)


def _drop_last_commit(checkpoint: str):
    """Forget that the last micro-batch finished, as if the job died before committing."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("split"))
    _split(fact_feed(spark, sf001), f"{d}/fact_feed.parquet", 4)
    _split(metric_samples(spark, sf001), f"{d}/metric_samples.parquet", 4)
    _split(api_responses(spark, sf001), f"{d}/api_responses.parquet", 3)
    return d


@pytest.mark.parametrize("stream_job,batch_job", [
    (jobs.stream_period_rollup, None),
    (jobs.stream_fact_dedupe, fact_jobs.fact_dedupe),
    (jobs.stream_daily_min_max, reports.daily_min_max_all_groups),
    (jobs.stream_hourly_increment, reports.hourly_increment_all_series),
    (jobs.stream_top_values, None),
    (jobs.stream_payload_facts, ingest.parse_payload_facts),
    (jobs.stream_daily_rollup_upsert, lambda spark, d: rollup_ops.daily_rollup(fact_feed(spark, d))),
])
def test_stream_in_many_batches_equals_batch(spark, split_tables, sf001, scratch, stream_job, batch_job):
    got = stream_job(spark, split_tables, out=scratch, max_files_per_trigger=1)
    if batch_job is not None:
        want = batch_job(spark, sf001)
        assert bag(got.collect()) == bag(want.select(*got.columns).collect())
    else:
        assert got.count() > 0


def test_alerts_follow_late_samples(spark, split_tables, sf001, scratch):
    one = jobs.stream_cpu_alerts(spark, sf001, out=f"{scratch}/one")
    many = jobs.stream_cpu_alerts(spark, split_tables, out=f"{scratch}/many", max_files_per_trigger=1)
    assert bag(many.collect()) == bag(one.collect()) and one.count() > 0


def test_period_rollup_stream_equals_batch_sums(spark, split_tables, sf001, scratch):
    from pyspark.sql import functions as F
    from tidemark.operators import rollup

    got = jobs.stream_period_rollup(spark, split_tables, out=scratch, max_files_per_trigger=1)
    want = rollup.period_rollup(fact_feed(spark, sf001))
    assert bag(got.collect()) == bag(want.collect())
    top = jobs.stream_top_values(spark, split_tables, out=f"{scratch}/top", max_files_per_trigger=2)
    whole = reports.report_top_values(spark, sf001, start=None, end=None)
    assert bag(top.collect()) == bag(whole.collect())
    assert top.where(F.col("value").isNull()).count() == whole.where(F.col("value").isNull()).count()


def test_restart_and_replay_do_not_double_count(spark, sf001, scratch):
    src = f"{scratch}/fact_feed.parquet"
    feed = fact_feed(spark, sf001)
    parts = feed.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(src)
    out, ckpt = f"{scratch}/table", f"{scratch}/checkpoint"

    def run_once():
        stream = stream_files(spark, src, schemas.FACT_FEED, max_files_per_trigger=1)
        jobs.run(jobs.start_daily_rollup(stream, out, ckpt))

    run_once()
    parts[1].write.mode("append").parquet(src)
    _drop_last_commit(ckpt)
    run_once()
    got = jobs.read_daily_rollup(spark, out)
    from tidemark.operators import rollup

    want = rollup.daily_rollup(feed)
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())


def test_micro_batch_rollup_replay_writes_once(spark, split_tables, sf001, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/checkpoint"

    def run_once():
        stream = stream_files(spark, f"{split_tables}/api_responses.parquet", schemas.API_RESPONSE, 1)
        jobs.run(jobs.start_micro_batch_rollup(stream, out, ckpt, trigger=jobs.AVAILABLE_NOW))

    run_once()
    _drop_last_commit(ckpt)
    run_once()
    got = sinks.BatchLog(spark, f"{out}/rollups").read()
    want = ingest.poll_rollup_append(spark, sf001, out=f"{scratch}/batch")
    assert bag(got.select(*want.columns).collect()) == bag(want.collect())


def test_late_cut_side_table(spark, sf001, scratch):
    from pyspark.sql import functions as F

    got = jobs.stream_period_rollup_late_cut(spark, sf001, out=scratch)
    late = sinks.BatchLog(spark, f"{scratch}/late").read()
    everything = jobs.read_period_rollup(spark, f"{scratch}/table")
    assert got.count() == everything.count()
    total = fact_feed(spark, sf001).where(F.col("ts").isNotNull()).count()
    assert got.agg(F.sum("facts")).first()[0] + late.count() == total
