"""Series profiles and fact-feed operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import history, series
from tidemark.schemas import FACT_FEED, METRIC_SAMPLE, ROLLUP_ROW
from tidemark.sources.tables import metric_samples, rollup_history


def _samples(spark, rows):
    return spark.createDataFrame(rows, METRIC_SAMPLE)


def test_deltas_cross_bucket_boundaries(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(t0 + dt.timedelta(seconds=s), "g", "m", v) for s, v in
            [(0, 5), (0, None), (0, 5), (299, 7), (300, 4), (1000, None), (5000, 9)]]
    rows.append((t0, "g", "other", 1))
    got = series.deltas(_samples(spark, rows), bucket_seconds=300)
    seq = [(r.ts, r.value, r.prev_ts, r.prev_value, r.delta) for r in
           got.where(F.col("metric") == "m").orderBy("ts", F.col("value").asc_nulls_first()).collect()]
    sec = [(r[0] - t0).seconds if r[0] else None for r in seq]
    assert sec == [0, 0, 0, 299, 300, 1000, 5000]
    assert [r[1] for r in seq] == [None, 5, 5, 7, 4, None, 9]
    assert [r[3] for r in seq] == [None, None, 5, 5, 7, 4, None]
    assert [r[4] for r in seq] == [None, None, 0, 2, -3, None, None]


def test_deltas_after_one_very_old_sample(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [(dt.datetime(1970, 1, 1), "g", "m", 0)] + [(start + dt.timedelta(hours=h), "g", "m", h) for h in range(240)]
    found = series.deltas(_samples(spark, rows))
    got = {r.ts: r for r in found.collect()}
    assert got[start].prev_ts == dt.datetime(1970, 1, 1)
    assert all(got[start + dt.timedelta(hours=h)].delta == 1 for h in range(1, 240))


@pytest.mark.parametrize("bucket_seconds", [60, 86400, 86400 * 40000])
def test_deltas_match_pandas(spark, odd, bucket_seconds):
    df = metric_samples(spark, odd)
    got = sorted((tuple(r) for r in series.deltas(df, bucket_seconds=bucket_seconds).collect()), key=repr)
    p = df.toPandas().sort_values(["group_name", "metric", "ts", "value"], na_position="first", kind="mergesort")
    g = p.groupby(["group_name", "metric"], sort=False)
    p["prev_ts"] = g["ts"].shift(1)
    p["prev_value"] = g["value"].shift(1)
    want = []
    for r in p.itertuples(index=False):
        v = None if pd.isna(r.value) else int(r.value)
        pv = None if pd.isna(r.prev_value) else int(r.prev_value)
        pt = None if pd.isna(r.prev_ts) else r.prev_ts.to_pydatetime()
        want.append((r.group_name, r.metric, r.ts.to_pydatetime(), v, pt, pv,
                     None if v is None or pv is None else v - pv))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400 * 400])
def test_overlaps_match_pairwise(spark, odd, bucket_seconds):
    rows = rollup_history(spark, odd)
    got = sorted(tuple(r) for r in history.overlaps(rows, bucket_seconds).collect())
    distinct = {}
    for r in rows.collect():
        distinct[tuple(r)] = distinct.get(tuple(r), 0) + 1
    by_group = {}
    for k in distinct:
        by_group.setdefault(k[2], []).append(k)
    want = []
    for keys in by_group.values():
        for a in keys:
            n = sum(1 for b in keys if b != a and a[0] <= b[1] and b[0] <= a[1])
            if n:
                want.append((*a, n, distinct[a]))
    assert got == sorted(want)


def test_overlap_edges(spark):
    t = [dt.datetime(2025, 1, 1, h) for h in range(6)]
    rows = [(t[0], t[1], "g", 1), (t[1], t[2], "g", 2), (t[3], t[3], "g", 3), (t[3], t[3], "g", 4),
            (t[3], t[3], "g", 4), (t[5], t[5], "g", 5), (t[0], t[5], "h", 1)]
    got = {(r.cnt, r.group_name): (r.overlaps, r.copies)
           for r in history.overlaps(spark.createDataFrame(rows, ROLLUP_ROW)).collect()}
    # Touching ranges overlap (closed ranges); equal ranges with another cnt overlap.
    assert got == {(1, "g"): (1, 1), (2, "g"): (1, 1), (3, "g"): (1, 1), (4, "g"): (1, 2)}


def test_gaps_and_coverage(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(t0, "g", "m", 1), (t0 + dt.timedelta(hours=1, minutes=5), "g", "m", None),
            (t0 + dt.timedelta(hours=4), "g", "m", 2), (t0 + dt.timedelta(hours=4, minutes=1), "g", "m", 2),
            (t0 + dt.timedelta(days=1), "g", "m", 3), (t0, "h", "m", 1)]
    df = _samples(spark, rows)
    gaps = sorted((r.gap_start, r.gap_end, r.missing_hours) for r in series.gaps(df).collect())
    assert gaps == [(t0 + dt.timedelta(hours=2), t0 + dt.timedelta(hours=4), 2),
                    (t0 + dt.timedelta(hours=5), t0 + dt.timedelta(days=1), 19)]
    cov = sorted((r.group_name, r.day, r.hours_covered, r.samples) for r in series.hourly_coverage(df).collect())
    assert cov == [("g", dt.date(2025, 1, 1), 3, 4), ("g", dt.date(2025, 1, 2), 1, 1),
                   ("h", dt.date(2025, 1, 1), 1, 1)]


def test_last_seen_prefers_non_null_values(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = [(t0, "g", "m", 9), (t0 + dt.timedelta(seconds=1), "g", "m", None),
            (t0 + dt.timedelta(seconds=1), "g", "m", 3), (t0, "h", "m", None)]
    got = {r.group_name: (r.last_value, r.silent_seconds)
           for r in series.last_seen(_samples(spark, rows), "2025-01-01 00:01:00+00:00").collect()}
    assert got == {"g": (3, 59), "h": (None, 60)}


def test_prefix_sums_match_brute_force(spark):
    from tidemark.operators.sweep import prefix_before

    ev = [("a", t, v) for t, v in [(1, 5), (3, 2), (3, 1), (10, 7), (25, 4), (40, 1)]] + [("b", 2, 100)]
    qs = [("a", t, i) for i, t in enumerate([0, 1, 3, 4, 10, 30, 99])] + [("c", 5, 99)]
    events = spark.createDataFrame(ev, "k string, t long, v long")
    queries = spark.createDataFrame(qs, "k string, t long, qid long")
    for bucket in (1, 7, 1000):
        got = {r.qid: r.v_before for r in prefix_before(events, queries, "k", "t", ["v"], bucket).collect()}
        want = {qid: sum(v for k2, t2, v in ev if k2 == k and t2 < t) for k, t, qid in qs}
        assert got == want, bucket


def test_reconcile_readings(spark):
    t = dt.datetime(2025, 1, 1)
    e = 1735689600  # 2025-01-01 00:00 UTC
    feed = [(e, "g", 5, 1, t), (e + 3600, "g", 7, 1, t), (e + 3600, "g", None, 1, t), (e + 10, "h", None, 1, t)]
    history_rows = [(t, t + dt.timedelta(hours=1), "g", 5),   # the period reading: 3600 excluded
                    (t, t + dt.timedelta(hours=1), "g", 12),  # the observed reading: 3600 included
                    (t, t + dt.timedelta(hours=1), "g", 12),
                    (t, t, "h", 0),                           # no fact with a count: both NULL
                    (t, t + dt.timedelta(hours=2), "g", 99)]
    got = {(r.group_name, r.cnt): (r.copies, r.period_cnt, r.observed_cnt, r.status) for r in history.reconcile(
        spark.createDataFrame(history_rows, ROLLUP_ROW), spark.createDataFrame(feed, FACT_FEED)).collect()}
    assert got == {("g", 5): (1, 5, 12, "period"), ("g", 12): (2, 5, 12, "observed"),
                   ("h", 0): (1, None, None, "mismatch"), ("g", 99): (1, 12, 12, "mismatch")}
