"""Randomized checks of the core operators against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import gapfill, increments, rollup, topk
from tidemark.schemas import FACT, METRIC_SAMPLE

T0 = dt.datetime(2025, 1, 1)

samples_st = st.lists(
    st.tuples(st.integers(0, 5 * 3600 - 1), st.sampled_from(["g1", "g2", "G1 "]),
              st.sampled_from(["ram", "cpu"]), st.one_of(st.none(), st.integers(-5, 5))),
    max_size=40)


def _df(spark, rows):
    return spark.createDataFrame([(T0 + dt.timedelta(seconds=s), g, m, v) for s, g, m, v in rows],
                                 METRIC_SAMPLE)


@settings(max_examples=12, deadline=None)
@given(rows=samples_st, k=st.integers(1, 4))
def test_top_values_property(spark, rows, k):
    got = [(r.group_name, r.metric, r.ts, r.value) for r in topk.top_values(_df(spark, rows), k).collect()]
    series = defaultdict(list)
    for s, g, m, v in rows:
        series[(g, m)].append((T0 + dt.timedelta(seconds=s), v))
    want = []
    for (g, m), items in series.items():
        items.sort(key=lambda tv: (tv[1] is not None, -(tv[1] or 0), tv[0]))
        want += [(g, m, t, v) for t, v in items[:k]]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@settings(max_examples=12, deadline=None)
@given(rows=samples_st)
def test_hourly_increment_property(spark, rows):
    got = {(r.group_name, r.metric, r.hour_start): r.increment
           for r in increments.increments(_df(spark, rows), tz="UTC").collect()}
    minima = defaultdict(dict)
    for s, g, m, v in rows:
        h = T0 + dt.timedelta(hours=s // 3600)
        cur = minima[(g, m)].get(h, "absent")
        if cur == "absent":
            minima[(g, m)][h] = v
        elif v is not None and (cur is None or v < cur):
            minima[(g, m)][h] = v
    want = {}
    for (g, m), by_hour in minima.items():
        hours = sorted(by_hour)
        for prev, cur in zip(hours, hours[1:]):
            if by_hour[prev] is not None:
                nv = by_hour[cur]
                want[(g, m, cur)] = None if nv is None else nv - by_hour[prev]
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows=samples_st, first=st.integers(0, 3), n=st.integers(0, 4))
def test_dense_sum_property(spark, rows, first, n):
    df = _df(spark, rows)
    start = T0 + dt.timedelta(hours=first)
    last = start + dt.timedelta(hours=n - 1)
    got = {(r.group_name, r.metric, r.hour_start): r.sum_value
           for r in gapfill.dense_sum(df, start, last).collect()}
    groups = {g for _, g, _, _ in rows}
    metrics = {m for _, _, m, _ in rows}
    want = {}
    for g in groups:
        for m in metrics:
            for i in range(max(n, 0)):
                h = start + dt.timedelta(hours=i)
                vals = [v for s, g2, m2, v in rows if g2 == g and m2 == m and v is not None
                        and h <= T0 + dt.timedelta(seconds=s) < h + dt.timedelta(hours=1)]
                want[(g, m, h)] = sum(vals) if vals else None
    assert got == want


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 20)),
                               st.one_of(st.none(), st.sampled_from(["a", "b", ""])),
                               st.one_of(st.none(), st.integers(-3, 3))), max_size=30),
       lo=st.integers(0, 10), hi=st.integers(5, 25))
def test_rollup_property(spark, rows, lo, hi):
    kept = rollup.filter_period(spark.createDataFrame(rows, FACT), lo, hi)
    got = {r.group_name: (r.cnt, r.from_ts, r.to_ts) for r in rollup.rollup(kept).collect()}
    want = {}
    for ts, g, c in rows:
        if ts is None or not lo <= ts < hi:
            continue
        s, a, b = want.get(g, (None, ts, ts))
        want[g] = (s if c is None else (c if s is None else s + c), min(a, ts), max(b, ts))
    assert got == want
