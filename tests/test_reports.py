"""Time-series reports on a small seed of host metrics and on edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import gapfill, increments, minmax, topk
from tidemark.plans import reports
from tidemark.schemas import METRIC_SAMPLE


def _instant(text: str) -> dt.datetime:
    """A UTC-naive datetime from text with an offset."""
    return dt.datetime.fromisoformat(text).astimezone(dt.timezone.utc).replace(tzinfo=None)


def _series(group, metric, times, values):
    return [(_instant(t), group, metric, v) for t, v in zip(times, values)]


def _minutes(day, hour, minutes):
    return [f"{day} {hour:02d}:{m:02d}:00+03:00" for m in minutes]


# The seed: three series of host metrics, times at offset +03:00.
SEED = (
    _series("host-1", "ram", _minutes("2025-01-01", 10, range(10)),
            [100, 110, 120, 130, 170, 190, 100, 190, 180, 90])
    + _series("host-2", "ram",
              _minutes("2025-01-01", 10, [0, 1, 2, 53, 54]) + _minutes("2025-01-01", 11, [35, 36])
              + _minutes("2025-01-01", 12, [7, 8, 49]),
              [1100, 1110, 1120, 1130, 1140, 1130, 1100, 1190, 1180, 1090])
    + _series("host-1", "hdd", ["2024-12-31 19:00:00+03:00"] + _minutes("2025-01-01", 10, range(10))
              + ["2025-01-02 10:00:00+03:00"],
              [2000, 2190, 2180, 2180, 2160, 2150, 2140, 2130, 2181, 2191, 2150, 2450])
)


@pytest.fixture(scope="module")
def seed(spark):
    return spark.createDataFrame(SEED, METRIC_SAMPLE).cache()


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory, seed):
    d = str(tmp_path_factory.mktemp("seed"))
    seed.write.parquet(f"{d}/metric_samples.parquet")
    return d


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_seed_has_32_rows(seed):
    assert seed.count() == 32


def test_top_values_in_first_hour(spark, seed_dir):
    got = reports.report_top_values(spark, seed_dir, start="2025-01-01 10:00:00+03:00",
                                    end="2025-01-01 11:00:00+03:00")
    want = [
        ("host-1", "hdd", "10:08", 2191), ("host-1", "hdd", "10:00", 2190), ("host-1", "hdd", "10:07", 2181),
        ("host-1", "ram", "10:05", 190), ("host-1", "ram", "10:07", 190), ("host-1", "ram", "10:08", 180),
        ("host-2", "ram", "10:54", 1140), ("host-2", "ram", "10:53", 1130), ("host-2", "ram", "10:02", 1120),
    ]
    assert _rows(got) == sorted((g, m, _instant(f"2025-01-01 {t}:00+03:00"), v) for g, m, t, v in want)


def test_top_values_order_and_limit_per_series(spark):
    rows = [(dt.datetime(2025, 1, 1, 0, i), "g", "m", v) for i, v in enumerate([5, None, 9, 9, 7, 9])]
    df = spark.createDataFrame(rows, METRIC_SAMPLE)
    got = topk.top_values(df, 3, rank_col="rank").orderBy("rank").collect()
    # NULL ranks first, then the highest values; the tie on 9 goes to the earlier samples.
    assert [(r.value, r.ts.minute) for r in got] == [(None, 1), (9, 2), (9, 3)]
    ignore = topk.top_values(df, 3, ignore_nulls=True, rank_col="rank").orderBy("rank").collect()
    assert [(r.value, r.ts.minute) for r in ignore] == [(9, 2), (9, 3), (9, 5)]


def test_top_values_plan_limits_before_the_shuffle(spark, sf001):
    plan = reports.report_top_values(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_hourly_sum_grid_of_the_seed(seed):
    got = gapfill.dense_sum(seed, "2025-01-01 10:00:00+03:00", "2025-01-02 10:00:00+03:00", groups=None)
    rows = got.collect()
    assert len(rows) == 100
    filled = sorted((r.group_name, r.metric, r.hour_start, r.sum_value) for r in rows if r.sum_value is not None)
    want = [("host-1", "hdd", "2025-01-01 10:00", 21652), ("host-1", "hdd", "2025-01-02 10:00", 2450),
            ("host-1", "ram", "2025-01-01 10:00", 1380), ("host-2", "ram", "2025-01-01 10:00", 5600),
            ("host-2", "ram", "2025-01-01 11:00", 2230), ("host-2", "ram", "2025-01-01 12:00", 3460)]
    assert filled == sorted((g, m, _instant(f"{t}:00+03:00"), v) for g, m, t, v in want)
    # host-2 never sampled hdd, yet the grid holds its 25 empty hours.
    assert sum(1 for r in rows if (r.group_name, r.metric) == ("host-2", "hdd")) == 25


@pytest.mark.parametrize("groups,n", [(None, 100), (["host-2"], 50), ([""], 0), (["nope"], 0), ([], 0)])
def test_hourly_sum_group_lists(seed, groups, n):
    got = gapfill.dense_sum(seed, "2025-01-01 10:00:00+03:00", "2025-01-02 10:00:00+03:00", groups=groups)
    assert got.count() == n


def test_hourly_sum_unaligned_and_reversed_spines(seed):
    half = gapfill.dense_sum(seed, "2025-01-01 10:30:00+03:00", "2025-01-01 11:30:00+03:00",
                             groups=["host-2"]).where(F.col("metric") == "ram")
    got = sorted((r.hour_start, r.sum_value) for r in half.collect())
    # Buckets start at half past: 10:30-11:30 holds 10:53, 10:54; 11:30-12:30 holds 11:35, 11:36, 12:07, 12:08.
    assert got == [(_instant("2025-01-01 10:30:00+03:00"), 2270),
                   (_instant("2025-01-01 11:30:00+03:00"), 1130 + 1100 + 1190 + 1180)]
    assert gapfill.dense_sum(seed, "2025-01-02 00:00:00+00:00", "2025-01-01 00:00:00+00:00").count() == 0


def test_hourly_sum_matches_range_join(spark, seed):
    """The bucket-then-join plan equals the literal range join of the report."""
    first, last = "2025-01-01 09:30:00+03:00", "2025-01-01 13:30:00+03:00"
    got = gapfill.dense_sum(seed, first, last, groups=None)
    spine = spark.sql("SELECT explode(sequence(TIMESTAMP'2025-01-01 09:30:00+03:00', "
                      "TIMESTAMP'2025-01-01 13:30:00+03:00', INTERVAL 1 HOUR)) AS hour_start")
    cells = (seed.select("group_name").distinct().crossJoin(seed.select("metric").distinct())
             .crossJoin(spine))
    s = seed.alias("s")
    joined = cells.join(s, (F.col("s.group_name") == cells.group_name) & (F.col("s.metric") == cells.metric)
                        & (F.col("s.ts") >= cells.hour_start)
                        & (F.col("s.ts") < cells.hour_start + F.expr("INTERVAL 1 HOUR")), "left")
    want = joined.groupBy(cells.group_name, cells.metric, cells.hour_start).agg(F.sum("s.value").alias("v"))
    assert _rows(got) == _rows(want)


def test_hourly_increments_of_the_seed(spark, seed_dir):
    got_min = reports.report_hourly_increment(spark, seed_dir, group="host-2", metric="ram")
    got_max = reports.report_hourly_increment_max(spark, seed_dir, group="host-2", metric="ram")
    assert _rows(got_min) == [(dt.datetime(2025, 1, 1, 11), 0), (dt.datetime(2025, 1, 1, 12), -10)]
    assert _rows(got_max) == [(dt.datetime(2025, 1, 1, 11), -10), (dt.datetime(2025, 1, 1, 12), 60)]


def test_increments_skip_missing_hours_and_respect_nulls(spark):
    def series(values):
        rows = [(dt.datetime(2025, 1, 1, h), "g", "m", v) for h, v in values]
        return spark.createDataFrame(rows, METRIC_SAMPLE)

    gap = increments.increments(series([(0, 5), (2, 8)]), tz="UTC")
    assert [(r.hour_start.hour, r.increment) for r in gap.collect()] == [(2, 3)]
    nulls = increments.increments(series([(0, 5), (1, None), (2, 8)]), tz="UTC")
    assert sorted((r.hour_start.hour, r.increment) for r in nulls.collect()) == [(1, None)]


def test_daily_min_max_of_the_seed(spark, seed_dir):
    got = reports.report_daily_min_max(spark, seed_dir, group="host-1", start="2025-01-01 00:00:00+03:00",
                                       end="2025-01-02 00:00:00+03:00")
    assert _rows(got) == [("host-1", dt.datetime(2025, 1, 1), 90, 2191)]


def test_moscow_day_boundary(spark):
    rows = [(dt.datetime(2025, 1, 1, 20, 59, 59), "g", "m", 1), (dt.datetime(2025, 1, 1, 21), "g", "m", 2)]
    got = minmax.min_max(spark.createDataFrame(rows, METRIC_SAMPLE)).collect()
    assert sorted((r.day_date, r.min_value) for r in got) == [(dt.datetime(2025, 1, 1), 1),
                                                              (dt.datetime(2025, 1, 2), 2)]


def test_wall_clock_does_not_depend_on_session_zone(spark):
    rows = [(dt.datetime(2025, 1, 1, 20, 59, 59), "g", "m", 1)]
    df = spark.createDataFrame(rows, METRIC_SAMPLE)
    before = minmax.min_max(df).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = minmax.min_max(df).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_reports_plan_no_python(spark, sf001):
    for job in (reports.report_top_values, reports.report_hourly_sum, reports.report_hourly_increment,
                reports.report_daily_min_max, reports.hourly_increment_all_series):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan, job.__name__


def test_ordered_reports(spark, seed_dir):
    top = reports.report_top_values(spark, seed_dir, start="2025-01-01 10:00:00+03:00",
                                    end="2025-01-01 11:00:00+03:00", ordered=True).collect()
    keys = [(r.group_name, r.metric, -r.value, r.ts) for r in top]
    assert keys == sorted(keys)
    sums = reports.report_hourly_sum(spark, seed_dir, first="2025-01-01 10:00:00+03:00",
                                     last="2025-01-02 10:00:00+03:00", groups=None, ordered=True).collect()
    keys = [(r.group_name, r.metric, r.hour_start) for r in sums]
    assert keys == sorted(keys) and len(keys) == 100
    inc = reports.report_hourly_increment(spark, seed_dir, group="host-2", metric="ram", ordered=True)
    assert [r.hour_start.hour for r in inc.collect()] == [11, 12]


@pytest.mark.parametrize("tz", ["Europe/Moscow", "America/New_York", "Asia/Kolkata", "Australia/Lord_Howe"])
def test_cheap_wall_clock_buckets_match_time_zone_rules(spark, tz):
    from tidemark.functions.time import ntz_from_micros, wall_clock, wall_clock_micros, wall_clock_trunc

    instants = [dt.datetime(2024, 3, 10, 6, 59, 59, 999999), dt.datetime(2024, 3, 10, 7),
                dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30),
                dt.datetime(1969, 12, 31, 23, 59, 59, 1), dt.datetime(1960, 6, 1, 12, 0, 0, 123456),
                dt.datetime(2025, 1, 1, 20, 59, 59), dt.datetime(2025, 1, 1, 21)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    for session_zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            for unit in ("hour", "day"):
                slow = F.date_trunc(unit, wall_clock("ts", tz)).cast("timestamp_ntz")
                assert df.where(~slow.eqNullSafe(wall_clock_trunc("ts", unit, tz))).count() == 0
            exact = ntz_from_micros(wall_clock_micros("ts", tz))
            assert df.where(~wall_clock("ts", tz).eqNullSafe(exact)).count() == 0
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
