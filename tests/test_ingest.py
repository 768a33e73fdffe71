"""Rollups of facts and the polling iteration over recorded API responses."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators import rollup
from tidemark.plans import ingest, polling
from tidemark.schemas import API_RESPONSE, API_SOURCE, FACT
from tidemark.sinks.rollup_table import RollupTable
from tidemark.sources import payloads


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACT)


def test_period_read_keeps_start_drops_end(spark):
    rows = [(1754460000, "группа 1", 100), (1754470000, "группа 1", 200), (1754480000, "группа 2", 300),
            (1755490000, "группа 1", 400), (1755500000, "группа 2", 500)]
    kept = rollup.filter_period(_facts(spark, rows), 1754475000, 1755510000)
    assert sorted(r.cnt for r in kept.collect()) == [300, 400, 500]
    got = sorted(tuple(r) for r in rollup.rollup(kept).collect())
    assert got == [("группа 1", 400, 1755490000, 1755490000), ("группа 2", 800, 1754480000, 1755500000)]


def test_bounds_modes_for_one_fact(spark):
    df = rollup.filter_period(_facts(spark, [(1754480000, "группа 2", 300)]), 1754450000, 1754490000)
    assert [tuple(r) for r in rollup.rollup(df, bounds="period", start=1754450000, end=1754490000).collect()] \
        == [("группа 2", 300, 1754450000, 1754490000)]
    assert [tuple(r) for r in rollup.rollup(df).collect()] == [("группа 2", 300, 1754480000, 1754480000)]
    with pytest.raises(ValueError):
        rollup.rollup(df, bounds="other")


def test_rollup_edges(spark):
    rows = [(10, "constructor", 1), (10, "", 2), (None, "x", 5), (20, None, 3), (20, None, None),
            (30, "only-null", None), (19, "edge", 7), (40, "edge", 9)]
    kept = rollup.filter_period(_facts(spark, rows), 10, 40)
    got = {r.group_name: (r.cnt, r.from_ts, r.to_ts) for r in rollup.rollup(kept).collect()}
    assert got == {"constructor": (1, 10, 10), "": (2, 10, 10), None: (3, 20, 20),
                   "only-null": (None, 30, 30), "edge": (7, 19, 19)}


def test_open_bounds(spark):
    df = _facts(spark, [(1, "a", 1), (100, "a", 2), (None, "a", 4)])
    assert rollup.filter_period(df, None, None).count() == 2
    assert rollup.filter_period(df, 50, None).count() == 1
    assert rollup.filter_period(df, None, 50).count() == 1


# Response bodies below are made up for the tests.
BODIES = [
    (1, 200, '[{"ts": 100, "group_name": "a", "cnt": 1}, {"ts": 150, "group_name": "b", "cnt": 2}]'),
    (2, 200, ' [\n  {"ts": 100, "group_name": "a\\u0442", "cnt": "3"},\n  5,\n  {"ts": 120.0, "cnt": 4},\n'
             '  {"ts": 130, "group_name": "a", "cnt": 1e2, "note": "x"}, {"ts": 140, "group_name": 7, '
             '"cnt": -8}, {"ts": 99, "group_name": "a", "cnt": 9}, {"ts": 200, "group_name": "a", "cnt": 9}] '),
    (3, 200, "[]"),
    (4, 200, "{}"),
    (5, 200, "null"),
    (6, 200, '{"data": [{"ts": 100, "group_name": "a", "cnt": 1}]}'),
    (7, 200, '[{"ts": 100, "group_name": "a"'),
    (8, 200, ""),
    (9, 200, None),
    (10, 500, '{"error": "upstream unavailable"}'),
    (11, None, None),
    (12, 200, "<html><body>oops</body></html>"),
    (13, 204, '[{"ts": 100, "group_name": "x" , "cnt": 3000000000}]'),
    (14, 200, '[1, 2] trailing'),
    (15, 200, '[{"ts": 100, "group_name": "' + "n" * 201 + '", "cnt": 1}, {"ts": 101, "cnt": 1}]'),
]


@pytest.fixture(scope="module")
def responses(spark):
    rows = [(rid, 9, 100, 200, dt.datetime(2025, 1, 1, 0, 0, rid), st, body) for rid, st, body in BODIES]
    return spark.createDataFrame(rows, API_RESPONSE).cache()


def _python_reason(status, body):
    """Brute-force reference of the response classification."""
    if status is None:
        return "timeout"
    if not 200 <= status <= 299:
        return "http_error"
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return "unparsable"
    return None if isinstance(value, list) else "not_array"


def _python_facts():
    """Brute-force reference of the typed facts of usable bodies."""
    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    out = []
    for rid, st, body in BODIES:
        if _python_reason(st, body) is not None:
            continue
        for pos, el in enumerate(json.loads(body)):
            if isinstance(el, dict):
                g = el.get("group_name")
                out.append((rid, pos, integer(el.get("ts")), g if isinstance(g, str) else None,
                            integer(el.get("cnt"))))
    return sorted(out, key=repr)


def test_classification_matches_python(responses):
    got = {r.response_id: r.reason for r in payloads.classify(responses).collect()}
    want = {rid: _python_reason(st, body) for rid, st, body in BODIES}
    assert got == want


def test_facts_match_python(responses):
    got = payloads.response_facts(responses).select("response_id", "pos", "ts", "group_name", "cnt")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _python_facts()
    parsed = polling.facts(polling.parse(responses)).select("response_id", "pos", "ts", "group_name", "cnt")
    assert sorted((tuple(r) for r in parsed.collect()), key=repr) == _python_facts()


def test_response_rollups_and_sink_rules(responses):
    rollups = polling.rollups(polling.parse(responses)).cache()
    got = {(r.response_id, r.group_name): (r.cnt, r.from_ts, r.to_ts) for r in rollups.collect()}
    assert got[(1, "a")] == (1, 100, 100)
    assert got[(2, "a")] == (None, 130, 130)  # "3", 1e2 are not integers; 99 and 200 fall outside
    assert got[(2, None)] == (-8, 140, 140)  # 120.0 is not an integer, so that fact has no ts
    assert got[(2, "aт")] == (None, 100, 100)
    accepted = {(r.response_id, r.group_name) for r in polling.sink_rows(rollups).collect()}
    assert accepted == {(1, "a"), (1, "b")}
    rejected = {(r.response_id, r.group_name): r.reason for r in polling.rejected_rollups(rollups).collect()}
    assert rejected[(2, "a")] == "null_cnt"
    assert rejected[(2, None)] == "null_group"
    assert rejected[(13, "x")] == "cnt_out_of_range"
    assert rejected[(15, "n" * 201)] == "name_too_long"


def test_run_counts(responses):
    got = {r.response_id: (r.rows_fetched, r.groups, r.rows_written, r.written)
           for r in polling.run_counts(polling.parse(responses)).collect()}
    assert got[1] == (2, 2, 2, True)
    assert got[2] == (7, 3, 0, False)
    assert got[3] == (0, 0, 0, False)
    assert got[11] == (0, 0, 0, False)
    assert got[13] == (1, 1, 0, False)
    assert len(got) == len(BODIES)


def test_latest_usable_response_per_period(spark):
    body = '[{"ts": 150, "group_name": "g", "cnt": %d}]'
    rows = [(1, 5, 100, 200, dt.datetime(2025, 1, 1, 0, 0, 1), 200, body % 1),
            (2, 5, 100, 200, dt.datetime(2025, 1, 1, 0, 0, 3), 200, body % 2),
            (3, 5, 100, 200, dt.datetime(2025, 1, 1, 0, 0, 3), 200, body % 3),
            (4, 5, 100, 200, dt.datetime(2025, 1, 1, 0, 0, 9), 500, body % 4),
            (5, 5, None, 200, dt.datetime(2025, 1, 1, 0, 0, 1), 200, body % 5),
            (6, 5, None, 200, dt.datetime(2025, 1, 1, 0, 0, 2), 200, "[]")]
    got = {(r.requested_from, r.group_name): (r.response_id, r.cnt)
           for r in polling.latest_rollups(polling.parse(spark.createDataFrame(rows, API_RESPONSE))).collect()}
    # Equal fetch times go to the higher id; a failed later fetch does not count;
    # the latest usable fetch of the open period is empty, so it gives nothing.
    assert got == {(100, "g"): (3, 3)}


def _source_tables(spark, d, rows):
    spark.createDataFrame(rows, API_RESPONSE).write.parquet(f"{d}/api_responses.parquet")
    sources = [(9, "demo", "http://localhost/api/read?from_ge=1754475000&to_lt=1754500000",
                1754475000, 1754500000, 1000, 10)]
    spark.createDataFrame(sources, API_SOURCE).write.parquet(f"{d}/api_sources.parquet")


def test_one_iteration_then_two_ticks(spark, scratch):
    body = json.dumps([{"ts": 1754480000, "group_name": "group1", "cnt": 100},
                       {"ts": 1754490000, "group_name": "group2", "cnt": 200}])
    _source_tables(spark, scratch, [(1, 9, 1754475000, 1754500000, dt.datetime(2025, 8, 6), 200, body)])
    one = ingest.named_source_iteration(spark, scratch, source_name="demo", out=f"{scratch}/one")
    assert one.count() == 2
    two = ingest.cyclic_iteration_append(spark, scratch, source_name="demo", ticks=2, interval_seconds=0,
                                         out=f"{scratch}/two")
    rows = two.collect()
    assert len(rows) == 4 and len(set(rows)) == 2
    with pytest.raises(KeyError):
        ingest.named_source_iteration(spark, scratch, source_name="Demo", out=f"{scratch}/x")


def test_cyclic_loop_goes_on_after_a_failed_tick():
    calls, slept = [], []

    def tick():
        calls.append(len(calls))
        if len(calls) == 2:
            raise RuntimeError("source down")
        return len(calls)

    clock = iter(range(0, 1000, 1))
    log = ingest.run_cyclic(tick, 3, 10, sleep=slept.append, clock=lambda: next(clock))
    assert log.results == [1, 3]
    assert [i for i, _ in log.failures] == [1]
    assert len(slept) == 2


def test_sink_rejects_and_empty_append(spark, scratch):
    table = RollupTable(spark, f"{scratch}/rollups", quarantine_path=f"{scratch}/rejected")
    table.create()
    rows = [(0, 10, "ok", 5), (0, 10, None, 5), (0, 10, "x" * 201, 5), (0, 10, "big", 2 ** 31), (0, 10, "n", None)]
    df = spark.createDataFrame(rows, "from_ts long, to_ts long, group_name string, cnt long")
    res = table.append(rollup.to_instants(df))
    assert (res.rows_written, res.rows_rejected, res.written) == (1, 4, True)
    empty = table.append(rollup.to_instants(df.where(F.lit(False))))
    assert (empty.rows_written, empty.written) == (0, False)
    back = table.read().collect()
    assert [(r.group_name, r.cnt, r.from_ts, r.to_ts) for r in back] == \
        [("ok", 5, dt.datetime(1970, 1, 1, 0, 0), dt.datetime(1970, 1, 1, 0, 0, 10))]


def test_exact_sums_widen_past_64_bits(spark):
    big = 2 ** 62
    df = _facts(spark, [(1, "g", big), (2, "g", big), (3, "g", big)])
    exact = rollup.rollup(df, exact=True).collect()[0]
    assert int(exact.cnt) == 3 * big
    with pytest.raises(Exception):
        rollup.rollup(df).collect()


def test_iteration_outputs_agree_with_direct_plans(spark, responses, scratch):
    d = f"{scratch}/tables"
    responses.write.parquet(f"{d}/api_responses.parquet")
    accepted = ingest.poll_rollup_append(spark, d, out=f"{scratch}/out")
    parsed = polling.parse(responses)
    rollups = polling.rollups(parsed)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(accepted) == rows(polling.sink_rows(rollups))
    assert rows(spark.read.parquet(f"{scratch}/out/run_counts").select(
        "response_id", "rows_fetched", "groups", "rows_written", "written")) == rows(polling.run_counts(parsed))
    assert rows(spark.read.parquet(f"{scratch}/out/quarantine")) == rows(polling.quarantined(parsed))
    assert rows(spark.read.parquet(f"{scratch}/out/rejected")) == rows(polling.rejected_rollups(rollups))


@pytest.mark.parametrize(("body", "reason", "count"), [  # made-up bodies, most of them broken on purpose
    ("[1] [2]", "unparsable", None), ('["end of body"] junk ]', "unparsable", None), ("[1]]", "unparsable", None), ('[{"ts":1}] junk ]', "unparsable", None),
    ("[1,]", "unparsable", None), ('["a]', "unparsable", None), ('{"a":1} {"b":2}', "unparsable", None),
    ("1, 2", "unparsable", None), ("{}", "not_array", None), ("null", "not_array", None),
    ("[ ]", None, 0), ('[{"ts":1,"ts":2}]', None, 1), (' [1, "end of body"]\n', None, 2)])
def test_a_body_is_one_complete_value(spark, body, reason, count):
    row = payloads.classify(spark.createDataFrame([(200, body)], "http_status int, body string")).selectExpr(
        "reason", "size(elements) AS n").first()
    assert tuple(row) == (reason, count)


def test_rollups_of_an_open_period_are_rejected_and_not_counted(spark, scratch):
    at, body = dt.datetime(2025, 1, 1), '[{"ts": 5, "group_name": "a", "cnt": 1}]'
    spark.createDataFrame([(1, 1, 0, None, at, 200, body), (2, 1, 0, 9, at, 200, body)],
                          API_RESPONSE).write.parquet(f"{scratch}/tables/api_responses.parquet")
    accepted = ingest.poll_rollup_period_bounds(spark, f"{scratch}/tables", out=f"{scratch}/out")
    assert [r.response_id for r in accepted.collect()] == [2]
    rejected = spark.read.parquet(f"{scratch}/out/rejected").collect()
    assert [(r.response_id, r.reason) for r in rejected] == [(1, "null_to_ts")]
    counts = spark.read.parquet(f"{scratch}/out/run_counts").collect()
    assert {r.response_id: r.rows_written for r in counts} == {1: 0, 2: 1}
