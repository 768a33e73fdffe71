"""The web API data source against file mirrors written by the test."""

from __future__ import annotations

import io
import itertools
import json
import os

import pytest

from tidemark.plans import ingest
from tidemark.sources import http


def _mirror(root, slices):
    os.makedirs(root, exist_ok=True)
    for (a, b), body in slices.items():
        with open(f"{root}/{a}_{b}.json", "w", encoding="utf-8") as f:
            f.write(body if isinstance(body, str) else json.dumps(body))


def test_slices_are_disjoint_and_cover_the_period():
    assert http.slice_bounds(0, 10, 4) == [(0, 4), (4, 8), (8, 10)]
    assert http.slice_bounds(None, 10, 4) == [(None, 10)]
    assert http.slice_bounds(10, 10, 4) == []
    # However long the period, every slice keeps the width asked for.
    hours = http.slice_bounds(0, 55 * 365 * 86400, 3600)
    assert len(hours) == 55 * 365 * 24 and {b - a for a, b in hours} == {3600}


def test_request_urls():
    assert http.request_url("http://h/api/read?x=1&from_ge=5", 10, 20) == \
        "http://h/api/read?x=1&from_ge=10&to_lt=20"
    assert http.request_url("http://h/api/read", None, 20) == "http://h/api/read?to_lt=20"
    assert http.request_url("file:///m/{from_ge}_{to_lt}.json", 1, 2) == "file:///m/1_2.json"


@pytest.mark.parametrize("size", [1, 2, 7, 1 << 20])
def test_arrays_are_decoded_element_by_element(size):
    for body in ('[]', ' [ ] \n', '[1234, -5.5e3 ,"a,]\\"é", {"ts": [1, {}]}, null,\r\n true]', '{"a": [1]}', '17', '"[1]"'):
        whole = json.loads(body)
        assert list(http.array_elements(io.StringIO(body, newline=""), size)) == (whole if isinstance(whole, list) else [])
    for body in ("", " ", "[", "[1", "[1,", "[1,]", "[,1]", "[1 2]", "[1] 2", "[1]]", "[tru]", "{", "\ufeff[1]"):
        with pytest.raises(ValueError):
            list(http.array_elements(io.StringIO(body), size))


def test_long_arrays_are_not_held_whole():
    class Endless:
        """A made-up body that never ends."""
        parts = itertools.chain(["[1"], itertools.repeat(", 1" * 1000))

        def read(self, size):
            return next(self.parts)
    assert list(itertools.islice(http.array_elements(Endless()), 5000)) == [1] * 5000


def test_typed_facts_follow_json_types():
    payload = [{"ts": 5, "group_name": "g", "cnt": 1}, {"ts": 6, "group_name": 7, "cnt": "2"},
               {"ts": 7.0, "cnt": 1}, {"ts": 8, "cnt": True}, 3, {"ts": 99, "cnt": 1}]
    assert list(http.typed_facts(payload, 0, 10)) == [(5, "g", 1), (6, None, None), (8, None, None)]
    assert list(http.typed_facts({"data": payload}, 0, 10)) == []


def test_batch_read_of_two_sources(spark, scratch):
    # Facts below are made up for the test; the second source ignores the
    # requested period and returns everything in every slice.
    _mirror(f"{scratch}/a", {(0, 3600): [{"ts": 0, "group_name": "g", "cnt": 1}],
                             (3600, 7200): [{"ts": 7199, "group_name": "g", "cnt": 2}]})
    everything = [{"ts": 10, "group_name": "h", "cnt": 1}, {"ts": 4000, "group_name": "h", "cnt": 2}]
    _mirror(f"{scratch}/b", {(0, 3600): everything, (3600, 7200): everything})
    sources = spark.createDataFrame(
        [(1, f"file://{scratch}/a/{{from_ge}}_{{to_lt}}.json", 0, 7200, 1000),
         (2, f"file://{scratch}/b/{{from_ge}}_{{to_lt}}.json", 0, 7200, 1000)],
        "source_id long, url string, from_ts long, to_ts long, timeout_ms int")
    got = sorted((r.source_id, r.ts, r.cnt) for r in ingest.fetch_sources(spark, sources).collect())
    assert got == [(1, 0, 1), (1, 7199, 2), (2, 10, 1), (2, 4000, 2)]


class Response(io.BytesIO):
    """A made-up answer of a web API, two bytes at a time."""

    def __init__(self, body: bytes, status: int = 200):
        super().__init__(body)
        self.status = status

    def read1(self, size: int = -1) -> bytes:
        return self.read(2)


def test_fetch_reads_a_whole_body():
    asked = []

    def opener(url, timeout):
        asked.append((url, timeout))
        return Response('[{"ts": 1, "group_name": "é"}]'.encode())

    assert http.fetch("http://h/x", 250, opener=opener) == [{"ts": 1, "group_name": "é"}]
    assert asked == [("http://h/x", 0.25)]


@pytest.mark.parametrize("status", [199, 304, 404, 500])
def test_other_statuses_than_success_fail(status):
    with pytest.raises(IOError, match=f"HTTP {status}"):
        http.fetch("http://h/x", 1000, opener=lambda url, timeout: Response(b"[]", status))


def test_timeouts_and_broken_bodies_fail():
    def silent(url, timeout):
        raise TimeoutError("no answer")

    with pytest.raises(TimeoutError, match="no answer"):
        http.fetch("http://h/x", 1000, opener=silent)
    ticks = itertools.count()
    with pytest.raises(TimeoutError, match="not complete"):  # each read takes a second
        http.fetch("http://h/x", 1000, 3000, lambda url, timeout: Response(b"[1, 2, 3, 4, 5]"), lambda: next(ticks))
    with pytest.raises(ValueError):
        http.fetch("http://h/x", 1000, opener=lambda url, timeout: Response(b'[{"ts": 1'))


def test_an_open_start_is_one_slice():
    reader = http.FactApiStreamReader({"url": "http://h/x", "until": str(1_735_693_200 + 90)})
    start, end = reader.initialOffset(), reader.latestOffset()
    slices = [(s.start, s.end) for group in reader.partitions(start, end) for s in group.slices]
    assert slices == [(None, 1_735_693_200)]
    reader.until = str(1_735_693_200 + 7200)
    slices = sorted((s.start, s.end) for group in reader.partitions(end, reader.latestOffset()) for s in group.slices)
    assert slices == [(1_735_693_200, 1_735_696_800), (1_735_696_800, 1_735_700_400)]


def test_failed_fetch_fails_the_read(spark, scratch):
    _mirror(f"{scratch}/c", {(0, 3600): "[]"})
    sources = spark.createDataFrame([(1, f"file://{scratch}/c/{{from_ge}}_{{to_lt}}.json", 0, 7200, 1000)],
                                    "source_id long, url string, from_ts long, to_ts long, timeout_ms int")
    with pytest.raises(Exception):
        ingest.fetch_sources(spark, sources).collect()


def test_stream_reads_each_slice_once(spark, scratch):
    _mirror(f"{scratch}/d", {(0, 3600): [{"ts": 1, "group_name": "g", "cnt": 1}],
                             (3600, 7200): [{"ts": 3601, "group_name": "g", "cnt": 2}]})
    sources = spark.createDataFrame([(1, f"file://{scratch}/d/{{from_ge}}_{{to_lt}}.json", 0, 7200, 1000)],
                                    "source_id long, url string, from_ts long, to_ts long, timeout_ms int")

    def run(until):
        stream = ingest.stream_sources(spark, sources, until=until)
        q = (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
        q.awaitTermination()

    run(3600)
    run(7200)
    run(7200)
    got = sorted((r.ts, r.cnt) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, 1), (3601, 2)]


def test_filters_on_ts_narrow_the_requests(spark, scratch):
    # Only the second slice exists; a filter on ts must keep the reader away from the first.
    _mirror(f"{scratch}/e", {(3600, 7200): [{"ts": 3700, "group_name": "g", "cnt": 1}]})
    sources = spark.createDataFrame([(1, f"file://{scratch}/e/{{from_ge}}_{{to_lt}}.json", 0, 7200, 1000)],
                                    "source_id long, url string, from_ts long, to_ts long, timeout_ms int")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        df = ingest.fetch_sources(spark, sources).where("ts >= 3600 AND source_id = 1")
        assert [(r.ts, r.slice_from) for r in df.collect()] == [(3700, 3600)]
    finally:
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "false")


def test_slicing_does_not_change_the_rows(spark, scratch):
    # A made-up source that ignores the requested period: every slice file holds all facts.
    facts = [{"ts": t, "group_name": f"g{t % 3}", "cnt": t} for t in range(0, 7200, 450)]
    for width in (3600, 1800, 7200):
        _mirror(f"{scratch}/f", {(a, a + width): facts for a in range(0, 7200, width)})
    url = f"file://{scratch}/f/{{from_ge}}_{{to_lt}}.json"
    sources = spark.createDataFrame([(1, url, 0, 7200, 1000)],
                                    "source_id long, url string, from_ts long, to_ts long, timeout_ms int")
    results = []
    for width in (3600, 1800, 7200):
        df = ingest.fetch_sources(spark, sources, slice_seconds=width)
        results.append(sorted((r.ts, r.group_name, r.cnt) for r in df.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == sorted((f["ts"], f["group_name"], f["cnt"]) for f in facts)
