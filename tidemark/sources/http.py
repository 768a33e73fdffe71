"""Facts from web APIs as a Spark data source, in batch and as a stream.

Each configured source answers ``GET url?from_ge=<a>&to_lt=<b>`` with a JSON
array of facts ``{"ts", "group_name", "cnt"}``.  The batch reader cuts every
source's period into half-open time slices; each slice is one input
partition, fetched by an executor task, so the sources are read in
parallel.  A URL may instead name the bounds itself with ``{from_ge}`` and
``{to_lt}`` placeholders (for example ``file://`` mirrors of an API).

Fetches time out on connecting, on every read of the body *and* on the body as a
whole, so that a source which drips bytes can't hold a task.  A non-2xx
status, a timeout or a malformed body fails the task, which Spark retries;
a body that is valid JSON but not an array yields no facts.  A body is kept in a
temporary file and decoded fact by fact, so its size is not bounded by memory.
Facts are typed
as in recorded responses (integers only for ``ts`` and ``cnt``, strings only
for ``group_name``) and each slice keeps only facts inside its own bounds, so
a source that ignores the requested period still yields every fact once.

The stream reader's offsets are, per source, the epoch second up to which
its period has been read; each micro-batch reads the slices between the
last committed offset and the current time (or the period's end).  Where a
period has no start, all that is older than the first offset is one slice.

This module imports only the standard library, so it is shipped to the
Python workers by value when registered.
"""

from __future__ import annotations

import io
import json
import re
import sys
import tempfile
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

SCHEMA = ("source_id bigint, slice_from bigint, slice_to bigint, "
          "ts bigint, group_name string, cnt bigint")
FORMAT = "tidemark_fact_api"
DEFAULT_SLICE_SECONDS = 3600
DEFAULT_TIMEOUT_MS = 1000
#: How long a whole body may take, and the bytes that are read at a time.
BODY_TIMEOUT_MS = 60_000
READ_BYTES = 1 << 20
JSON_SPACE = re.compile(r"[ \t\n\r]*")


DEFAULT_MAX_PARTITIONS = 64


class Slice:
    """One fetch: a source and a half-open period of it (bounds may be open)."""

    def __init__(self, source_id, url, start, end, timeout_ms):
        self.source_id = source_id
        self.url = url
        self.start = start
        self.end = end
        self.timeout_ms = timeout_ms


class SliceGroup(InputPartition):
    """The slices one task fetches, one after another."""

    def __init__(self, slices):
        super().__init__(len(slices))
        self.slices = slices


def group_slices(slices, max_partitions):
    """Deal slices round-robin into at most ``max_partitions`` input partitions.

    Dealing spreads each source's slices over many tasks, so one slow source
    does not hold a single task for its whole period.
    """
    n = max(1, min(len(slices), max_partitions))
    groups = [slices[i::n] for i in range(n)]
    return [SliceGroup(g) for g in groups if g]


def slice_bounds(start, end, slice_seconds):
    """Half-open, disjoint slices of ``slice_seconds`` covering ``[start, end)``.

    The last slice ends with the period.  With an open side the period is
    fetched whole.
    """
    if start is None or end is None:
        return [(start, end)]
    return [(a, min(a + slice_seconds, end)) for a in range(start, end, slice_seconds)]


def request_url(url, start, end):
    """The URL for one slice: placeholders filled, or the bounds appended."""
    if "{from_ge}" in url or "{to_lt}" in url:
        return url.replace("{from_ge}", "" if start is None else str(start)).replace(
            "{to_lt}", "" if end is None else str(end))
    parts = urllib.parse.urlsplit(url)
    query = [(k, v) for k, v in urllib.parse.parse_qsl(parts.query, keep_blank_values=True)
             if k not in ("from_ge", "to_lt")]
    if start is not None:
        query.append(("from_ge", str(start)))
    if end is not None:
        query.append(("to_lt", str(end)))
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def download(url, out, timeout_ms, body_timeout_ms=BODY_TIMEOUT_MS, opener=urllib.request.urlopen, clock=time.monotonic):
    """GET a URL and write its body to a binary file; raise on any failure."""
    end = clock() + body_timeout_ms / 1000.0
    with opener(url, timeout=timeout_ms / 1000.0) as res:
        status = getattr(res, "status", None) or 200
        if not 200 <= status <= 299:
            raise IOError(f"GET {url}: HTTP {status}")
        # ``read1`` returns what has arrived, so the time is looked at however slowly bytes come.
        read = getattr(res, "read1", res.read)
        while part := read(READ_BYTES):
            out.write(part)
            if clock() > end:
                raise TimeoutError(f"GET {url}: body not complete after {body_timeout_ms} ms")


def fetch(url, timeout_ms, *args, **options):
    """GET a URL and return its decoded JSON body; options are those of ``download``."""
    body = io.BytesIO()
    download(url, body, timeout_ms, *args, **options)
    return json.loads(body.getvalue().decode("utf-8"))


def array_elements(text, size=READ_BYTES):
    """The elements of a text file's JSON array, one at a time; other valid JSON has none.

    Holds about ``size`` characters, or the longest element.
    """
    decode = json.JSONDecoder().raw_decode
    buffer, at, last = "", 0, ""  # ``last`` is the bracket or comma before the current place
    while True:
        at = JSON_SPACE.match(buffer, at).end()
        sign = buffer[at:at + 1]
        if sign and not last:
            if sign != "[":
                json.loads(buffer[at:] + text.read())
                return
            last, at = sign, at + 1
            continue
        if sign and last == "]":
            raise json.JSONDecodeError("Extra data", buffer, at)
        if sign == "]" and last == "[":
            last, at = sign, at + 1
            continue
        if sign:
            try:
                element, end = decode(buffer, at)
            except json.JSONDecodeError:
                end = len(buffer)  # it may go on in what is not read yet
            end = JSON_SPACE.match(buffer, end).end()
            if end < len(buffer):
                if buffer[end] not in ",]":
                    raise json.JSONDecodeError("Expecting ',' delimiter", buffer, end)
                yield element
                last, at = buffer[end], end + 1
                continue
        more = text.read(max(size, len(buffer) - at))
        if not more:
            if last == "]":
                return
            raise json.JSONDecodeError("Incomplete or malformed array", buffer, at)
        buffer, at = buffer[at:] + more, 0


def _integer(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def typed_facts(payload, start, end):
    """(ts, group_name, cnt) of each object element with ``start <= ts < end``."""
    if not isinstance(payload, list):
        return
    for el in payload:
        if not isinstance(el, dict):
            continue
        ts = _integer(el.get("ts"))
        if ts is None or (start is not None and ts < start) or (end is not None and ts >= end):
            continue
        g = el.get("group_name")
        yield ts, g if isinstance(g, str) else None, _integer(el.get("cnt"))


def read_slice(p: Slice):
    with tempfile.TemporaryFile() as body:
        download(request_url(p.url, p.start, p.end), body, p.timeout_ms)
        body.seek(0)
        for element in array_elements(io.TextIOWrapper(body, encoding="utf-8", newline="")):
            for ts, g, cnt in typed_facts([element], p.start, p.end):
                yield p.source_id, p.start, p.end, ts, g, cnt


def read_group(group: SliceGroup):
    for p in group.slices:
        yield from read_slice(p)


def _configs(options):
    """Source configurations from the ``sources`` JSON option or single-source options."""
    if "sources" in options:
        return json.loads(options["sources"])
    def opt_int(k):
        v = options.get(k)
        return None if v in (None, "", "null") else int(v)
    return [{"source_id": opt_int("source_id") or 0, "url": options["url"],
             "from_ts": opt_int("from_ts"), "to_ts": opt_int("to_ts"),
             "timeout_ms": opt_int("timeout_ms") or DEFAULT_TIMEOUT_MS}]


class FactApiReader(DataSourceReader):
    def __init__(self, options):
        self.configs = _configs(options)
        self.slice_seconds = int(options.get("slice_seconds", DEFAULT_SLICE_SECONDS))
        self.max_partitions = int(options.get("max_partitions", DEFAULT_MAX_PARTITIONS))

    def partitions(self):
        slices = [Slice(c["source_id"], c["url"], a, b, c.get("timeout_ms") or DEFAULT_TIMEOUT_MS)
                  for c in self.configs
                  for a, b in slice_bounds(c.get("from_ts"), c.get("to_ts"), self.slice_seconds)]
        return group_slices(slices, self.max_partitions)

    def read(self, partition):
        yield from read_group(partition)


class FactApiFilteringReader(FactApiReader):
    """The batch reader with predicate pushdown, used when the session allows it."""

    def pushFilters(self, filters):
        """Narrow each source's period by predicates on ``ts``, and the sources
        by predicates on ``source_id``.

        Every filter is still returned, so Spark keeps it as a residual
        check after the scan; pushing only saves requests.  Spark offers
        filters here when ``spark.sql.python.filterPushdown.enabled`` is set.
        """
        for f in filters:
            col = tuple(f.attribute) if hasattr(f, "attribute") else ()
            if col == ("ts",) and isinstance(f, (GreaterThanOrEqual, GreaterThan, LessThan,
                                                 LessThanOrEqual, EqualTo)):
                v = int(f.value)
                lo = {GreaterThanOrEqual: v, GreaterThan: v + 1, EqualTo: v}.get(type(f))
                hi = {LessThan: v, LessThanOrEqual: v + 1, EqualTo: v + 1}.get(type(f))
                for c in self.configs:
                    if lo is not None:
                        c["from_ts"] = lo if c.get("from_ts") is None else max(c["from_ts"], lo)
                    if hi is not None:
                        c["to_ts"] = hi if c.get("to_ts") is None else min(c["to_ts"], hi)
            elif col == ("source_id",) and isinstance(f, (EqualTo, In)):
                wanted = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.configs = [c for c in self.configs if c["source_id"] in wanted]
            yield f


class FactApiStreamReader(DataSourceStreamReader):
    """Streaming reads whose offsets are, per source, the end of the period read so far."""

    def __init__(self, options):
        self.configs = {str(c["source_id"]): c for c in _configs(options)}
        self.slice_seconds = int(options.get("slice_seconds", DEFAULT_SLICE_SECONDS))
        self.max_partitions = int(options.get("max_partitions", DEFAULT_MAX_PARTITIONS))
        # Sources are read up to now minus a settle delay, or to a fixed end.
        self.settle = int(options.get("settle_seconds", 0))
        self.until = options.get("until")

    def _now(self):
        return int(self.until) if self.until else int(time.time()) - self.settle

    def initialOffset(self):
        return {k: c.get("from_ts") for k, c in self.configs.items()}

    def latestOffset(self):
        now = self._now()
        out = {}
        for k, c in self.configs.items():
            end = now if c.get("to_ts") is None else min(now, c["to_ts"])
            start = c.get("from_ts") or 0
            # Only whole slices are read, so an offset never splits a slice.
            whole = start + max(0, (end - start) // self.slice_seconds) * self.slice_seconds
            out[k] = whole if end < (c.get("to_ts") or sys.maxsize) else end
        return out

    def partitions(self, start, end):
        parts = []
        for k, c in self.configs.items():
            a, b = start.get(k, c.get("from_ts")), int(end[k])
            for s, e in slice_bounds(a, b, self.slice_seconds):
                parts.append(Slice(c["source_id"], c["url"], s, e,
                                   c.get("timeout_ms") or DEFAULT_TIMEOUT_MS))
        return group_slices(parts, self.max_partitions)

    def read(self, partition):
        yield from read_group(partition)

    def commit(self, end):
        pass


class FactApiDataSource(DataSource):
    """``spark.read.format("tidemark_fact_api")``: facts fetched from web APIs."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        if self.options.get("filter_pushdown", "false").lower() == "true":
            return FactApiFilteringReader(self.options)
        return FactApiReader(self.options)

    def streamReader(self, schema):
        return FactApiStreamReader(self.options)


def register(spark) -> None:
    """Register the data source; its code travels to the workers by value."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FactApiDataSource)


def sources_option(configs) -> str:
    """The ``sources`` option for a list of source configurations."""
    return json.dumps([{k: c.get(k) for k in ("source_id", "url", "from_ts", "to_ts", "timeout_ms")}
                       for c in configs])
