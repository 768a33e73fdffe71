"""Removing long byte strings that an earlier document has already.

Every string of ``length`` bytes has an anchor: the piece in it whose hash is
least.  Equal strings have equal anchors.  A *segment* is the text of a run of
strings that share their anchor, and can repeat only segments with the same one.

Of each segment only a *mark* of 62 bits, part anchor and part text, goes to the
partition of its anchor.  There the first document of each mark keeps it, and all
others lose the segment.  Only where an anchor has several different segments are
their bytes needed, once each.

These meet in one partition.  There each shard of segments is put into suffix
order and turned into its Burrows-Wheeler transform.  The transforms are merged
by refining their interleaving: each pass sorts by one more leading byte, moving
only shard numbers, and marks where neighbours begin to differ.  After ``length``
passes the unmarked runs are the repeated strings; no suffix is sorted again.

An anchor in very many different segments, such as the edge of a line that
most documents have, is not left to one task: its strings are compared singly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import BASE, BYTE_VALUES, ranges, scramble, string_hasher, text_bytes

#: Bytes of an anchor, a power of two; shorter strings have shorter anchors.
ANCHOR = 16
#: Segments' bytes that are merged at a time, and the shards they form.
MERGED, SHARDS = 1_000_000, 4
#: Different segments of an anchor that one task merges; strings of others are compared singly.
CROWDED = 2000
#: Anchors are dealt into two to the power of so many buckets; one is sorted at a time.
BUCKET_BITS = 10
#: Rows that are looked at together.
ROWS = 100
POSITION = np.uint64((1 << 32) - 1)
#: What is to be done with a segment; stands in the last two bits of its mark.
REPEATED, COMPARED, SINGLY = 0, 1, 2
KIND = np.uint64(3)
PIECE = ("kind int, key long, digest long, doc_id long, version long, starts array<int>, n int, segment binary")


class Segments:
    """The segments of a text column: row, first start, number of strings, bucket and mark of each."""

    def __init__(self, column: pa.Array, length: int):
        self.data, self.offsets = text_bytes(column)
        self.digest = string_hasher(self.data)
        anchor, self.places, self.starts, self.counts = anchors(self.data, self.offsets, length)
        self.rows = np.searchsorted(self.offsets, self.starts, "right") - 1
        anchor = scramble(anchor)  # the least hashes have similar leading bits
        self.buckets = (anchor >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        text = self.digest(self.starts, self.starts + self.counts + length - 1)
        self.marks = anchor << np.uint64(32) | text >> np.uint64(32) & ~KIND


def anchor_size(length: int) -> int:
    """Bytes of an anchor of strings of a length."""
    return min(ANCHOR, 1 << length.bit_length() - 1)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of strings with one anchor: the anchor's hash and place, first start and number of strings."""
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < length:
        return nothing
    size = anchor_size(length)
    hashes, factor, width = BYTE_VALUES[data], BASE, 1
    while width < size:
        hashes = hashes[:-width] * factor + hashes[width:]
        factor, width = np.uint64(int(factor) ** 2 % 2**64), 2 * width
    hashes = scramble(hashes)
    least = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # Only strings that end in the row where they start.
    inside = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets))[:len(least)] - np.arange(len(least)) >= length)
    if not len(inside):
        return nothing
    at = (least[inside] & POSITION).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(inside) > 1)]))
    return hashes[at[first]], at[first], inside[first], np.diff(np.append(first, len(inside)))


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _marks(length: int):
    """The different marks of every document, packed by bucket.

    ``docs`` counts from the smallest id, ``low``, in as few bytes as hold the largest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, marks, docs = [], [], []
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                found = Segments(rows.column("text"), length)
                order = np.lexsort((found.marks, found.rows))
                order = order[_heads(found.rows[order], found.marks[order])] if len(order) else order
                buckets.append(found.buckets[order])
                marks.append(found.marks[order])
                docs.append(rows.column("doc_id").to_numpy()[found.rows[order]])
            if not sum(map(len, marks)):
                continue
            bucket, mark, doc = map(np.concatenate, (buckets, marks, docs))
            order = np.lexsort((doc, bucket))
            bucket, mark, doc = bucket[order], mark[order], doc[order]
            heads = _heads(bucket)
            low = doc[heads]
            parts = [(d - d[0]).view(np.uint64) for d in np.split(doc, heads[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[heads]), pa.array(low), pa.array([p.astype(np.min_scalar_type(p[-1])).tobytes() for p in parts]),
                 pa.array([m.tobytes() for m in np.split(mark, heads[1:])])], ["bucket", "low", "docs", "marks"])
    return run


def _judge(crowded: int):
    """What each document is to do with its segments in a bucket; those that need nothing are left out."""
    def run(bucket: pa.Table) -> pa.Table:
        marks, docs = [], []
        for low, doc, mark in zip(*(bucket.column(c).to_pylist() for c in ("low", "docs", "marks")), strict=True):
            marks.append(np.frombuffer(mark, np.uint64))
            docs.append(np.frombuffer(doc, f"<u{len(doc) // len(marks[-1])}").astype(np.int64) + low)
        mark, doc = np.concatenate(marks), np.concatenate(docs)
        order = np.lexsort((doc, mark))
        mark, doc = mark[order], doc[order]
        heads = _heads(mark)
        first = doc[heads]
        anchor = mark[heads] >> np.uint64(32)
        begins = _heads(anchor)
        different = np.diff(np.append(begins, len(heads)))
        several = np.minimum.reduceat(first, begins) < np.maximum.reduceat(first, begins)
        kind = np.where(several, np.where(different > crowded, SINGLY, COMPARED), -1)
        sizes = np.diff(np.append(heads, len(mark)))
        kind = np.where(doc > np.repeat(first, sizes), REPEATED, np.repeat(np.repeat(kind, different), sizes))
        told = kind >= 0
        return pa.table({"doc_id": doc[told], "mark": (mark[told] | kind[told].astype(np.uint64)).view(np.int64)})
    return run


def _pieces(length: int):
    """The listed segments of every text: known repeats joined to runs, and what must be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                listed = rows.column("marks")
                owner, listed = listed.value_parent_indices().to_numpy(), listed.flatten().to_numpy().view(np.uint64)
                if not len(listed):
                    continue
                found = Segments(rows.column("text"), length)
                # A mark and its row as one number.
                names = (listed & ~KIND) + owner.astype(np.uint64) * BASE
                order = np.argsort(names)
                names, kinds = names[order], (listed & KIND)[order].astype(np.int64)
                name = found.marks + found.rows.astype(np.uint64) * BASE
                place = np.minimum(np.searchsorted(names, name), len(names) - 1)
                kind = np.where(names[place] == name, kinds[place], -1)

                def piece(kind: int, key, digest, row, starts, ends, n, segment, rows=rows, found=found) -> pa.RecordBatch:
                    """Some rows; ``starts`` of each row, up to its end, are places in the data."""
                    starts = starts - np.repeat(found.offsets[row], np.diff(ends))
                    return pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), kind, np.int32)), pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)),
                         rows.column("doc_id").take(pa.array(row)), rows.column("version").take(pa.array(row)),
                         pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(starts.astype(np.int32))),
                         pa.array(n.astype(np.int32)), segment], ["kind", "key", "digest", "doc_id", "version", "starts", "n", "segment"])

                known = np.flatnonzero(kind == REPEATED)
                if len(known):
                    row, start, n = found.rows[known], found.starts[known], found.counts[known]
                    runs = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != (start + n)[:-1])]))
                    yield piece(REPEATED, name[known[runs]], name[known[runs]], row[runs], start[runs], np.arange(len(runs) + 1),
                                np.add.reduceat(n, runs), pa.nulls(len(runs), pa.binary()))

                compared = np.flatnonzero(kind == COMPARED)
                if len(compared):  # a text may hold a segment many times; its bytes are needed once
                    compared = compared[np.argsort(name[compared], kind="stable")]
                    heads = _heads(name[compared])
                    once = compared[heads]
                    sizes = found.counts[once] + length - 1
                    cut = pa.Array.from_buffers(pa.large_binary(), len(once), [
                        None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])),
                        pa.py_buffer(found.data[ranges(found.starts[once], sizes)])])
                    anchor = found.marks[once] >> np.uint64(32) | found.buckets[once].astype(np.uint64) << np.uint64(32)
                    inner = found.places[once] - found.starts[once]
                    yield piece(COMPARED, anchor, inner, found.rows[once], found.starts[compared], np.append(heads, len(compared)),
                                found.counts[once], cut.cast(pa.binary()))

                single = np.flatnonzero(kind == SINGLY)
                if len(single):
                    start = ranges(found.starts[single], found.counts[single])
                    row = np.repeat(found.rows[single], found.counts[single])
                    yield piece(SINGLY, found.digest(start, start + length), found.digest(start, start + (length + 1) // 2), row, start,
                                np.arange(len(row) + 1), np.ones(len(row), np.int64), pa.nulls(len(row), pa.binary()))
    return run


def transform(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of some segments, and where each of its suffixes starts.

    Symbols are the bytes of UTF-8 text plus one; 0 ends a segment.  Starts
    count in the segments' bytes and end marks, one segment after another.
    """
    sizes = np.fromiter(map(len, segments), np.int64, len(segments)) + 1
    symbols = np.zeros(int(sizes.sum()), np.uint8)
    last = np.cumsum(sizes) - 1
    body = np.ones(len(symbols), bool)
    body[last] = False
    symbols[body] = np.frombuffer(b"".join(segments), np.uint8) + np.uint8(1)
    # Order by doubling: first by seven symbols at once, then by pairs of ranks.
    remaining = np.repeat(last, sizes) - np.arange(len(symbols))
    value, step = np.zeros(len(symbols), np.int64), 7
    for k in range(step):
        value <<= 8
        value[:len(symbols) - k] += np.where(remaining[:len(symbols) - k] >= k, symbols[k:], 0)
    while True:
        order = np.argsort(value, kind="stable")
        ordered = value[order]
        rank = np.empty_like(value)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if step >= sizes.max():
            break
        there = np.minimum(np.arange(len(symbols)) + step, len(symbols) - 1)
        value = rank * (len(symbols) + 1) + np.where(remaining >= step, rank[there] + 1, 0)
        step *= 2
    # Before a segment's first byte stands its own end mark, as in a ring.
    first = np.zeros(len(symbols), bool)
    first[last - sizes + 1] = True
    return np.where(first[order], np.uint8(0), symbols[order - 1]), order


def merge(transforms: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms by their suffixes' first ``length`` symbols.

    Returns the shard of each suffix in merged order and its group: suffixes of
    one group have these symbols in common.
    """
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    symbols, group = np.concatenate(transforms), np.zeros(len(shard), np.int32)
    merged, starts = np.empty_like(symbols), np.zeros(len(shard), bool)
    for _ in range(length):
        # The next symbols of each shard, in the order in which the shards now alternate.
        merged[np.argsort(shard, kind="stable")] = symbols
        order = np.argsort(merged, kind="stable")
        ordered, group, shard = merged[order], group[order], shard[order]
        starts[1:] = (ordered[1:] != ordered[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(starts, dtype=np.int32)
    return shard, group


def first_documents(docs: np.ndarray, segments: list[bytes], length: int) -> np.ndarray:
    """For each string of each segment in turn, the smallest document of a segment that has it."""
    shards = [s for s in np.array_split(np.arange(len(segments)), SHARDS) if len(s)]
    made = [transform([segments[i] for i in s]) for s in shards]
    shard, group = merge([t for t, _ in made], length)
    sizes = np.fromiter(map(len, segments), np.int64, len(segments)) + 1
    # The suffixes of the shards follow each other as the segments do.
    base = np.cumsum([0, *[len(t) for t, _ in made]])
    suffix = np.empty(len(shard), np.int64)
    suffix[np.argsort(shard, kind="stable")] = np.concatenate([order + b for (_, order), b in zip(made, base, strict=False)])
    owner = np.repeat(np.arange(len(segments)), sizes)
    whole = np.cumsum(sizes)[owner] - 1 - np.arange(len(owner)) >= length
    kept = whole[suffix]
    suffix, group = suffix[kept], group[kept]
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    least = np.minimum.reduceat(docs[owner[suffix]], heads)
    found = np.empty(len(owner), np.int64)
    found[suffix] = np.repeat(least, np.diff(np.append(heads, len(suffix))))
    return found[whole]


def may_share(keys: np.ndarray, inner: np.ndarray, segments: pa.Array, length: int) -> np.ndarray:
    """Which segments may share a string with another of their anchor; ``inner`` is the anchor's place in each.

    A string reaches past its anchor by at least half of its other bytes on one
    side, so the anchor and that many bytes before or behind it are shared too.
    """
    data, offsets = text_bytes(segments)
    digest, size = string_hasher(data), anchor_size(length)
    half, at = (length - size + 1) // 2, offsets[:-1] + inner
    shared = np.zeros(len(keys), bool)
    for starts, ends in ((at - half, at + size), (at, at + size + half)):
        fits = np.flatnonzero((starts >= offsets[:-1]) & (ends <= offsets[1:]))
        _, which, uses = np.unique(digest(starts[fits], ends[fits]) + keys[fits].view(np.uint64) * BASE,
                                   return_inverse=True, return_counts=True)
        shared[fits[uses[which] > 1]] = True
    return shared


def _repeats(length: int):
    """The spans that an earlier document has; rows are sorted by kind, key, digest and document."""
    def spans(rows: pa.Table, places: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        rows = rows.select(["doc_id", "version", "starts"]).take(pa.array(places)).combine_chunks()
        columns = [c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in rows.columns]
        return pa.RecordBatch.from_arrays([*columns, pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))],
                                          ["doc_id", "version", "starts", "at", "n"])

    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.filter(pa.array(may_share(*(rows.column(c).to_numpy() for c in ("key", "digest")),
                                              rows.column("segment").combine_chunks(), length)))
        if not len(rows):
            return spans(rows, *np.zeros((3, 0), np.int64))
        docs, counts = rows.column("doc_id").to_numpy(), rows.column("n").to_numpy().astype(np.int64)
        firsts = first_documents(docs, rows.column("segment").to_pylist(), length)
        gone = firsts < np.repeat(docs, counts)
        begins = np.cumsum(counts) - counts
        edge = np.concatenate([[True], gone[1:] != gone[:-1]])
        edge[begins] = True
        runs = np.flatnonzero(edge)
        sizes = np.diff(np.append(runs, len(gone)))
        runs, sizes = runs[gone[runs]], sizes[gone[runs]]
        owner = np.searchsorted(begins, runs, "right") - 1
        return spans(rows, owner, runs - begins[owner], sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        string = None  # the last single string and its first document
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kind = batch.column("kind").to_numpy()
            known = np.flatnonzero(kind == REPEATED)
            if len(known):
                yield spans(table, known, np.zeros(len(known)), batch.column("n").to_numpy()[known])
            single = np.flatnonzero(kind == SINGLY)
            if len(single):
                key, digest, doc = (batch.column(c).to_numpy()[single] for c in ("key", "digest", "doc_id"))
                heads = _heads(key, digest)
                first = doc[heads]
                if string and string[:2] == (key[0], digest[0]):
                    first[0] = string[2]
                string = key[-1], digest[-1], first[-1]
                gone = single[doc > np.repeat(first, np.diff(np.append(heads, len(doc))))]
                yield spans(table, gone, np.zeros(len(gone)), np.ones(len(gone)))
            compared = table.filter(pa.array(kind == COMPARED))
            held = compared if held is None else pa.concat_tables([held, compared])
            keys = held.column("key").to_numpy()
            complete = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if held.nbytes >= MERGED and complete:  # the last key may go on in the next batch
                yield compare(held.slice(0, complete))
                held = held.slice(complete)
        if held is not None and len(held):
            yield compare(held)
    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            spans = batch.column("spans")
            owner, spans = spans.value_parent_indices().to_numpy(), spans.flatten()
            change = np.zeros(len(data) + 1, np.int32)
            starts = offsets[owner] + spans.field("start").to_numpy()
            np.add.at(change, starts, 1)
            np.add.at(change, starts + spans.field("n").to_numpy() + length - 1, -1)
            removed = np.cumsum(change)[:-1] > 0
            begins = removed.copy()
            begins[1:] &= ~removed[:-1]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = removed[inner]  # a run ends with its document
            gone, runs = (np.concatenate([[0], np.cumsum(of)])[offsets] for of in (removed, begins))
            kept = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [
                None, pa.py_buffer(np.ascontiguousarray(offsets - gone)), pa.py_buffer(data[~removed])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(gone)), pa.array(np.diff(runs)),
                 kept.cast(pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   crowded: int = CROWDED) -> DataFrame:
    """Remove every byte of strings that also start in a document of a smaller id.

    Strings have ``length`` bytes, overlap, stay within a document and are
    judged on the input.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes, which
    may cut a character).  A null text is empty.  Rows that share an id are
    not compared with each other; a row without an id is left whole.  Other
    columns are ignored.  An anchor with more than ``crowded`` different
    segments is spread over many tasks, with the same result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.xxhash64(F.col(text_column)).alias("version"))
    marks = (rows.where("doc_id IS NOT NULL").select("doc_id", "text")
             .mapInArrow(_marks(length), "bucket int, low long, docs binary, marks binary")
             .groupBy("bucket").applyInArrow(_judge(crowded), "doc_id long, mark long"))
    listed = marks.groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    # Both joins deal the texts alike, so that Spark shuffles them once.
    repeats = (rows.join(listed, "doc_id", "left").select("doc_id", "version", "text", "marks")
               .mapInArrow(_pieces(length), PIECE)
               .repartition("key").sortWithinPartitions("kind", "key", "digest", "doc_id")
               .mapInArrow(_repeats(length), "doc_id long, version long, starts array<int>, at int, n int"))
    spans = (repeats.select("doc_id", "version", "at", "n", F.explode("starts").alias("start")).groupBy("doc_id")
             .agg(F.collect_list(F.struct("version", (F.col("start") + F.col("at")).alias("start"), "n")).alias("spans")))
    return (rows.join(spans, "doc_id", "left")
            .select("doc_id", "text", F.expr("filter(spans, s -> s.version = version)").alias("spans"))
            .mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
