"""Removing long word sequences that an earlier document has already.

A window is ``length`` consecutive words.  Each has an anchor: the piece of
``ANCHOR`` words in it whose hash is least.  Equal windows have equal anchors,
so the anchors part the work: a *stretch* is a run of windows of one document
that share their anchor, and can repeat only stretches with the same anchor.

Equal stretches become one, which belongs to the first document that has it;
all other documents lose theirs.  What is left are anchors with different
stretches.  Their texts are the references: they are put into a suffix
automaton in the order of their documents, and each streams through the
automaton of those before it.  The matching statistics, that is how many words
up to here stand in an earlier document, tell which windows it repeats.  The
automata never leave the task where the stretches of their anchor meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import IS_SPACE, ranges, string_hasher, text_bytes
from tidemark.llm.stored import stored

#: Words of an anchor, at most; shorter windows have shorter anchors.
ANCHOR = 16
#: Different stretches of an anchor that one automaton takes; windows of others are compared singly.
CROWDED = 4000
#: A stretch is frequent if it makes up more than one in so many; there are always fewer frequent ones than this.
FREQUENT = 1000
#: Rows that are looked at together.
ROWS = 200
INDEX = np.uint64((1 << 32) - 1)
STRETCH = "key long, digest long, doc_id long, version long, start int, n int"


class Words:
    """The words of a text column, each followed by one space.

    ``data`` holds their bytes, ``starts`` where each one starts and, last,
    where the next would; ``rows`` is the number of words before each row.
    """

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        word = np.concatenate([[False], ~IS_SPACE[data], [False]])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        sizes = ends - starts
        self.starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.data = np.full(int(self.starts[-1]), 32, np.uint8)
        self.data[ranges(self.starts[:-1], sizes)] = data[ranges(starts, sizes)]
        self.rows = np.searchsorted(starts, offsets)

    def hasher(self):
        """A function that hashes the words from ``first`` up to, not including, ``last``."""
        digest = string_hasher(self.data)
        return lambda first, last: digest(self.starts[first], self.starts[last])


def stretches(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, digest, first window and number of windows of every stretch."""
    nothing = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    count = len(words.starts) - 1
    if count < length:
        return nothing
    digest, size = words.hasher(), min(ANCHOR, max(length // 2, 1))
    at = np.arange(count - size + 1)
    pieces = digest(at, at + size)
    least, width, wanted = (pieces & ~INDEX) | at.astype(np.uint64), 1, length - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    # Only windows that end in the row where they start.
    inside = np.flatnonzero(np.repeat(words.rows[1:], np.diff(words.rows))[:len(least)] - np.arange(len(least)) >= length)
    if not len(inside):
        return nothing
    anchor = (least[inside] & INDEX).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(inside) > 1)]))
    n = np.diff(np.append(first, len(inside)))
    return pieces[anchor[first]], digest(inside[first], inside[first] + n + length - 1), inside[first], n


def _find(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                words = Words(rows.column("text"))
                key, digest, first, n = stretches(words, length)
                row = np.searchsorted(words.rows, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(digest.view(np.int64)), rows.column("doc_id").take(pa.array(row)),
                     rows.column("version").take(pa.array(row)), pa.array((first - words.rows[row]).astype(np.int32)),
                     pa.array(n.astype(np.int32))], ["key", "digest", "doc_id", "version", "start", "n"])
    return run


def _cut(length: int):
    """The words of the listed stretches of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                words, wanted = Words(rows.column("text")), rows.column("wanted")
                row, wanted = wanted.value_parent_indices(), wanted.flatten()
                start, n = wanted.field("start"), wanted.field("n")
                first = words.rows[row.to_numpy()] + start.to_numpy()
                begins = words.starts[first]
                sizes = words.starts[first + n.to_numpy() + length - 1] - 1 - begins
                texts = pa.Array.from_buffers(pa.large_string(), len(first), [
                    None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])), pa.py_buffer(words.data[ranges(begins, sizes)])])
                yield pa.RecordBatch.from_arrays(
                    [wanted.field("key"), wanted.field("digest"), rows.column("doc_id").take(row), texts.cast(pa.string())],
                    ["key", "digest", "doc_id", "words"])
    return run


class SuffixAutomaton:
    """All word sequences that occur in the texts added so far."""

    def __init__(self) -> None:
        self.following: list[dict[str, int]] = [{}]
        self.link, self.longest = [-1], [0]

    def _state(self, following: dict[str, int], link: int, longest: int) -> int:
        self.following.append(following)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.link) - 1

    def _reach(self, state: int, word: str) -> int:
        """The state of what ``state`` reads with ``word``, parted from longer sequences if need be."""
        found = self.following[state][word]
        if self.longest[found] == self.longest[state] + 1:
            return found
        parted = self._state(dict(self.following[found]), self.link[found], self.longest[state] + 1)
        self.link[found] = parted
        while state >= 0 and self.following[state].get(word) == found:
            self.following[state][word] = parted
            state = self.link[state]
        return parted

    def add(self, words: list[str]) -> None:
        """Take in one more text."""
        last = 0
        for word in words:
            if word in self.following[last]:
                last = self._reach(last, word)
                continue
            new, at = self._state({}, 0, self.longest[last] + 1), last
            while at >= 0 and word not in self.following[at]:
                self.following[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._reach(at, word)
            last = new

    def matches(self, words: list[str]) -> Iterator[int]:
        """For each word, the length of the longest known sequence that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.following[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.following[state]:
                state, length = self.following[state][word], length + 1
            yield length


def _match(length: int):
    """Where in each stretch windows start that an earlier document has; rows are sorted by anchor and document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, document, waiting, known = None, None, [], SuffixAutomaton()
        for batch in batches:
            found: list[tuple[int, int]] = []
            for row, (key, doc, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "words")),
                                                       strict=True)):
                words = text.split(" ")
                if key != anchor:
                    anchor, document, waiting, known = key, doc, [], SuffixAutomaton()
                elif doc != document:  # stretches of one document don't repeat each other
                    for earlier in waiting:
                        known.add(earlier)
                    document, waiting = doc, []
                if len(known.link) > 1:
                    found += [(row, end - length + 1) for end, n in enumerate(known.matches(words)) if n >= length]
                waiting.append(words)
            row, at = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), batch.column("digest").take(pa.array(row)),
                 pa.array(at.astype(np.int32))], ["key", "digest", "at"])
    return run


def _match_singly(texts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different stretches for one automaton."""
    windows = (texts.withColumn("words", F.split("words", " "))
               .withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - length)))
               .select("key", "digest", "doc_id", "at",
                       F.unhex(F.sha2(F.array_join(F.slice("words", F.col("at") + 1, F.lit(length)), " "), 256)).alias("window")))
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first"))
    return windows.join(firsts, "window").where("first < doc_id").select("key", "digest", "at")


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                words, spans = Words(rows.column("text")), rows.column("spans")
                row, spans = spans.value_parent_indices().to_numpy(), spans.flatten()
                first = words.rows[row] + spans.field("start").to_numpy()
                change = np.zeros(len(words.starts), np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + spans.field("n").to_numpy() + length - 1, -1)
                gone = np.cumsum(change)[:-1] > 0
                sizes = np.diff(words.starts)
                kept = np.concatenate([[0], np.cumsum(np.where(gone, 0, sizes))])[words.rows]
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.rows])
                left = words.data[np.repeat(~gone, sizes)]
                # Without the space behind each row's last word.
                last = kept[1:][np.diff(kept) > 0] - 1
                ends = kept - np.concatenate([[0], np.cumsum(np.diff(kept) > 0)])
                text = pa.Array.from_buffers(pa.large_string(), rows.num_rows, [
                    None, pa.py_buffer(np.ascontiguousarray(ends)), pa.py_buffer(np.delete(left, last))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(words.rows)), pa.array(removed), text.cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return run


def _with_places(stretches: DataFrame, places: DataFrame, total: int) -> DataFrame:
    """Join all stretches with what is known of each different one.

    Documents without number may have the same stretch.  The few frequent ones
    are therefore sent to all tasks, and only the others are dealt by stretch.
    """
    on, frequent = ["key", "digest"], F.col("uses") * FREQUENT > total
    few = places.where(frequent)
    return stretches.join(F.broadcast(few), on).unionByName(
        stretches.join(F.broadcast(few.select(on)), on, "left_anti").join(places.where(~frequent), on))


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text",
                   crowded: int = CROWDED) -> DataFrame:
    """Remove every word of windows that also start in a document of a smaller id.

    Words are parted by ASCII white space and compared as they are.  Windows have
    ``length`` words, overlap, stay within a document and are judged on the
    input.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.  A null or empty text has no words.
    Rows that share an id are not compared with each other; a row without an id
    is left whole.  Other columns are ignored.  An anchor with more than
    ``crowded`` different stretches is spread over many tasks, with the same
    result.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.xxhash64(F.col(text_column)).alias("version"))
    found = stored(rows.where("doc_id IS NOT NULL").mapInArrow(_find(length), STRETCH))
    # The first document that has a stretch; the others lose theirs.
    firsts = stored(found.groupBy("key", "digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("uses")))
    total = found.count()
    copies = _with_places(found, firsts, total).where("first < doc_id").select("doc_id", "version", "start", "n")

    varied = (firsts.groupBy("key").agg(F.count(F.lit(1)).alias("different"), F.min("first").alias("low"),
                                        F.max("first").alias("high")).where("low < high").select("key", "different"))
    references = stored(_with_places(found, firsts.join(varied, "key"), total).where("first = doc_id")
                        .select("key", "digest", "different", "doc_id", "version", "start", "n"))
    # A document may hold a stretch many times; its text is needed once.
    once = references.groupBy("key", "digest", "doc_id", "n").agg(F.min(F.struct("version", "start")).alias("place"))
    wanted = once.groupBy("doc_id", "place.version").agg(
        F.collect_list(F.struct("key", "digest", F.col("place.start").alias("start"), "n")).alias("wanted"))
    texts = stored(rows.join(wanted, ["doc_id", "version"]).select("doc_id", "text", "wanted").mapInArrow(
        _cut(length), "key long, digest long, doc_id long, words string"))
    many = references.where(F.col("different") > crowded).select("key").distinct()
    matched = (texts.join(many, "key", "left_anti").repartition("key").sortWithinPartitions("key", "doc_id")
               .mapInArrow(_match(length), "key long, digest long, at int")
               .union(_match_singly(texts.join(many, "key"), length)))

    repeats = copies.union(references.join(matched, ["key", "digest"]).select(
        "doc_id", "version", F.col("start") + F.col("at"), F.lit(1)))
    spans = repeats.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return (rows.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_remove(length), "doc_id long, n_words long, n_removed long, kept string"))
