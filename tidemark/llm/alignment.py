"""Aligning the tokens of two tokenizers by the bytes that they cover.

Both tokenizers read a text with one space before it.  Where a token of each
ends at the same byte, the two are *linked*, and these places cut the tokens
into groups that cover the same bytes.

Neither tokenizer has a token that reaches from another character into a space
after it, so texts are cut there, and each distinct piece that a task remembers
is tokenized and aligned only once.  The aligned tokens are stored.  From them, one
pass counts how often every pair of ids is linked, and another looks the counts up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import pair_counts
from tidemark.llm.arrays import ranges, text_bytes, unit_bounds
from tidemark.llm.id_files import BYTE_SIGNS
from tidemark.llm.stored import stored

#: Rows that are aligned together; distinct pieces that a task remembers, and their bytes.
ROWS, PIECES, REMEMBERED = 200, 250_000, 32 << 20
#: Distinct pairs whose counts travel to all tasks at a time; each takes about 20 bytes.
TABLE_KEYS = 2_000_000
SHIFT = 32
#: An aligned token is its id times four plus one of these.
FIRST, FIRST_LINKED, SECOND, SECOND_LINKED = range(4)
#: What follows the id of each kind in the text of the groups.
MARKS = ",|,;"


class Vocabulary:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def covers(self, ids: np.ndarray, of: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether the tokens of each text give back its bytes; ``of`` is each token's text."""
        sizes = np.diff(offsets)
        right = np.bincount(of, self.sizes[ids], len(sizes)).astype(np.int64) == sizes
        ids = ids[right[of]]
        inside = np.repeat(right, sizes)
        same = data[inside] == self.data[ranges(self.starts[ids], self.sizes[ids])]
        right[np.repeat(np.arange(len(sizes)), sizes)[inside][~same]] = False
        return right


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), np.repeat(np.arange(len(lists)), sizes)


class Aligner:
    """Aligns text columns, remembering the pieces met so far.

    For each piece there are its tokens, group by group and the first kind before
    the second, or none if they don't give back its bytes.
    """

    def __init__(self, first: str, second: str):
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        signs = {sign: byte for byte, sign in BYTE_SIGNS.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        self.space = self.second.piece_to_id("▁")
        self.vocabularies = (
            Vocabulary([bytes(signs.get(c, 0) for c in self.first.id_to_token(i)) for i in range(self.first.get_vocab_size())]),
            Vocabulary([bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size = 0
        self.right = np.zeros(0, bool)
        self.tokens, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Tokenize and align some new pieces, all at once."""
        data, offsets = text_bytes(pa.array(pieces, pa.large_string()))
        # The second tokenizer puts a space before what it reads, but not before nothing.
        # One by one: in batches the first tokenizer starts a thread for each core, and each keeps memory of its own.
        tokens = (_flat([self.first.encode(p, add_special_tokens=False).ids for p in pieces]),
                  _flat([ids or [self.space] for ids in self.second.encode([p[1:] for p in pieces], num_threads=1)]))
        right = np.logical_and(*(v.covers(*t, data, offsets) for v, t in zip(self.vocabularies, tokens, strict=True)))

        (one, of_one), (other, of_other) = ((ids[right[of]], of[right[of]]) for ids, of in tokens)
        ends = [np.cumsum(v.sizes[ids]) for v, ids in zip(self.vocabularies, (one, other), strict=True)]
        is_end = np.zeros((2, len(data) + 1), bool)
        is_end[0, ends[0]] = is_end[1, ends[1]] = True
        linked, there = is_end[1, ends[0]], is_end[0, ends[1]]
        # Before a token stand those of its own kind and the other kind's of earlier groups, or of its own group too.
        aligned = np.empty(len(one) + len(other), np.int32)
        earlier = np.append(0, np.flatnonzero(there) + 1)[np.cumsum(linked) - linked]
        aligned[np.arange(len(one)) + earlier] = 4 * one + np.where(linked, FIRST_LINKED, FIRST)
        earlier = (np.flatnonzero(linked) + 1)[np.cumsum(there) - there]
        aligned[np.arange(len(other)) + earlier] = 4 * other + np.where(there, SECOND_LINKED, SECOND)

        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))
        self.size += len(data)
        self.right = np.concatenate([self.right, right])
        self.tokens = np.concatenate([self.tokens, aligned])
        counts = np.bincount(of_one, minlength=len(pieces)) + np.bincount(of_other, minlength=len(pieces))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The aligned tokens of the column, and where each row's tokens begin.

        A row whose tokens cover other bytes than its text has none.
        """
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        bounds = unit_bounds(data, offsets)[:-1]
        bounds = np.append(bounds[data[bounds] == 32], len(data))
        pieces = pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
            None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        if len(self.known) > PIECES or self.size > REMEMBERED:
            self._forget()
        distinct = pieces.dictionary.to_pylist()
        places = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(places < 0)
        if len(new):
            places[new] = len(self.known) + np.arange(len(new))
            self._learn([distinct[i] for i in new])
        which = places[pieces.indices.to_numpy()]
        rows = np.searchsorted(bounds, offsets)
        wrong = np.concatenate([[0], np.cumsum(~self.right[which])])[rows]
        which = which[np.repeat(np.diff(wrong) == 0, np.diff(rows))]
        rows = np.concatenate([[0], np.cumsum(np.where(np.diff(wrong) == 0, np.diff(rows), 0))])
        counts = self.ends[which + 1] - self.ends[which]
        return self.tokens[ranges(self.ends[which], counts)], np.concatenate([[0], np.cumsum(counts)])[rows]


@lru_cache(maxsize=2)
def load_aligner(first: str, second: str) -> Aligner:
    """The aligner of two vocabulary files, kept for as long as the process lives."""
    return Aligner(first, second)


def _packed(tokens: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The aligned tokens of each row, compressed.

    Plain ones take several times the bytes of their text, and whoever reads them back gets thousands of rows at once.
    """
    codec = pa.Codec("zstd", 1)
    return pa.array([codec.compress(tokens[start:end], asbytes=True) for start, end in pairwise(starts)], pa.binary())


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The aligned tokens of some rows, and where each row's tokens begin."""
    rows = [np.frombuffer(pa.input_stream(pa.py_buffer(row), "zstd").read(), np.int32) for row in column.to_pylist()]
    return np.concatenate([np.zeros(0, np.int32), *rows]), np.cumsum([0, *map(len, rows)])


def _align_texts(first: str, second: str):
    """The aligned tokens of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(first, second)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), _packed(*aligner(rows.column("text")))], ["doc_id", "tokens"])
    return run


def _links(tokens: np.ndarray) -> np.ndarray:
    """The pair of ids of every link."""
    one, other = (tokens[tokens & 3 == kind].astype(np.int64) >> 2 for kind in (FIRST_LINKED, SECOND_LINKED))
    return one << SHIFT | other


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every linked pair of ids with its number in some rows."""
    for batch in batches:
        keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, batch.num_rows, ROWS):
            pairs, times = np.unique(_links(_unpacked(batch.column("tokens").slice(at, ROWS))[0]), return_counts=True)
            keys.append(pairs)
            counts.append(times)
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(place, np.concatenate(counts), len(key)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])


@lru_cache(maxsize=2)
def _written(ids: int) -> pa.Array:
    """Every aligned token with an id below the given one as it is written in a group."""
    return pa.array([f"{i}{mark}" for i in range(ids) for mark in MARKS], pa.large_string())


def _look_up(counts, best, ids: int, last: bool):
    """Add what the given counts say about each row's links; the last time, write the groups instead of the tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                tokens, starts = _unpacked(rows.column("tokens"))

                def total(values: np.ndarray, starts: np.ndarray = starts) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[starts])
                linked = np.concatenate([[0], np.cumsum(tokens & 3 == SECOND_LINKED)])[starts]
                pairs, place = np.unique(_links(tokens), return_inverse=True)
                found = counts.value(pairs)
                is_best = (found > 0) & (found == best.value[pairs & ((1 << SHIFT) - 1)])
                of_first = total(tokens & 3 < SECOND)
                kept, groups = rows.column("tokens"), pa.nulls(rows.num_rows, pa.string())
                if last:
                    text, ends = text_bytes(_written(ids).take(pa.array(tokens)))
                    kept, groups = pa.nulls(rows.num_rows, pa.binary()), pa.Array.from_buffers(pa.large_string(), rows.num_rows, [
                        None, pa.py_buffer(np.ascontiguousarray(ends[starts])), pa.py_buffer(np.ascontiguousarray(text))]).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), kept, pa.array(of_first), pa.array(np.diff(starts) - of_first), pa.array(np.diff(linked)),
                     pc.add(rows.column("n_best"), pa.array(total(is_best[place], linked))),
                     pc.add(rows.column("count_sum"), pa.array(total(found[place], linked))), groups],
                    ["doc_id", "tokens", "n_a", "n_b", "n_links", "n_best", "count_sum", "groups"])
    return run


def _best_of_second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The highest count that each id of the second tokenizer has in a shard."""
    for batch in batches:
        for shard in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            table = pair_counts.load([shard])
            ids = table.keys & ((1 << SHIFT) - 1)
            highest = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
            np.maximum.at(highest, ids, table.counts)
            seen = np.flatnonzero(highest)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(highest[seen])], ["id", "highest"])


def align(docs: DataFrame, first: str, second: str, id_column: str = "doc_id", text_column: str = "text",
          table_keys: int = TABLE_KEYS) -> DataFrame:
    """Align every text's tokens of a byte-level vocabulary and of a sentencepiece model.

    Returns for each row ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_links``, ``n_best`` (links whose pair is linked as often as any pair with
    the same second id in all texts), ``count_sum`` (how often each link's pair is
    linked in all texts, added up) and ``groups``, such as ``7,8|5;9|6,4``.  A
    group ends with its only link, so there are as many.  A text that is null or
    empty, or that either tokenizer doesn't give back byte for byte, has no
    tokens.  Other columns are ignored.

    The counts travel to all tasks, ``table_keys`` pairs at a time; if there are
    more, the aligned tokens are read once for each part.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    aligned = stored(rows.mapInArrow(_align_texts(first, second), f"doc_id {id_type}, tokens binary"))
    entries = stored(aligned.select("tokens").mapInArrow(_count_pairs, "key long, n long"))
    table = stored(pair_counts.count_keys(entries))
    # No more ids than the second vocabulary has.
    highest = table.mapInArrow(_best_of_second, "id long, highest long").groupBy("id").agg(F.max("highest").alias("highest")).toArrow()
    best = np.zeros(1 + (pc.max(highest["id"]).as_py() or 0), np.int64)
    best[highest["id"].to_numpy()] = highest["highest"].to_numpy()

    context = docs.sparkSession.sparkContext
    shared = context.broadcast(best)
    sizes = table.select("shard", (F.length("keys") / 8).cast("long").alias("keys")).orderBy("shard").collect()
    parts: list[list[int]] = [[]]
    held = 0
    for row in sizes:
        if parts[-1] and held + row["keys"] > table_keys:
            parts.append([])
            held = 0
        parts[-1].append(row.shard)
        held += row["keys"]
    layout = (f"doc_id {id_type}, tokens binary, n_a long, n_b long, n_links long, "
              "n_best long, count_sum long, groups string")
    ids = max(Tokenizer.from_file(first).get_vocab_size(),
              sentencepiece.SentencePieceProcessor(model_file=second).get_piece_size())
    found = aligned.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long"))
    for number, part in enumerate(parts):
        counts = context.broadcast(pair_counts.load(
            [(bytes(r.keys), bytes(r.counts)) for r in table.where(F.col("shard").isin(part)).collect()]))
        found = (stored(found) if number else found).mapInArrow(
            _look_up(counts, shared, ids, last=number == len(parts) - 1), layout)
    return found.select("doc_id", "n_a", "n_b", "n_links", "n_best", "count_sum", F.rtrim("groups", F.lit(";")).alias("groups"))
