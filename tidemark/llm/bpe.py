"""Byte-level BPE encoding and decoding of whole texts.

A text longer than ``chunk`` characters is cut into chunks that overlap.  They
are pre-tokenised in parallel, each from its own start.  Matches depend only on
the text after their start, so two neighbours agree from the first boundary
that both find in their overlap; there the text is parted into pieces, which
are encoded on their own.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import UnitTokenizer

#: Splits text into pre-tokens: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters that the pattern may look at past the end of a match.
LOOKAHEAD = 3


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: one base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> UnitTokenizer:
    """The tokenizer of a vocabulary file, kept for as long as the process lives."""
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path),
                                 special_tokens={})
    return UnitTokenizer(lambda units: [encoding.encode_ordinary(u) for u in units])


def boundaries(text: str, start: int, end: int) -> list[int]:
    """Pre-token boundaries in ``text[start:end]``, reading from the text's start.

    Only those that what follows the text can't move, and that stand after a
    character that isn't white space: there a piece may end without changing
    its last match.
    """
    last = len(text) - LOOKAHEAD
    return [m.end() for m in regex.finditer(SPLIT_PATTERN, text)
            if start <= m.end() < min(end, last) and not text[m.end() - 1].isspace()]


def _cut(chunk: int, overlap: int):
    """Rows of long texts into rows of overlapping chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, digest, copies, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_id] * len(parts), batch.schema.field(0).type),
                    pa.array([digest] * len(parts), pa.string()), pa.array([copies] * len(parts), pa.int64()),
                    pa.array(range(len(parts)), pa.int32()),
                    pa.array([text[p:p + chunk + overlap] for p in parts], pa.string())],
                    ["doc_id", "digest", "copies", "part", "text"])
    return run


def _find_boundaries(chunk: int, overlap: int):
    """Adds the boundaries in the overlaps with the chunk before and after."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            head = [boundaries(t[:overlap + LOOKAHEAD], 0, overlap) for t in texts]
            tail = [[b - chunk for b in boundaries(t, chunk, chunk + overlap)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(head, pa.list_(pa.int32())), pa.array(tail, pa.list_(pa.int32()))],
                [*batch.schema.names, "head", "tail"])
    return run


def _encode(path: str):
    """Replaces the last column, ``text``, by ``ids``; ids that are there already stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids, offsets = tokenizer(rows.column("text"))
                ids = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], ids], [*rows.schema.names[:-1], "ids"])
    return run


def _with_text_as_ids(frame: DataFrame, path: str) -> DataFrame:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields[:-1]]
    return frame.mapInArrow(_encode(path), ", ".join([*kept, "ids array<int>"]))


def encode(docs: DataFrame, ranks: str, chunk: int = 65_536, overlap: int = 4_096,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, without special tokens: ``doc_id``, ``ids``.

    ``ranks`` is the path of the vocabulary file.  A null or empty text has no
    ids; every row gives a row, repeated ones too.  Other columns are ignored.
    A text whose chunks never agree on a boundary, such as one word of many
    thousand letters, is encoded in one piece.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    short = _with_text_as_ids(rows.where(F.length("text") <= chunk), ranks)

    # Rows that repeat an id and its text are cut once and counted.
    long = (rows.where(F.length("text") > chunk).groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies"))
            .select("doc_id", F.sha2("text", 256).alias("digest"), "copies", "text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, digest string, copies long, part int, text string"
    chunks = (long.mapInArrow(_cut(chunk, overlap), columns)
              .repartition("doc_id", "digest", "part")
              .mapInArrow(_find_boundaries(chunk, overlap), f"{columns}, head array<int>, tail array<int>"))
    document = Window.partitionBy("doc_id", "digest")
    order = document.orderBy("part")
    shared = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    pieces = (chunks.withColumn("start", F.when(F.col("part") == 0, 0).otherwise(shared))
              .withColumn("agreed", F.min(F.col("start").isNotNull()).over(document))
              .withColumn("end", F.lead("start").over(order) + chunk)
              .withColumn("end", F.when(F.col("agreed"), F.coalesce("end", F.length("text")))
                          .otherwise(F.least(F.lit(chunk), F.length("text"))))
              .withColumn("start", F.when(F.col("agreed"), F.col("start")).otherwise(0))
              .withColumn("text", F.expr("substring(text, start + 1, end - start)")))
    agreed = (_with_text_as_ids(pieces.where("agreed").select("doc_id", "digest", "copies", "part", "text"), ranks)
              .groupBy("doc_id", "digest", "copies")
              .agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("pieces"))
              .select("doc_id", "copies", F.flatten("pieces.ids").alias("ids")))
    whole = _with_text_as_ids(
        pieces.where("NOT agreed").groupBy("doc_id", "digest", "copies")
        .agg(F.sort_array(F.collect_list(F.struct("part", "text"))).alias("pieces"))
        .select("doc_id", "copies", F.concat_ws("", "pieces.text").alias("text")), ranks)
    repeated = (agreed.unionByName(whole)
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc_id", "ids"))
    return short.unionByName(repeated)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Adds ``decoded``, the concatenated bytes of the column ``ids``.

    They are the UTF-8 bytes of the text for ids that ``encode`` made; other
    ids may give bytes that aren't valid UTF-8.  Null ids give no bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_ranks(ranks)
        by_id = [b""] * (max(tokens.values()) + 1)
        for token, rank in tokens.items():
            by_id[rank] = token
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                decoded = pa.array([b"".join([by_id[i] for i in ids or ()])
                                    for ids in rows.column("ids").to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded], [*rows.schema.names, "decoded"])
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields]
    return encoded.mapInArrow(run, ", ".join([*fields, "decoded binary"]))

