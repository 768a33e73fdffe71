"""Token ids in compact files: variable-length codes of frequency ranks.

Ids are replaced by their rank, the commonest id being 0, and ranks are written
in one to four bytes.  Two bits for each rank, four ranks to a control byte,
say how many; control bytes and data bytes stand apart, so a reader finds every
rank by looking the control bytes up in a table and needs no loop over ids.

The files are Parquet tables, so that writing survives lost tasks and reading
works on any store that Spark reads: ``blocks`` holds some documents a row in
ascending order of id, ``vocabulary`` the id of each rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.arrays import UnitTokenizer

#: How many bytes the four ranks of each control byte take.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 500_000


#: The character that stands for each byte in the vocabulary: itself if it can be printed, else one past 255.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: chr(b) for b in PRINTED} | {
    b: chr(256 + n) for n, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> UnitTokenizer:
    """The tokenizer of a vocabulary file; special tokens in a text are plain text.

    Plain words of Latin letters go to the tokenizer's model directly, since
    normalising and splitting would leave them as they are but for their case.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model

    def encode_units(units: list[str]) -> list[list[int]]:
        words = [u.strip(" \t\n\r").lower() for u in units]
        plain = [w.isalpha() and max(w) < "\u0100" for w in words]
        ids = [[t.id for t in model.tokenize(w if w.isascii() else w.encode().decode("latin-1").translate(BYTE_SIGNS))]
               if p else None for w, p in zip(words, plain, strict=True)]
        others = [i for i, p in enumerate(plain) if not p]
        for i, e in zip(others, tokenizer.encode_batch_fast([units[i] for i in others], add_special_tokens=False),
                        strict=True):
            ids[i] = e.ids
        return ids
    return UnitTokenizer(encode_units, remember=800_000)


def encode(docs: DataFrame, vocabulary: str, end_id: int, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Ids of every text and ``end_id`` after them: ``doc_id``, ``ids``, ``width``.

    ``ids`` holds little-endian unsigned numbers of ``width`` bytes: two, or
    four in rows next to an id that needs them.  A null or empty text has the
    end id only.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 3000):
                rows = batch.slice(at, 3000)
                ids, offsets = tokenizer(rows.column(1))
                ids = np.insert(ids, offsets[1:], end_id)
                width = 2 if ids.max(initial=0) < 1 << 16 else 4
                ids = ids.astype(f"<u{width}")
                offsets = ((offsets + np.arange(len(offsets))) * width).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), rows.num_rows,
                                               [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), packed, pa.array(np.full(rows.num_rows, width, np.int32))], ["doc_id", "ids", "width"])
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, width int")


def _numbers(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each encoded row."""
    for packed, width in zip(batch.column("ids"), batch.column("width").to_pylist(), strict=True):
        yield np.frombuffer(packed.as_py(), f"<u{width}")


def frequency_ranks(encoded: DataFrame) -> DataFrame:
    """``id`` and its ``rank`` among all ids by falling frequency, ties by id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _numbers(batch):
                here = np.bincount(ids, minlength=len(total))
                here[:len(total)] += total
                total = here
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "uses"])
    uses = encoded.select("ids", "width").mapInArrow(count, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    order = Window.orderBy(F.desc("uses"), "id")
    return uses.select("id", (F.row_number().over(order) - 1).cast("int").alias("rank"))


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of some ranks."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack`` wrote."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(sizes) - sizes
    source = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(3, np.uint8)])
    ranks = source[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(sizes > byte)
        ranks[longer] |= source[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def write(encoded: DataFrame, path: str) -> None:
    """Write the ids that ``encode`` returns to a new folder, in ascending order of doc_id.

    Null ids come first; rows that repeat an id stand next to each other.
    ``encoded`` is read several times, so it should be a stored table.
    """
    spark = encoded.sparkSession
    frequency_ranks(encoded).write.parquet(f"{path}/vocabulary")
    vocabulary = _vocabulary(spark, path)["id"].to_numpy()
    by_id = np.zeros(vocabulary.max(initial=0) + 1, np.uint32)
    by_id[vocabulary] = np.arange(len(vocabulary))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, docs, ids, held = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            control, data = pack(by_id[np.concatenate(ids)])
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "doc_ids": docs, "counts": [len(i) for i in ids],
                "control": control, "data": data}], schema)
        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                            ("counts", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])
        for batch in batches:
            for doc_id, numbers in zip(batch.column("doc_id").to_pylist(), _numbers(batch), strict=True):
                docs.append(doc_id)
                ids.append(numbers)
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield row()
                    block, docs, ids, held = block + 1, [], [], 0
        if docs:
            yield row()

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, "part int, block int, doc_ids array<long>, counts array<long>, control binary, data binary")
     .write.parquet(f"{path}/blocks"))


def _vocabulary(spark: SparkSession, path: str) -> pd.DataFrame:
    """Ids by rank; as long as the vocabulary, whatever the number of documents."""
    return spark.read.parquet(f"{path}/vocabulary").toPandas().sort_values("rank")


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``part``, ``block``, ``place``, ``ids``.

    ``place`` counts the ids before the document in its block; ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    of_rank = _vocabulary(spark, path)["id"].to_numpy().astype("<u4")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, docs, counts, control, data = (c[row].as_py() for c in batch.columns)
                ids = of_rank[unpack(control, data, sum(counts))]
                ends = np.cumsum(counts)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, pa.int64()), pa.array([part] * len(docs), pa.int32()),
                    pa.array([block] * len(docs), pa.int32()), pa.array(ends - counts, pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(docs), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["doc_id", "part", "block", "place", "ids"])
    return (spark.read.parquet(f"{path}/blocks")
            .select("part", "block", "doc_ids", "counts", "control", "data")
            .mapInArrow(documents, "doc_id long, part int, block int, place long, ids binary"))


def summarise(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a folder stands in the stream of all its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``.
    """
    docs = read(spark, path).select(
        "doc_id", "part", "block", "place", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    sizes = spark.read.parquet(f"{path}/blocks").select(
        "part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("ids").alias("ids"))
             .select("part", F.coalesce(F.sum("ids").over(before(Window.orderBy("part"))), F.lit(0)).alias("part_start")))
    blocks = sizes.withColumn("block_start", F.coalesce(
        F.sum("ids").over(before(Window.partitionBy("part").orderBy("block"))), F.lit(0))).drop("ids")
    return (docs.join(blocks, ["part", "block"]).join(parts, "part")
            .select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("place")).alias("start"),
                    "n_tokens", "ids_crc32"))
