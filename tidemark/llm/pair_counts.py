"""Counts of very many distinct keys in dense vectors under a minimal perfect hash.

The hash gives each of n known keys its own number below n and takes a few bits
a key.  The keys are parted into shards of bounded size, each with a hash and a
vector of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import scramble
from tidemark.llm.stored import stored

#: Keys of a shard, counts that one task enters into a vector, and vectors that one task adds up.
SHARD_KEYS, ENTERED, ADDED = 500_000, 2_000_000, 16


class PerfectHash:
    """Numbers the keys that it was built for from 0 without gaps; other keys get any number.

    Each level is a row of bits, about two for each key still left.  A key that
    no other key meets sets its bit and is numbered by the bits set before it;
    the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.words, self.sizes = [], []
        while len(keys):
            self.sizes.append(64 * (len(keys) // 32 + 1))
            at = self._place(keys, len(self.sizes) - 1)
            alone = np.bincount(at, minlength=self.sizes[-1]) == 1
            self.words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[at]]
        set_bits = np.bitwise_count(np.concatenate([*self.words, np.zeros(1, np.uint64)])).astype(np.int64)
        self.before = np.cumsum(set_bits) - set_bits

    def _place(self, keys: np.ndarray, level: int) -> np.ndarray:
        mixed = scramble(keys.astype(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15))
        return (mixed % np.uint64(self.sizes[level])).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, left, base = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.words):
            at = self._place(keys[left], level)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = self.before[base + (at[hit] >> 6)] + below[hit]
            left, base = left[~hit], base + len(words)
        return found


class Counts:
    """The count of every known key, and 0 for any other."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.hash = PerfectHash(keys)
        place = self.hash(keys)
        self.keys, self.counts = np.empty_like(keys), np.empty_like(counts)
        self.keys[place], self.counts[place] = keys, counts

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        place = self.hash(keys)
        return np.where(self.keys[place] == keys, self.counts[place], 0)


def _vector(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _row(shard: int, slot: int, values: np.ndarray) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int64()), "slot": pa.array([slot], pa.int64()),
                     "values": pa.array([values.tobytes()], pa.binary())})


def _gather(table: pa.Table) -> pa.Table:
    return _row(table["shard"][0].as_py(), 0, np.sort(table["key"].to_numpy()))


def _enter(entries: pa.Table, shard: pa.Table) -> pa.Table:
    """Add counts into a vector, each at the number of its key."""
    keys, at = _vector(shard["values"]), entries["key"].to_numpy()
    # A key's number is its place in the vector; the hash is the same in every task.
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, PerfectHash(keys)(at), entries["n"].to_numpy())
    return _row(shard["shard"][0].as_py(), shard["slot"][0].as_py(), sums)


def _add(vectors: pa.Table) -> pa.Table:
    values = np.stack([np.frombuffer(v, np.int64) for v in vectors["values"].to_pylist()])
    return _row(vectors["shard"][0].as_py(), vectors["slot"][0].as_py(), values.sum(axis=0))


def count_keys(entries: DataFrame) -> DataFrame:
    """The total ``n`` of every distinct ``key``, as one row for each shard.

    Returns ``shard``, ``keys`` and ``counts``: 64-bit numbers as bytes, the
    counts in the order in which the hash of the keys numbers them.
    """
    distinct = stored(entries.select("key").distinct())
    shards = max(-(-distinct.count() // SHARD_KEYS), 1)
    slots = max(-(-entries.count() // (shards * ENTERED)), 1)
    shard = F.pmod(F.xxhash64("key"), F.lit(shards))
    layout = "shard long, slot long, values binary"
    known = stored(distinct.withColumn("shard", shard).groupBy("shard").applyInArrow(_gather, layout))
    spread = known.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)).cast("array<long>")))
    sums = (entries.withColumn("shard", shard).withColumn("slot", F.pmod(F.spark_partition_id(), F.lit(slots)).cast("long"))
            .groupBy("shard", "slot").cogroup(spread.groupBy("shard", "slot")).applyInArrow(_enter, layout))
    while slots > 1:
        slots = -(-slots // ADDED)
        sums = (sums.withColumn("slot", F.floor(F.col("slot") / F.lit(ADDED)))
                .groupBy("shard", "slot").applyInArrow(_add, layout))
    return known.select("shard", F.col("values").alias("keys")).join(
        sums.select("shard", F.col("values").alias("counts")), "shard")


def load(shards: list[tuple[bytes, bytes]]) -> Counts:
    """The counts of some shards together, each given by its keys and counts."""
    keys = [np.frombuffer(k, np.int64) for k, _ in shards]
    counts = [np.frombuffer(c, np.int64)[PerfectHash(k)(k)] for k, (_, c) in zip(keys, shards, strict=True)]
    return Counts(np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.int64), *counts]))
