"""Near-duplicate documents by MinHash, with odd sketches to judge candidates.

A document is its set of word shingles.  Bands of MinHash values bring similar
documents into common buckets.  An odd sketch folds further MinHash samples of
a set into a bitmap by parity: the bits in which two bitmaps differ tell how
many samples differ, most precisely for sets that are much alike.  Only pairs
that pass this test are compared on their full sets.

Documents with equal sets are one node.  In a bucket, members are compared with
one pivot at a time, so a bucket of any size yields a row for each member.  What
the pivots leave apart is compared directly where few share a bucket.  Where
many do, each set is described by how it differs from the centre of all: this
tells for most of them, without a look at pairs, that they are linked with the
set nearest to the centre, or that they can't be linked with any other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import scramble, text_bytes, word_hashes
from tidemark.llm.components import components
from tidemark.llm.stored import stored

#: The share of links that bands may miss at the similarity asked for.
MISSED = 1e-4
#: Most MinHash values in a band; fewer are taken where more than BANDS bands would be needed.
ROWS, BANDS = 5, 100
#: Samples and bits of an odd sketch; a power of two.
SKETCH_BITS = 1024
#: Most nodes that are compared in pairs without a centre, and sets that choose a centre by majority.
FEW, VOTERS = 16, 9
#: Parts into which the loose nodes of a circle are dealt, so that one task needn't compare them all.
PARTS = 8
_BIN_SHIFT = np.uint64(64 - SKETCH_BITS.bit_length() + 1)


def band_shape(similarity: float) -> tuple[int, int]:
    """How many bands of how many MinHash values bring sets of this similarity together."""
    for rows in range(ROWS, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-min(similarity ** rows, 1 - 1e-9)))
        if bands <= BANDS:
            break
    return bands, rows


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order."""
    hashes, offsets = word_hashes(*text_bytes(column))
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        joined[:len(hashes) - k] = scramble(joined[:len(hashes) - k] + hashes[k:] + np.uint64(k))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(joined[a:b - words + 1])
        elif b > a:  # too short for a shingle: the whole sequence stands for one
            digest = hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest()
            yield np.frombuffer(digest, np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _signatures(sets: list[np.ndarray], n_bands: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The bands of each set, and its odd sketch followed by its size; none may be empty."""
    values, sizes = np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    factors = np.random.default_rng(5).integers(0, 2**63, n_bands * n_rows, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.empty((len(sets), len(factors)), np.uint64)
    mixed = np.empty_like(values)
    for k, factor in enumerate(factors):
        np.multiply(values, factor, out=mixed)
        least[:, k] = np.minimum.reduceat(mixed, starts)
    bands = np.zeros((len(sets), n_bands), np.uint64)
    for row in range(n_rows):
        bands = scramble(bands + least[:, row::n_rows])
    bands = scramble(bands + np.arange(n_bands, dtype=np.uint64))

    # One sample for each leading part of the hash: the least value that has it.
    owner = np.repeat(np.arange(len(sets)), sizes)
    part = owner * SKETCH_BITS + (values >> _BIN_SHIFT).astype(np.int64)
    sample = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    bit = (scramble(values[sample]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    parity = np.bincount(owner[sample] * SKETCH_BITS + bit, minlength=len(sets) * SKETCH_BITS) & 1
    sketches = np.packbits(parity.astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.int64)
    return bands.view(np.int64), np.column_stack([sketches, sizes])


def _lists(table: np.ndarray) -> pa.Array:
    offsets = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(table).ravel()))


def _sign(words: int, n_bands: int, n_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                sets = list(shingle_sets(rows.column(1), words))
                full = np.flatnonzero([len(s) > 0 for s in sets])
                bands = np.zeros((len(sets), n_bands), np.int64)
                sketches = np.zeros((len(sets), SKETCH_BITS // 64 + 1), np.int64)
                if len(full):
                    bands[full], sketches[full] = _signatures([sets[i] for i in full], n_bands, n_rows)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    _lists(bands), _lists(sketches)], ["doc_id", "n_shingles", "digest", "bands", "sketch"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                sets = pa.array([s.view(np.int64) for s in shingle_sets(rows.column(1), words)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([rows.column(0), sets], ["doc_id", "shingles"])
    return run


def differing_bits(a: str, b: str) -> Column:
    """Bits in which the bitmaps of two sketches differ."""
    return sum((F.bit_count(F.element_at(a, i + 1).bitwiseXOR(F.element_at(b, i + 1)))
                for i in range(SKETCH_BITS // 64)), F.lit(0))


def may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether two sketches allow for the similarity, within five standard deviations.

    Sets of this similarity differ in a known number of shingles.  One of them
    flips a bit if it is the least of its part in its own set, and a second one
    if the other set has another sample there.  Flips that meet cancel out.
    """
    size = F.element_at(a, SKETCH_BITS // 64 + 1) + F.element_at(b, SKETCH_BITS // 64 + 1)
    union = size / (1 + similarity)
    load = union / SKETCH_BITS
    once = F.exp(-load)
    twice = (1 - once) / load - once
    mean = once + 2 * twice
    flips = (1 - similarity) * union
    most = flips * mean + 5 * F.sqrt(flips * (once + 4 * twice - mean * mean) + 1)
    folded = SKETCH_BITS / 2 * (1 - F.exp(-2 * most / SKETCH_BITS))
    spread = F.least(most * math.sqrt(2 / SKETCH_BITS), F.lit(math.sqrt(SKETCH_BITS) / 2))
    return differing_bits(a, b) <= folded + 4 * spread


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .withColumn("common", F.size(F.array_intersect("x", "y")))
            .where(100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common")))
            .select("a", "b"))


def _circles(members: DataFrame) -> DataFrame:
    """Buckets that have members in common, as one: ``circle``, ``node``, ``label`` and the number ``of`` its nodes."""
    first = members.groupBy("bucket").agg(F.min(F.xxhash64("node")).alias("circle"))
    least = members.join(first, "bucket").groupBy("node").agg(F.min("circle").alias("circle"))
    circle = members.join(least, "node").groupBy("bucket").agg(F.min("circle").alias("circle"))
    inside = stored(members.join(circle, "bucket").select("circle", "node", "label").distinct())
    return inside.join(inside.groupBy("circle").agg(F.count("*").alias("of")), "circle")


def _around_centres(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each set differs from the centre of its circle, the shingles that most of a few voters have.

    Let ``apart`` be the shingles that only the set or only the centre has.  Two
    sets then differ in both their numbers less twice what these have in common.
    So they are similar enough if their ``excess`` adds up to no more than
    ``2 * (100 + percent)`` for each shingle in common.  This holds for any centre.
    """
    sets = sets.withColumnRenamed("doc_id", "node")
    voters = crowds.groupBy("circle", F.pmod(F.xxhash64("node"), F.lit(VOTERS)).alias("seat")).agg(F.min("node").alias("node"))
    votes = (voters.join(sets, "node").select("circle", F.explode("shingles").alias("shingle"))
             .groupBy("circle", "shingle").agg(F.count("*").alias("votes")))
    centres = (votes.join(voters.groupBy("circle").agg(F.count("*").alias("seats")), "circle").where("2 * votes > seats")
               .groupBy("circle").agg(F.collect_list("shingle").alias("centre")))
    centre = F.coalesce("centre", F.array().cast("array<long>"))
    return (crowds.join(centres, "circle", "left").join(sets, "node")
            .select("circle", "node", "label", F.size("shingles").alias("size"),
                    F.concat(F.array_except("shingles", centre), F.array_except(centre, "shingles")).alias("apart"))
            .withColumn("excess", (100 + percent) * F.size("apart") - (100 - percent) * F.col("size")))


def _links_left(members: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all similar nodes of a bucket whose labels still differ."""
    circles = _circles(members)
    few = circles.where(F.col("of") <= FEW).join(sketches, "node")
    left, right = (few.select("circle", F.col("node").alias(n), F.col("label").alias(f"l{n}"), F.col("sketch").alias(s))
                   for n, s in (("a", "x"), ("b", "y")))
    pairs = left.join(right, "circle").where((F.col("la") < F.col("lb")) & may_be_similar("x", "y", percent / 100))

    placed = stored(_around_centres(circles.where(F.col("of") > FEW), sets, percent))
    hubs = placed.groupBy("circle").agg(F.min(F.struct("excess", "node")).alias("hub"))
    placed = placed.join(hubs, "circle").withColumn(
        "loose", (F.col("excess") + F.col("hub.excess") > 0) & (F.col("node") != F.col("hub.node")))
    to_hub = placed.where("NOT loose").select(F.col("node").alias("a"), F.col("hub.node").alias("b"))

    # Loose nodes need shingles in common with a partner beyond the centre; those that no other has can't help.
    least = placed.where("loose").groupBy("circle").agg(F.min("excess").alias("least"))
    open_ = placed.join(least, "circle")
    pieces = open_.select("circle", "node", F.explode("apart").alias("piece"))
    shared = pieces.groupBy("circle", "piece").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    common = pieces.join(shared, ["circle", "piece"]).groupBy("circle", "node").agg(F.count("*").alias("common"))
    reach = 2 * (100 + percent) * F.col("common") - F.col("excess")
    able = stored(open_.join(common, ["circle", "node"]).withColumn("reach", reach)
                  .where((F.col("reach") >= F.col("least")) | F.col("loose") & (F.col("reach") >= F.col("hub.excess")))
                  .select("circle", "node", "label", "loose", "excess", "reach").join(sketches, "node"))
    a = able.where("loose").withColumn("part", F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int")).alias("a")
    b = able.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))).alias("b")
    apart = a.join(b, F.expr("a.circle = b.circle AND a.part = b.part AND a.label <> b.label AND (NOT b.loose OR a.node < b.node) "
                             "AND a.excess <= b.reach AND b.excess <= a.reach")
                   & may_be_similar("a.sketch", "b.sketch", percent / 100))
    pairs = pairs.select("a", "b").union(apart.select("a.node", "b.node")).distinct()
    return _confirmed(stored(pairs), sets, percent).union(to_hub)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, pivots: int = 3,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The component of near-duplicates of every document.

    Two documents are linked if they share at least ``percent`` of all their
    distinct shingles of ``words`` words.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, itself included) and
    ``kept`` (``doc_id`` is its component's id).  A text of fewer words is one
    shingle; a null text or one without words has none and stands alone.  Ids
    are integers; rows that repeat one share its fate, and a row without an id
    stands alone and is kept.  Other columns are ignored.  ``percent`` is above
    0; the lower it is, the more bands are made, so that whatever it is, about
    one link in 10,000 is missed at most.
    """
    if percent <= 0:
        raise ValueError(f"percent must be above 0, not {percent}")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(rows.mapInArrow(_sign(words, *band_shape(percent / 100)), "doc_id long, n_shingles long, digest binary, "
                                    "bands array<long>, sketch array<long>"))
    some = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = some.groupBy("digest").agg(F.min("doc_id").alias("node"))
    first = some.join(nodes, (some.doc_id == nodes.node) & (some.digest == nodes.digest)).drop(nodes.digest)
    keyed = first.select("node", F.explode("bands").alias("bucket"))
    crowded = keyed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    members = stored(keyed.join(crowded.select("bucket"), "bucket").distinct().withColumn("label", F.col("node")))
    near = members.select("node").distinct()
    sketches = stored(first.select("node", "sketch").join(near, "node"))
    # Full sets of those that share a bucket at all; the texts move only once.
    sets = stored(rows.join(near.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                  .mapInArrow(_sets(words), "doc_id long, shingles array<long>"))

    labels = near.withColumn("label", F.col("node"))
    for step in range(pivots + 1):
        mixed = (members.groupBy("bucket").agg(
            F.min(F.struct(F.xxhash64("node", F.lit(step)).alias("order"), "node", "label")).alias("pivot"),
            F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high"))
        if step < pivots:
            pairs = members.join(mixed, "bucket").where("label <> pivot.label").select(
                F.col("node").alias("a"), F.col("pivot.node").alias("b")).distinct()
            # Of its pivots, each node is compared with the one most like it; the last step misses none.
            judged = (_with_sketches(pairs, sketches).where(may_be_similar("x", "y", percent / 100))
                      .groupBy("a").agg(F.min(F.struct(differing_bits("x", "y"), "b")).alias("best"))
                      .select("a", "best.b"))
            links = _confirmed(stored(judged), sets, percent)
        else:
            links = _links_left(members.join(mixed.select("bucket"), "bucket"), sketches, sets, percent)
        of = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
        to = labels.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        joined = components(links.join(of, "a").join(to, "b").select("la", "lb"))
        labels = stored(labels.join(joined, labels.label == joined.node, "left").drop(joined.node)
                        .select("node", F.coalesce("component", "label").alias("label")))
        if step < pivots:
            members = stored(members.join(mixed.select("bucket"), "bucket").drop("label").join(labels, "node"))

    found = nodes.join(labels, "node", "left").select(
        F.col("digest").alias("set"), F.coalesce("label", "node").alias("component"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return (signed.join(found, signed.digest == found.set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")) | F.col("doc_id").isNull()))


def _with_sketches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    return (pairs.join(sketches.select(F.col("node").alias("a"), F.col("sketch").alias("x")), "a")
            .join(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("y")), "b"))
