"""Hard negatives: rows of another label that are nearly as close as a positive.

Vectors of small whole numbers are scored exactly without multiplying them.  A
candidate is kept as bit planes: one byte holds the same bit of eight
neighbouring components.  For each eight components of an anchor a table holds
the sums of all their subsets.  A plane's byte then looks up what that plane
adds to the score, and the planes are shifted and added up.

Anchors and candidates meet in blocks of bounded size, each pair of blocks in a
task of its own.  Each task returns only the best rows of its block, from which
the best of all are chosen.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored

#: Anchors and candidates of a block, about; and those whose scores are held at a time.
ANCHORS, CANDIDATES = 2048, 32768
TOGETHER = 256, 2048
#: Components must be below this, so that scores fit 64 bits.
LARGEST = 1 << 26

BEST = "anchor_id long, positive_id long, positive_score long"
FOUND = BEST + ", negative_id long, negative_score long"


def planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of shape (vectors, bits, groups of eight components), the lowest bit first."""
    return np.stack([np.packbits(vectors >> bit & 1, axis=1, bitorder="little") for bit in range(bits)], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """The sums of all subsets of each eight components: shape (groups, 256, anchors)."""
    parts = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((parts.shape[0], 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + parts[:, bit:bit + 1]
    return sums


def scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    total = np.zeros((len(packed), sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for bit in reversed(range(packed.shape[1])):
        total += total
        for group in range(len(sums)):
            np.take(sums[group], packed[:, bit, group], axis=0, out=found)
            # The highest bit of a negative number counts against it.
            (np.subtract if bit == packed.shape[1] - 1 else np.add)(total, found, out=total)
    return total


def _matrix(column: pa.ChunkedArray, dtype: type, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), *shape)


def _meet(bits: int, width: int, choose: Callable, names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Score a block of anchors against a block of candidates and keep what ``choose`` picks.

    ``choose`` gets an anchor's row, and the candidates' ids, labels and scores
    in order of their ids, and returns tuples.
    """
    wide = np.int64 if 2 * bits + width.bit_length() > 31 else np.int32

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids, labels = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
        packed = _matrix(candidates.column("planes"), np.uint8, (bits, width // 8))
        rows: list[tuple] = []
        for at in range(0, len(anchors), TOGETHER[0]):
            some = anchors.slice(at, TOGETHER[0])
            sums = subset_sums(_matrix(some.column("vector"), np.int32, (width,)).astype(wide))
            found = np.concatenate([np.zeros((0, len(some)), wide)] + [
                scores(sums, packed[i:i + TOGETHER[1]]) for i in range(0, len(packed), TOGETHER[1])]).T.copy()
            for anchor, row in zip(some.drop_columns(["vector"]).to_pylist(), found, strict=True):
                rows += choose(anchor, ids, labels, row)
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        return pa.table({name: pa.array(values, pa.int64()) for name, values in zip(names, columns, strict=True)})
    return run


def _positives(count: int):
    def choose(anchor: dict, ids: np.ndarray, labels: np.ndarray, row: np.ndarray) -> list[tuple]:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        best = same[np.argsort(-row[same], kind="stable")[:count]]
        return [(anchor["vec_id"], i, s) for i, s in zip(ids[best].tolist(), row[best].tolist(), strict=True)]
    return choose


def _negatives(count: int, least: int, most: int):
    def choose(anchor: dict, ids: np.ndarray, labels: np.ndarray, row: np.ndarray) -> list[tuple]:
        other = np.flatnonzero(labels != anchor["label"])
        other = other[np.argsort(-row[other], kind="stable")]
        percent, rows = row[other].astype(np.int64) * -100, []
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            start, end = np.searchsorted(percent, -most * score), np.searchsorted(percent, -least * score, "right")
            best = other[start:min(end, start + count)]
            rows += [(anchor["vec_id"], positive["positive_id"], score, i, s)
                     for i, s in zip(ids[best].tolist(), row[best].tolist(), strict=True)]
        return rows
    return choose


def _best(rows: DataFrame, keys: list[str], by: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, then by id, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{by}_score"), f"{by}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
         scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of another label within bounds.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; rows for which the
    SQL condition ``is_anchor`` holds are anchors.  A component x counts as the
    whole number floor(``scale`` * x).  Scores are inner products; higher ones
    come first, then smaller ids.  An anchor's positives are its first rows of
    the same label.  A negative scores from ``least`` to ``most`` percent of the
    positive.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label or vector is null, or any component is
    null, not finite or beyond 2**26 after scaling.  Components that a shorter
    vector lacks are zero.  Of several rows with an anchor's id the least one is
    the anchor, and none is its positive.  Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST)))
    rows = stored(usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"),
                                F.coalesce(F.expr(is_anchor), F.lit(False)).alias("is_anchor")))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width"),
                    F.max(F.greatest(F.array_max("vector"), -F.array_min("vector"))).alias("largest")).first()
    width, bits = max(-(-(size.width or 0) // 8), 1) * 8, int(size.largest or 0).bit_length() + 1
    down, across = -(-size.anchors // ANCHORS), -(-size.rows // CANDIDATES)

    def pack(candidates: bool):
        def run(batches):
            for batch in batches:
                column = batch.column("vector")
                matrix = np.zeros((batch.num_rows, width), np.int32)
                sizes = np.diff(column.offsets.to_numpy())
                matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
                made = planes(matrix, bits) if candidates else matrix
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(
                    [m.tobytes() for m in made], pa.binary())], ["vec_id", "label", "planes" if candidates else "vector"])
        return run

    def blocks(frame: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        """Deal rows into blocks, with a copy for each block of the other side."""
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(copies, 1) - 1)).cast("array<long>"))))

    candidates = blocks(rows.select("vec_id", "label", "vector").mapInArrow(pack(True), "vec_id long, label long, planes binary"),
                        "across", across, "down", down).groupBy("across", "down")
    anchors = stored(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("vec_id", "row.*").mapInArrow(pack(False), "vec_id long, label long, vector binary"))

    def search(queries: DataFrame, choose: Callable, schema: str) -> DataFrame:
        names = [field.split()[0] for field in schema.split(", ")]
        return blocks(queries, "down", down, "across", across).groupBy("across", "down").cogroup(candidates).applyInArrow(
            _meet(bits, width, choose, names), schema)

    closest = _best(search(anchors, _positives(positives), BEST), ["anchor_id"], "positive", positives)
    listed = closest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = search(anchors.join(listed, "vec_id"), _negatives(negatives, least, most), FOUND)
    return _best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
