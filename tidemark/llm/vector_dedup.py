"""Near-duplicate vectors by hashing to points of the E8 lattice.

Each table projects the vectors at random to eight dimensions and finds the
nearest point of the E8 lattice, whose cells are the roundest known for
hashing.  A vector also enters the cells next to it, so near vectors that a
border parts still meet.  Vectors that share a cell are compared by cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.session import checkpoint_dir

#: Cells that a vector enters in each table: its own and its nearest neighbours.
CELLS = 3
#: The share of links that tables may miss at the cosine asked for, and the most tables made for that.
MISSED, TABLES = 1e-4, 100
#: Cell size: a unit vector's projection has about this length in each dimension.
SCALE = 0.8
#: Vectors of a cell that are compared with each other at a time.
BLOCK = 1000

#: The 240 shortest vectors of the lattice: the steps from a cell to the next.
_signs = np.array(np.meshgrid(*[[-1, 1]] * 8)).reshape(8, -1).T
_pairs = np.array([[x if k == i else y if k == j else 0 for k in range(8)]
                   for i in range(8) for j in range(i) for x in (-1, 1) for y in (-1, 1)])
NEIGHBOURS = np.concatenate([_signs[_signs.prod(axis=1) > 0] / 2, _pairs])


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole numbers whose sum is even."""
    whole = np.rint(x)
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    off = x[odd] - whole[odd]
    worst = np.abs(off).argmax(axis=1)
    whole[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return whole


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: all whole or all half numbers."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def _cells(x: np.ndarray) -> np.ndarray:
    """The CELLS lattice points whose cells each row enters."""
    home = nearest_points(x)
    steps = NEIGHBOURS[np.argpartition(-((x - home) @ NEIGHBOURS.T), CELLS - 1, axis=1)[:, :CELLS - 1]]
    return np.concatenate([home[:, None], home[:, None] + steps], axis=1)


def table_count(cosine: float) -> int:
    """How many tables bring vectors of this cosine together; 0 if that takes more than TABLES.

    Projections of two unit vectors are normal and correlated by their cosine,
    whatever their dimensions, so a sample of such pairs tells how often they
    share a cell of one table.
    """
    random, cosine = np.random.default_rng(1), min(max(cosine, -1), 1)
    x, y = random.standard_normal((2, 20_000, 8))
    a, b = _cells(x * SCALE), _cells((cosine * x + math.sqrt(1 - cosine ** 2) * y) * SCALE)
    met = (a[:, :, None] == b[:, None]).all(axis=3).any(axis=(1, 2)).mean()
    tables = math.ceil(math.log(MISSED) / math.log1p(-min(max(met, 1e-9), 1 - 1e-9)))
    return tables if tables <= TABLES else 0


def cell_keys(vectors: np.ndarray, tables: int) -> np.ndarray:
    """For each unit vector, the keys of the cells it enters, CELLS for each table.

    Without tables, all vectors share one cell.
    """
    if not tables:
        return np.zeros((len(vectors), 1), np.int64)
    random = np.random.default_rng(8)
    factors = random.integers(1, 2**62, 8) * 2 + 1
    keys = []
    for table in range(tables):
        cells = _cells(vectors @ random.standard_normal((vectors.shape[1], 8)) * SCALE)
        keys.append((np.rint(cells * 2).astype(np.int64) * factors).sum(axis=2) * tables + table)
    return np.concatenate(keys, axis=1)


def _unit(rows: pa.Array) -> np.ndarray:
    vectors = rows.values.to_numpy(zero_copy_only=False)[
        rows.offsets[0].as_py():rows.offsets[-1].as_py()].astype(np.float64).reshape(len(rows), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _lists(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)),
                                    pa.array(np.ascontiguousarray(table).ravel()))


def _add_keys(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in batch.column("vector").value_lengths().unique():
                rows = batch.filter(pc.equal(batch.column("vector").value_lengths(), length))
                keys = _lists(cell_keys(_unit(rows.column("vector")), tables))
                yield pa.RecordBatch.from_arrays([*rows.columns, keys], [*rows.schema.names, "keys"])
    return run


def _compare(cosine: float):
    """Links within one cell, between two of its blocks or inside one."""
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        key, low, high = (cell.column(c)[0].as_py() for c in ("cell", "low", "high"))
        nodes, copies, block = (cell.column(c).to_numpy() for c in ("node", "copies", "block"))
        unit = _unit(cell.column("vector").chunk(0))
        keys = cell.column("keys").chunk(0).flatten().to_numpy().reshape(len(nodes), -1)
        a, b = np.nonzero(unit @ unit.T >= cosine)
        apart = (a != b) if low == high else (block[a] != block[b])
        a, b = a[apart], b[apart]

        # Two vectors may meet in several cells; the one of the least key counts them.
        links = np.zeros(len(nodes))
        for at in range(0, len(a), 100_000):
            x, y = a[at:at + 100_000], b[at:at + 100_000]
            counted = np.zeros(len(x), bool)
            for column in range(keys.shape[1]):
                table = slice(column // CELLS * CELLS, (column // CELLS + 1) * CELLS)
                mine = keys[x, column]
                counted |= (mine < key) & (keys[y, table] == mine[:, None]).any(axis=1)
            links += np.bincount(x[~counted], copies[y[~counted]], len(nodes))

        # One link for each vector keeps the cell's components together.
        label, before = nodes.copy(), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
        found = np.flatnonzero((links > 0) | (label != nodes))
        return pa.table({"node": nodes[found], "links": links[found].astype(np.int64), "label": label[found]})
    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """How many near-duplicates each vector has, and its component.

    Two vectors are linked if they share a cell in any table and their cosine,
    in double precision, is at least ``cosine``.  Returns ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable by links, itself included) and ``kept`` (``vec_id`` is its
    component's id).  Equal vectors are compared as one.  Vectors that are
    null, empty or zero or hold null or non-finite numbers link with nothing,
    nor do vectors of different lengths.  Different vectors under one id count
    as one vector.  Other columns are ignored.  The lower ``cosine`` is, the
    more tables are made, so that about one link in 10,000 is missed at most;
    where that takes too many, every vector is compared with all others.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    nodes = (rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
             .checkpoint())
    keyed = nodes.mapInArrow(_add_keys(table_count(cosine)), "vector array<double>, node long, copies long, keys array<long>").checkpoint()

    place = ["cell", "dimensions"]
    entered = keyed.select("node", F.size("vector").alias("dimensions"), F.explode("keys").alias("cell"))
    crowded = (entered.groupBy(*place).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
               .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")))
    # A crowded cell is compared block by block, so that no task holds all of it.
    members = (entered.join(crowded, place).join(keyed, "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    found = (members.select(*place, "low", "high", "block", "node", "copies", "vector", "keys")
             .groupBy(*place, "low", "high")
             .applyInArrow(_compare(cosine), "node long, links long, label long").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select("node", "label"))
    known = (nodes.join(links, "node", "left").join(joined, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = rows.where(usable).join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
