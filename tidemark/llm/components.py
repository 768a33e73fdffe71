"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored


def _attach_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("parent", "node")).toDF("at", "other")
    least = both.groupBy("at").agg(F.min("other").alias("least"))
    return (both.join(least, "at").where("other > at")
            .select(F.col("other").alias("node"), F.least("at", "least").alias("parent")).distinct())


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    others = links.join(least, "node").where("parent > least").select(F.col("parent").alias("node"), "least")
    return least.union(others).toDF("node", "parent").distinct()


def _unsettled(links: DataFrame) -> DataFrame:
    """Nodes that have several parents, or a parent and a child."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("parent", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 OR (up = 1 AND down = 1)")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    ``edges`` has two columns of long ids; direction, repeats and loops don't
    matter.  Nodes without an edge are absent.  Each round links nodes to ever
    smaller ones until every component is a star around its smallest node; the
    rounds grow with the logarithm of the longest path, and the links don't
    grow in number.
    """
    one, other = (F.col(f"`{c}`").cast("long") for c in edges.columns)
    ends = stored(edges.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("parent"))
                  .where(one.isNotNull() & other.isNotNull()).distinct())
    links = ends.where("node <> parent")
    while not _unsettled(links).isEmpty():
        links = stored(_attach_smaller(_attach_larger(links)))
    nodes = ends.select(F.explode(F.array("node", "parent")).alias("node")).distinct()
    return nodes.join(links, "node", "left").select("node", F.coalesce("parent", "node").alias("component"))
