"""Mixing sources of documents to target weights by entropy balancing.

Each document gets a rate, the number of copies the mix takes of it on
average.  Of all rates that bring every source to its target of words, those
nearest to one (in relative entropy) are an exponential of the document's
size: ``rate = min(most, exp(tilt * size / mean size of the source))``.  The
tilt of each source solves a convex dual problem; Newton steps over a table
of sizes find it.  Rates are then rounded into whole copies so that the
rounding errors of a source cancel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

#: Rates are whole multiples of 1 / UNIT, so that their sums are exact and reruns agree.
UNIT = 1 << 20


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Target size of each source: all sizes shared out by weight.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order,
    null last, take the weights in turn.  No target passes ``most`` times the
    source's size; what that leaves over goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    shares = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sizes.withColumn("place", place)
               .withColumn("weight", F.element_at(shares, ((F.col("place") - 1) % len(weights) + 1).cast("int"))))
    # In this order the sources that reach their limit come first; the size a
    # unit of weight gets is the largest that any start of the rest allows.
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    limit = most * F.col("source_size")
    rest = filled.rowsBetween(0, Window.unboundedFollowing)
    before = F.coalesce(F.sum(limit).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.partitionBy()
    per_weight = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(rest)
    return (weighed.withColumn("per_weight", per_weight)
            .select("source", "source_size",
                    F.least(limit.cast("double"),
                            F.col("weight") * F.max("per_weight").over(everything)).alias("target")))


def _rate(tilt: Column, size: Column, mean: Column, most: int) -> Column:
    """Copies per document in multiples of 1 / UNIT."""
    return F.round(F.least(F.lit(float(most)), F.exp(tilt * size / mean)) * UNIT).cast("long")


def solve_tilts(cells: DataFrame, targets: DataFrame, most: int = 3, tolerance: float = 1e-6,
                steps: int = 60) -> DataFrame:
    """The tilt of each source, by safeguarded Newton steps on the dual.

    ``cells`` has ``source``, ``size`` and ``docs`` (documents of that size).
    A step sums the words that the present tilts take and their derivative
    over all cells; the root lies between ``low`` and ``high``.
    """
    counts = cells.groupBy("source").agg(F.sum("docs").alias("docs"))
    state = (targets.join(counts, targets.source.eqNullSafe(counts.source)).select(
        targets.source, "source_size", "target",
        (F.col("source_size") / F.col("docs")).alias("mean"),
        # Only a source that is taken whole as often as allowed has no finite tilt.
        F.when(F.col("target") >= most * F.col("source_size") * (1 - 1e-9), F.lit(float("inf")))
        .otherwise(F.lit(0.0)).alias("tilt"),
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(1.0).alias("error"))
        .checkpoint())
    columns = state.columns
    for _ in range(steps):
        joined = cells.join(state, cells.source.eqNullSafe(state.source)).drop(cells.source)
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)
        words = (F.col("docs") * F.col("size")).cast("decimal(38,0)") * rate
        slope = F.when(rate < most * UNIT, words.cast("double") * F.col("size") / F.col("mean")).otherwise(0.0)
        taken = F.col("taken").cast("double") / UNIT
        summed = (joined.groupBy(*columns).agg(F.sum(words).alias("taken"),
                                               F.sum(F.round(slope).cast("decimal(38,0)")).alias("slope"))
                  .withColumn("taken", taken).withColumn("slope", F.col("slope").cast("double") / UNIT))
        short = F.col("taken") < F.col("target")
        low = F.when(short, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(short, F.col("high")).otherwise(F.col("tilt"))
        # Newton on the logarithm of the words taken, which is nearly straight.
        newton = F.col("tilt") + F.log(F.try_divide("target", "taken")) * F.try_divide("taken", "slope")
        reach = 2 * F.abs(F.col("tilt")) + 2
        inside = F.greatest(F.least(newton, F.col("tilt") + reach), F.col("tilt") - reach)
        middle = F.when(F.abs(low) == float("inf"), high - reach).when(
            F.abs(high) == float("inf"), low + reach).otherwise((low + high) / 2)
        moved = F.when((inside > low) & (inside < high) & (F.col("slope") > 0), inside).otherwise(middle)
        done = (F.col("tilt") == float("inf")) | (
            F.abs(F.col("taken") - F.col("target")) <= tolerance * F.col("target"))
        state = summed.select(
            "source", "source_size", "target", "mean",
            F.when(done, F.col("tilt")).otherwise(moved).alias("tilt"),
            F.when(done, F.col("low")).otherwise(low).alias("low"),
            F.when(done, F.col("high")).otherwise(high).alias("high"),
            F.when(done, 0.0).otherwise(1.0).alias("error")).checkpoint()
        if state.where("error > 0").isEmpty():
            break
    return state.select("source", "mean", "tilt")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, blocks: int = 64,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words wanted of the source), ``copies`` (0 to ``most``) and
    ``taken`` (``copies * size``).  A null source is a source of its own; a
    null or empty text has size 0 and is taken once.  Rows that repeat an id
    are documents of their own.  Other columns are ignored.  The words taken of
    a source differ from its target by at most about its longest document.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
        word_count(F.col(text_column)).alias("size"),
        F.pmod(F.xxhash64(F.col(id_column)), F.lit(blocks)).cast("int").alias("block")).checkpoint()
    cells = sized.groupBy("source", "size", "block").agg(F.count(F.lit(1)).alias("docs")).checkpoint()
    targets = source_targets(cells.groupBy("source").agg(
        F.sum(F.col("docs") * F.col("size")).cast("long").alias("source_size"))).checkpoint()
    by_size = cells.where("size > 0").groupBy("source", "size").agg(F.sum("docs").alias("docs")).checkpoint()
    tilts = solve_tilts(by_size, targets, most)

    known = (targets.join(tilts, targets.source.eqNullSafe(tilts.source), "left").drop(tilts.source))
    rate = F.when(F.col("size") > 0, _rate(F.col("tilt"), F.col("size"), F.col("mean"), most)).otherwise(UNIT)
    # Documents stand in order of size, so that neighbours' rounding errors cancel.
    earlier = (Window.partitionBy("source").orderBy(F.desc("size"), "block")
               .rowsBetween(Window.unboundedPreceding, -1))
    rated = (cells.join(known, cells.source.eqNullSafe(known.source)).drop(known.source)
             .withColumn("rate", rate)
             .withColumn("before", F.coalesce(F.sum(F.col("rate") * F.col("docs")).over(earlier), F.lit(0)))
             .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("block").alias("b"),
                     "source_size", "target", "rate", "before"))
    nth = F.row_number().over(Window.partitionBy("source", "size", "block").orderBy("doc_id"))
    upto = F.col("before") + F.col("nth") * F.col("rate")
    whole = lambda sum_of_rates: F.floor((sum_of_rates + UNIT // 2) / UNIT)
    return (sized.withColumn("nth", nth)
            .join(rated, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                  & (F.col("block") == F.col("b")))
            .withColumn("copies", (whole(upto) - whole(upto - F.col("rate"))).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
