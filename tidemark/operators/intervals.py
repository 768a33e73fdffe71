"""Half-open periods of many keys on one time axis.

Times are whole numbers (epoch seconds), and an open side is written as the
smallest or largest 64-bit number, see ``bounded``.  None of these functions
pairs periods with each other or sweeps a whole key in one task: a key may
hold a third of all periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stand for an open start and an open end.
BEGINNING, END = -2**63, 2**63 - 1


def bounded(start: str, end: str) -> tuple[Column, Column]:
    """The bounds of a period with a NULL, that is open, side replaced by a number."""
    return F.coalesce(F.col(start), F.lit(BEGINNING)), F.coalesce(F.col(end), F.lit(END))


def unbounded(bound: Column) -> Column:
    """A bound, NULL where it is open."""
    return F.when(~bound.isin(BEGINNING, END), bound)


def _levels() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(63)))


def covering(points: DataFrame, periods: DataFrame, keys: Sequence[str], at: str, start: str, end: str,
             largest: Sequence[str] = (), total: Sequence[str] = ()) -> DataFrame:
    """For each point, the largest or total value of the periods that cover it.

    ``points`` has ``keys`` and ``at``, without repeats; ``periods`` has
    ``keys``, ``start``, ``end`` and the value columns.  Returns the points
    with those columns: NULL (``largest``) or 0 (``total``) where no period
    covers them.

    Every period is parted into aligned cells whose widths are powers of two,
    at most two of each width.  A cell keeps one combined value however many
    periods share it, and a point lies in one cell of each width.
    """
    keys, cell = list(keys), [*keys, "_level", "_cell"]
    cells = (periods.where(F.col(start) < F.col(end)).withColumn("_level", _levels())
             .withColumn("_first", F.expr(f"shiftright({start}, _level) + "
                                          f"if(shiftleft(shiftright({start}, _level), _level) = {start}, 0, 1)"))
             .withColumn("_last", F.expr(f"shiftright({end}, _level)"))
             .where("_first < _last")
             .withColumn("_cell", F.explode(F.array_compact(F.array(
                 F.when(F.col("_first").bitwiseAND(1) == 1, F.col("_first")),
                 F.when(F.col("_last").bitwiseAND(1) == 1, F.col("_last") - 1)))))
             .groupBy(*cell).agg(*[F.max(c).alias(c) for c in largest], *[F.sum(c).alias(c) for c in total]))
    reached = (points.withColumn("_level", _levels())
               .withColumn("_cell", F.expr(f"shiftright({at}, _level)")).join(cells, cell, "left"))
    return reached.groupBy(*points.columns).agg(
        *[F.max(c).alias(c) for c in largest], *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in total])


def latest_mark(rows: DataFrame, marks: DataFrame, keys: Sequence[str], at: str, value: str,
                bucket: int) -> DataFrame:
    """Each row with the ``value`` of the latest mark at or before it.

    ``marks`` has ``keys``, ``at`` and ``value``, at most one at a time; the
    value is NULL before the first mark.  Rows are swept per key and time
    bucket of ``bucket`` units; what earlier buckets end with is carried over.
    """
    keys, kept = list(keys), [c for c in rows.columns]
    mark = F.struct(F.col(at).alias("at"), F.col(value).alias("value"))
    both = (rows.withColumn("_mark", F.lit(None).cast(marks.select(mark.alias("m")).schema["m"].dataType))
            .withColumn("_row", F.lit(True))
            .unionByName(marks.select(*keys, at, mark.alias("_mark"), F.lit(False).alias("_row")),
                         allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col(at) / F.lit(bucket))))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*keys, "_bucket").agg(F.max("_mark").alias("_mark"))
               .select(*keys, "_bucket", F.max("_mark").over(earlier).alias("_carried")))
    # At the same time a mark comes before a row.
    upto = (Window.partitionBy(*keys, "_bucket").orderBy(at, "_row")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = both.withColumn("_mark", F.max("_mark").over(upto)).where("_row")
    return (swept.join(carried, [*keys, "_bucket"], "left")
            .select(*kept, F.coalesce("_mark", "_carried")["value"].alias(value)))


def uncovered(wanted: DataFrame, covered: DataFrame, keys: Sequence[str], start: str, end: str,
              bucket: int) -> DataFrame:
    """The maximal stretches of each key's wanted period that no covered period holds.

    Both inputs have ``keys``, ``start`` and ``end``; ``wanted`` has one row per
    key.  What lies outside the wanted period counts as covered, so a gap is
    found where a period starts after all earlier ones have ended.
    """
    keys = list(keys)
    periods = covered.where(F.col(start) < F.col(end)).select(*keys, start, end).distinct()
    outside = (wanted.select(*keys, F.explode(F.array(
        F.struct(F.lit(BEGINNING).alias(start), F.col(start).alias(end)),
        F.struct(F.col(end).alias(start), F.lit(END).alias(end)))).alias("_p")).select(*keys, "_p.*"))
    both = (periods.join(wanted.select(*keys), keys, "left_semi").unionByName(outside)
            .withColumn("_bucket", F.floor(F.col(start) / F.lit(bucket))))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*keys, "_bucket").agg(F.max(end).alias("_end"))
               .select(*keys, "_bucket", F.max("_end").over(earlier).alias("_carried")))
    before = (Window.partitionBy(*keys, "_bucket").orderBy(start, end)
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = (both.withColumn("_reached", F.max(end).over(before)).join(carried, [*keys, "_bucket"], "left")
               .withColumn("_reached", F.greatest("_reached", "_carried")))
    return (reached.where(F.col("_reached") < F.col(start))
            .select(*keys, F.col("_reached").alias(start), F.col(start).alias(end)))
