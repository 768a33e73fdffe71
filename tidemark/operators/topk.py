"""Top values per series.

Within each series the samples rank by value, highest first, with NULL
values first (as an ``ORDER BY value DESC`` does in PostgreSQL), ties broken
by the earlier ``ts``.  The filter ``rn <= k`` sits directly on the window,
which Spark plans as a ``WindowGroupLimit`` before and after the shuffle: a
series holding a third of all rows still sends at most ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("group_name", "metric")


def top_values(samples: DataFrame, k: int = 3, *, keys: Sequence[str] = SERIES,
               ts: str = "ts", value: str = "value", nulls_first: bool = True,
               ignore_nulls: bool = False, rank_col: str | None = None) -> DataFrame:
    """Keep at most ``k`` samples per ``keys``, highest value first.

    ``ignore_nulls`` drops NULL values before ranking; otherwise they rank
    first (``nulls_first``) or last.  A series with fewer samples keeps all.
    ``rank_col`` names a column for the 1-based rank, omitted if ``None``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if ignore_nulls:
        samples = samples.where(F.col(value).isNotNull())
    order_value = F.col(value).desc_nulls_first() if nulls_first else F.col(value).desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order_value, F.col(ts).asc())
    ranked = samples.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")
