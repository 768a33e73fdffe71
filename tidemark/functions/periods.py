"""Half-open period predicates: the start is included, the end excluded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_period(c, start, end) -> Column:
    """``start <= c < end`` for literal bounds; ``None`` leaves a side open.

    Written on the raw column so the predicate reaches the Parquet scan.
    A NULL value never passes.
    """
    c = _col(c)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c < F.lit(end))
    return cond


def in_open_period(c, start, end) -> Column:
    """``start <= c < end`` for bound columns; a NULL bound leaves a side open."""
    c = _col(c)
    start = _col(start)
    end = _col(end)
    return (c.isNotNull()
            & (start.isNull() | (c >= start))
            & (end.isNull() | (c < end)))
