"""Per-group sums of facts over half-open periods.

A rollup sums ``cnt`` per group over the facts of a period ``[start, end)``.
It is labelled either with the first and last *observed* fact time (so the
end is inclusive) or with the *requested* period bounds (end exclusive).
NULL group names form one group; NULL counts are skipped by the sum and a
group whose counts are all NULL sums to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import in_open_period, in_period
from tidemark.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR, epoch_to_instant, epoch_utc_date

OBSERVED = "observed"
PERIOD = "period"


def filter_period(facts: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Keep facts with ``start <= ts < end``; ``None`` leaves a side open."""
    return facts.where(in_period(ts, start, end))


def _sum(cnt: str, exact: bool):
    """A sum that stays BIGINT, or widens to DECIMAL(38,0) when ``exact``."""
    return F.sum(F.col(cnt).cast("decimal(38,0)")) if exact else F.sum(cnt)


def rollup(facts: DataFrame, keys: Sequence[str] = ("group_name",), *, bounds: str = OBSERVED,
           start=None, end=None, ts: str = "ts", cnt: str = "cnt", exact: bool = False) -> DataFrame:
    """Sum ``cnt`` per ``keys``; label each row with observed or period bounds.

    The input should already be restricted to the period.  With
    ``bounds="observed"`` the row carries ``from_ts = min(ts)`` and
    ``to_ts = max(ts)``; with ``bounds="period"`` it carries ``start`` and
    ``end``.  Epoch seconds in, epoch seconds out.  Spark plans a partial
    aggregate before the shuffle, so a hot group costs one row per task.
    Sums are BIGINT and fail on overflow; ``exact`` widens them to
    ``DECIMAL(38,0)`` for counts whose totals may pass 64 bits.
    """
    keys = list(keys)
    if bounds == OBSERVED:
        return facts.groupBy(*keys).agg(
            _sum(cnt, exact).alias("cnt"),
            F.min(ts).alias("from_ts"),
            F.max(ts).alias("to_ts"))
    if bounds == PERIOD:
        return facts.groupBy(*keys).agg(_sum(cnt, exact).alias("cnt")).select(
            *keys, "cnt",
            F.lit(start).cast("long").alias("from_ts"),
            F.lit(end).cast("long").alias("to_ts"))
    raise ValueError(f"bounds must be '{OBSERVED}' or '{PERIOD}', not {bounds!r}")


def period_rollup(facts: DataFrame, keys: Sequence[str] = ("group_name",), *,
                  period_seconds: int = SECONDS_PER_HOUR, ts: str = "ts", cnt: str = "cnt") -> DataFrame:
    """Sum facts over successive half-open periods aligned to the epoch.

    ``period_start = ts`` rounded down to a multiple of ``period_seconds``;
    rows carry ``period_start`` and ``period_end`` as instants, the sum
    ``cnt`` and the number of ``facts``.  NULL ``ts`` is dropped.
    """
    keys = list(keys)
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(period_seconds))
    return (facts.where(F.col(ts).isNotNull())
            .withColumn("_p", start)
            .groupBy("_p", *keys)
            .agg(F.sum(cnt).alias("cnt"), F.count(F.lit(1)).alias("facts"))
            .select(epoch_to_instant("_p").alias("period_start"),
                    epoch_to_instant(F.col("_p") + F.lit(period_seconds)).alias("period_end"),
                    *keys, "cnt", "facts"))


def daily_rollup(facts: DataFrame, keys: Sequence[str] = ("group_name",), *,
                 ts: str = "ts", cnt: str = "cnt") -> DataFrame:
    """Per group and UTC day: sum, number of facts, first and last ``ts``."""
    keys = list(keys)
    return (facts.where(F.col(ts).isNotNull())
            .withColumn("day", epoch_utc_date(F.col(ts)))
            .groupBy(*keys, "day")
            .agg(F.sum(cnt).alias("cnt"), F.count(F.lit(1)).alias("facts"),
                 F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")))


def day_bounds(day_col: str = "day"):
    """Start of a UTC day and of the next one, as instants."""
    start = F.unix_date(F.col(day_col)).cast("long") * F.lit(SECONDS_PER_DAY)
    return epoch_to_instant(start), epoch_to_instant(start + F.lit(SECONDS_PER_DAY))


def to_instants(rollups: DataFrame, cols: Sequence[str] = ("from_ts", "to_ts")) -> DataFrame:
    """Convert epoch-second bound columns to instants (``to_timestamp``)."""
    for c in cols:
        rollups = rollups.withColumn(c, epoch_to_instant(c))
    return rollups
