"""Time expressions that do not depend on the session time zone.

Instants are Spark ``TIMESTAMP`` values; epoch values are seconds.  UTC
buckets are computed on epoch microseconds so that the session time zone
never shifts them.  Wall-clock times in a named zone are ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_instant(c) -> Column:
    """Epoch seconds to an instant (``to_timestamp($1)`` on an epoch)."""
    return F.timestamp_seconds(_col(c))


def instant_to_epoch(c) -> Column:
    """Instant to whole epoch seconds, rounded down."""
    return F.unix_seconds(_col(c))


def utc_floor(c, seconds: int) -> Column:
    """Round an instant down to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(_col(c))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_hour(c) -> Column:
    """Start of the UTC hour holding an instant, as an instant."""
    return utc_floor(c, SECONDS_PER_HOUR)


def utc_date(c) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def epoch_utc_date(c) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(SECONDS_PER_DAY)).cast("int"))


_UNIT_MICROS = {"second": MICROS_PER_SECOND, "minute": 60 * MICROS_PER_SECOND,
                "hour": SECONDS_PER_HOUR * MICROS_PER_SECOND, "day": SECONDS_PER_DAY * MICROS_PER_SECOND}


def wall_clock_micros(c, tz: str) -> Column:
    """Wall-clock time of an instant in zone ``tz``, as micros since 1970-01-01 00:00.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant, without involving the session zone, so the micros of the
    result read as the wall clock.  This is much cheaper per row than a
    conversion through ``TIMESTAMP_NTZ``.
    """
    return F.unix_micros(F.from_utc_timestamp(_col(c), F.lit(tz)))


def wall_clock_bucket_micros(c, unit: str, tz: str) -> Column:
    """Wall-clock micros truncated to a fixed-length ``unit`` (second to day)."""
    step = _UNIT_MICROS[unit]
    m = wall_clock_micros(c, tz)
    return m - F.pmod(m, F.lit(step))


def ntz_from_micros(c) -> Column:
    """The ``TIMESTAMP_NTZ`` whose fields are those of micros since 1970-01-01 00:00."""
    m = _col(c)
    day_us = SECONDS_PER_DAY * MICROS_PER_SECOND
    days = F.floor(m / F.lit(day_us)).cast("int")
    secs = F.pmod(m, F.lit(day_us)).cast("decimal(18,0)") / F.lit(MICROS_PER_SECOND)
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(days, F.lit(0), F.lit(0), secs.cast("decimal(18,6)")))


def wall_clock(c, tz: str) -> Column:
    """Wall-clock time of an instant in zone ``tz``, as ``TIMESTAMP_NTZ``.

    The instant is first rendered in the session zone and then converted to
    ``tz``; both steps use the same session zone, so the result is the same
    whatever that zone is.  This is SQL's ``ts AT TIME ZONE tz``.
    """
    return F.convert_timezone(None, F.lit(tz), _col(c).cast("timestamp_ntz"))


def wall_clock_trunc(c, unit: str, tz: str) -> Column:
    """``date_trunc(unit, ts AT TIME ZONE tz)`` as ``TIMESTAMP_NTZ``."""
    if unit in _UNIT_MICROS:
        return ntz_from_micros(wall_clock_bucket_micros(c, unit, tz))
    return F.date_trunc(unit, wall_clock(c, tz)).cast("timestamp_ntz")


def bucket_then_label(df, keys, ts: str, unit: str, tz: str, bucket: str, aggs):
    """Aggregate per ``keys`` and local ``unit`` bucket, labelled as ``TIMESTAMP_NTZ``.

    Rows are grouped by the bucket's wall-clock micros, a cheap long, and
    only the aggregated rows are turned into wall-clock timestamps.
    """
    if unit not in _UNIT_MICROS:
        return df.withColumn(bucket, wall_clock_trunc(ts, unit, tz)).groupBy(*keys, bucket).agg(*aggs)
    out = (df.withColumn("_bucket_us", wall_clock_bucket_micros(ts, unit, tz))
           .groupBy(*keys, "_bucket_us").agg(*aggs))
    names = [c for c in out.columns if c not in (*keys, "_bucket_us")]
    return out.select(*keys, ntz_from_micros("_bucket_us").alias(bucket), *names)


def parse_instant(text: str) -> Column:
    """A literal instant written with an offset, such as ``2025-01-08 00:00:00+03:00``."""
    return F.lit(text).cast("timestamp")
