"""Column expressions: time conversions, buckets, periods and name checks."""

from tidemark.functions.time import (
    bucket_then_label,
    epoch_to_instant,
    epoch_utc_date,
    instant_to_epoch,
    ntz_from_micros,
    utc_date,
    utc_floor,
    utc_hour,
    wall_clock,
    wall_clock_bucket_micros,
    wall_clock_micros,
    wall_clock_trunc,
)
from tidemark.functions.periods import in_period, in_open_period
