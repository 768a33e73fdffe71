"""The typed tables' constraints, checked before anything is written.

A Parquet file accepts NULL in any column and a count beyond 32 bits would
fail a cast half way through a write, so every row is checked up front:
accepted rows are written, rejected rows go to a side table with the first
rule they break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import INT32_MAX, INT32_MIN, MAX_NAME_CHARS

# Reasons a rollup row is rejected, in the order they are tested.
NULL_GROUP = "null_group"
NAME_TOO_LONG = "name_too_long"
NULL_CNT = "null_cnt"
CNT_OUT_OF_RANGE = "cnt_out_of_range"
# The table itself also wants both bounds of the period.
NULL_FROM_TS = "null_from_ts"
NULL_TO_TS = "null_to_ts"

# Reasons a metric sample is rejected, in the order they are tested.
NULL_TS = "null_ts"
NULL_METRIC = "null_metric"
METRIC_TOO_LONG = "metric_too_long"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rollup_violation(group_name="group_name", cnt="cnt") -> Column:
    """First rollup-table rule a row breaks, or NULL when it is valid.

    Names are limited to 200 characters, counted as Unicode code points;
    the count must be non-NULL and fit a signed 32-bit integer.
    """
    g, c = _col(group_name), _col(cnt)
    return (F.when(g.isNull(), F.lit(NULL_GROUP))
            .when(F.char_length(g) > MAX_NAME_CHARS, F.lit(NAME_TOO_LONG))
            .when(c.isNull(), F.lit(NULL_CNT))
            .when((c < INT32_MIN) | (c > INT32_MAX), F.lit(CNT_OUT_OF_RANGE)))


def stored_rollup_violation() -> Column:
    """First rule of the stored table that a rollup breaks: also its bounds must be known."""
    return F.coalesce(rollup_violation(), F.when(F.col("from_ts").isNull(), F.lit(NULL_FROM_TS))
                      .when(F.col("to_ts").isNull(), F.lit(NULL_TO_TS)))


def all_rollup_violations() -> Column:
    """Every rule of the stored table that a rollup breaks, joined by commas; empty if it is valid."""
    name, cnt = F.col("group_name"), F.col("cnt")
    return F.concat_ws(
        ",", F.when(F.col("from_ts").isNull(), NULL_FROM_TS), F.when(F.col("to_ts").isNull(), NULL_TO_TS),
        F.when(name.isNull(), NULL_GROUP), F.when(F.char_length(name) > MAX_NAME_CHARS, NAME_TOO_LONG),
        F.when(cnt.isNull(), NULL_CNT), F.when((cnt < INT32_MIN) | (cnt > INT32_MAX), CNT_OUT_OF_RANGE))


def metric_violation(ts="ts", group_name="group_name", metric="metric") -> Column:
    """First metrics-table rule a sample breaks, or NULL when it is valid."""
    t, g, m = _col(ts), _col(group_name), _col(metric)
    return (F.when(t.isNull(), F.lit(NULL_TS))
            .when(g.isNull(), F.lit(NULL_GROUP))
            .when(F.char_length(g) > MAX_NAME_CHARS, F.lit(NAME_TOO_LONG))
            .when(m.isNull(), F.lit(NULL_METRIC))
            .when(F.char_length(m) > MAX_NAME_CHARS, F.lit(METRIC_TOO_LONG)))
