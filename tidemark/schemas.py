"""Declared schemas of the shapes the library reads and writes.

Schemas are always declared, never inferred, so a dirty input cannot change
the type of a column.
"""

from pyspark.sql import types as T

# A fact as delivered by a web API: event time in epoch seconds, group, count.
FACT = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("cnt", T.LongType()),
])

# A fact as stored in the flat feed, with its source and arrival time.
FACT_FEED = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

# A fact as written to and read from JSON array files.
FACT_FILE = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("source_id", T.LongType()),
])

# One HTTP fetch of a source for a requested period, as the poller saw it.
API_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("requested_from", T.LongType()),
    T.StructField("requested_to", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# A configured web API endpoint with its half-open period.
API_SOURCE = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("from_ts", T.LongType()),
    T.StructField("to_ts", T.LongType()),
    T.StructField("timeout_ms", T.IntegerType()),
    T.StructField("poll_seconds", T.IntegerType()),
])

# Long-format host metrics: one sample of one series (group_name, metric).
METRIC_SAMPLE = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()),
])

# The rollup table: one appended rollup of one group over one run.
ROLLUP_ROW = T.StructType([
    T.StructField("from_ts", T.TimestampType()),
    T.StructField("to_ts", T.TimestampType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("cnt", T.IntegerType()),
])

# A rollup record as read from JSON array files: epoch-second bounds and a 64-bit count.
ROLLUP_FILE = T.StructType([
    T.StructField("from_ts", T.LongType()),
    T.StructField("to_ts", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("cnt", T.LongType()),
])

ROLLUP_COLUMNS = [f.name for f in ROLLUP_ROW.fields]
METRIC_COLUMNS = [f.name for f in METRIC_SAMPLE.fields]

# Limits of the typed rollup and metrics tables.
MAX_NAME_CHARS = 200
INT32_MIN = -2147483648
INT32_MAX = 2147483647

TABLES = {
    "api_sources": API_SOURCE,
    "api_responses": API_RESPONSE,
    "fact_feed": FACT_FEED,
    "metric_samples": METRIC_SAMPLE,
    "rollup_history": ROLLUP_ROW,
}
