"""tidemark: metric ingestion and time-series reporting on Apache Spark.

The library reads timestamped facts from JSON web APIs, files or tables, sums
them per group over half-open periods and appends the rollups to a rollup
table, once or continuously.  Over stored host metrics it offers reports such
as the top values of each series, gap-filled hourly sums, hour-over-hour
increments and time-zone-aware daily minima and maxima.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst pushes filters into the scans, prunes
columns and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
