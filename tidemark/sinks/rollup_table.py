"""The rollup table: validated appends, reloads, upserts and period reruns.

Rows are ``from_ts TIMESTAMP, to_ts TIMESTAMP, group_name STRING, cnt INT``,
none NULL, names of at most 200 characters.  Incoming rollups carry a 64-bit
``cnt`` and epoch or instant bounds; they are checked against the rules
before anything is written and rejected rows go to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.constraints import stored_rollup_violation
from tidemark.schemas import ROLLUP_COLUMNS, ROLLUP_ROW
from tidemark.session import checkpoint_dir
from tidemark.sinks import tables


@dataclass(frozen=True)
class SinkResult:
    """Counts of one load into the rollup table."""
    rows_offered: int
    rows_written: int
    rows_rejected: int

    @property
    def written(self) -> bool:
        return self.rows_written > 0


def conform(rollups: DataFrame) -> DataFrame:
    """Rows in the table's column order and types (``cnt`` must fit)."""
    return rollups.select(
        F.col("from_ts").cast("timestamp"), F.col("to_ts").cast("timestamp"),
        F.col("group_name"), F.col("cnt").cast("int"))


def split(rollups: DataFrame):
    """(accepted rows in table shape, rejected rows with ``reason``)."""
    flagged = rollups.withColumn("reason", stored_rollup_violation())
    accepted = conform(flagged.where(F.col("reason").isNull()))
    rejected = flagged.where(F.col("reason").isNotNull())
    return accepted, rejected


class RollupTable:
    """A rollup table stored as Parquet at ``path``.

    Rejected rows are appended to ``quarantine_path``, by default a table beside
    the rollup table.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str | None = None):
        self.spark = spark
        self.path = path
        self.quarantine_path = quarantine_path or f"{path.rstrip('/')}-rejected"

    def read(self) -> DataFrame:
        return tables.read(self.spark, self.path, ROLLUP_ROW).select(*ROLLUP_COLUMNS)

    def create(self, rows: DataFrame | None = None) -> int:
        """Create the table, empty or holding ``rows`` as they are."""
        if rows is None:
            tables.truncate(self.spark, self.path, ROLLUP_ROW)
            return 0
        return tables.overwrite(conform(rows), self.path)

    def _load(self, rollups: DataFrame, write: Callable[[DataFrame], int]) -> SinkResult:
        """Write the valid rows, keep the others apart, and count both."""
        rollups = rollups.cache()
        try:
            accepted, rejected = split(rollups)
            written, n_rejected = write(accepted), tables.append(rejected, self.quarantine_path)
            return SinkResult(written + n_rejected, written, n_rejected)
        finally:
            rollups.unpersist()

    def _merge(self, rollups: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> SinkResult:
        """Rewrite the table with ``merge(current rows, valid new rows)``."""
        def write(accepted: DataFrame) -> int:
            tables.rewrite(self.spark, self.path, ROLLUP_ROW,
                           lambda current: merge(current.select(*ROLLUP_COLUMNS), accepted))
            return accepted.count()
        return self._load(rollups, write)

    def append(self, rollups: DataFrame) -> SinkResult:
        """Validate and append; an empty or all-rejected input writes nothing."""
        return self._load(rollups, lambda accepted: tables.append(accepted, self.path))

    def reload(self, rollups: DataFrame) -> SinkResult:
        """Replace the table by the valid rows, which are computed before it changes."""
        rollups = rollups.checkpoint() if checkpoint_dir(self.spark) else rollups
        tables.truncate(self.spark, self.path, ROLLUP_ROW)
        return self.append(rollups)

    def replace_period(self, start_epoch: int, end_epoch: int, rollups: DataFrame) -> SinkResult:
        """Delete stored rows lying inside ``[start, end]`` and append ``rollups``.

        A stored row lies inside when ``from_ts >= start`` and
        ``to_ts <= end``.  Running it twice leaves the same table.
        """
        start = F.timestamp_seconds(F.lit(start_epoch))
        end = F.timestamp_seconds(F.lit(end_epoch))
        return self._merge(rollups, lambda current, accepted: current.where(
            ~((F.col("from_ts") >= start) & (F.col("to_ts") <= end))).unionByName(accepted))

    def upsert(self, rollups: DataFrame, key=("group_name", "from_ts", "to_ts")) -> SinkResult:
        """Merge by ``key``: matching stored rows are replaced by the new row.

        NULL-safe equality is used on the key; new rows are expected to be
        unique per key (a rollup is one row per group and period).
        """
        key = list(key)
        return self._merge(rollups, lambda current, accepted: current.join(
            accepted.select(*key), on=key, how="left_anti").unionByName(accepted))

    def compact(self, copies_path: str | None = None) -> int:
        """Rewrite the table without repeated rows.

        With ``copies_path`` the distinct rows and their number of copies
        are also written there, from the same checkpointed result.
        """
        if copies_path is None:
            return tables.rewrite(self.spark, self.path, ROLLUP_ROW,
                                  lambda cur: cur.select(*ROLLUP_COLUMNS).distinct())
        checkpoint_dir(self.spark)
        counted = (self.read().groupBy(*ROLLUP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                   .checkpoint(eager=True))
        tables.overwrite(counted, copies_path)
        return tables.overwrite(counted.select(*ROLLUP_COLUMNS), self.path)
