"""Appending validated rollups to a relational table over JDBC.

Connection details are passed explicitly; nothing is read from the
environment.  Spark's JDBC writer batches inserts (``batchsize``) and opens
one connection per partition, so ``num_partitions`` bounds the load on the
database.  Each partition commits on its own: a failure can leave earlier
partitions written, which is why rows are validated before the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sinks.rollup_table import split

ROLLUP_DDL_TYPES = "from_ts TIMESTAMP, to_ts TIMESTAMP, group_name VARCHAR(200), cnt INTEGER"


def jdbc_append(rollups: DataFrame, url: str, table: str, *, user: str | None = None,
                password: str | None = None, driver: str | None = None,
                batch_size: int = 1000, num_partitions: int | None = None,
                options: dict | None = None) -> DataFrame:
    """Append the valid rollups to ``table`` and return the rejected ones."""
    accepted, rejected = split(rollups)
    if num_partitions:
        accepted = accepted.coalesce(num_partitions)
    writer = (accepted.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", batch_size)
              .option("createTableColumnTypes", ROLLUP_DDL_TYPES))
    for k, v in {"user": user, "password": password, "driver": driver,
                 "numPartitions": num_partitions, **(options or {})}.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.save()
    return rejected
