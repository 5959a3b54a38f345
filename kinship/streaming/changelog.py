"""Keyed tables kept as a change log of micro-batches.

Each micro-batch writes the rows it changes into its own folder
``batch=<id>`` with overwrite, so replaying a batch after a failure replaces
exactly what it wrote before and never duplicates it.  The current table is
the latest row per key across all batches, where "latest" is an ordering
carried in the rows (delivery order or event time), not the batch number.
That merge is a maximum, so it is commutative and idempotent: files applied
late, twice or out of order give the same table.

``compact`` writes the current table as a snapshot into a folder of its own,
for readers that need no history.  The log itself stays as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kinship.operators.latest import latest_per_key


def batch_path(table: str, batch_id: int) -> str:
    return os.path.join(table, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_log(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows written to the log (empty when nothing was written yet)."""
    try:
        return spark.read.schema(schema).option("basePath", table).parquet(
            os.path.join(table, "batch=*")).drop("batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def current(spark: SparkSession, table: str, schema: str, keys: list[str],
            payload: list[str], order: list[str]) -> DataFrame:
    """Latest row per key across the log."""
    log = read_log(spark, table, schema)
    return latest_per_key(log, keys, payload, order)


def compact(spark: SparkSession, table: str, schema: str, keys: list[str],
            payload: list[str], order: list[str], out: str) -> None:
    """Write the current table as a snapshot into a new folder."""
    current(spark, table, schema, keys, payload, order).write.mode("errorifexists").parquet(out)


def ddl(df: DataFrame) -> str:
    """Schema of a DataFrame as DDL text."""
    return df.schema.simpleString()[len("struct<"):-1].replace(":", " ")


__all__ = ["batch_path", "write_batch", "read_log", "current", "compact", "ddl"]
