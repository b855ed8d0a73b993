"""Idempotent streaming sinks built on ``foreachBatch``.

Each micro-batch writes into its own ``batch_id=<n>`` folder with overwrite, so a
batch replayed after a restart replaces its own earlier output instead of adding
to it. An *upsert table* stores, per batch, the rows whose key changed; its current
state is, for every key, the row of the newest batch.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.sources.snapshot import entries


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_folder(path, batch_id))


def newest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest complete batch of a table, or of the newest one ``before`` a batch."""
    numbers = sorted((int(n.removeprefix("batch_id=")) for n in entries(spark, path) if n.startswith("batch_id=")), reverse=True)
    return next((n for n in numbers if (before is None or n < before) and "_SUCCESS" in entries(spark, batch_folder(path, n))), None)


def upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending a batch's updated rows to an upsert table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return write


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current state of an upsert table: per key, the row of the newest batch.

    Reduced with a partial ``max`` of (batch_id, values) per key, so no key's history
    is gathered in one task.
    """
    rows = spark.read.parquet(path)
    values = [c for c in columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("__r"))
    return latest.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in values]).select(*columns)
