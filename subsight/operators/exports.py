"""Stacked wallet subscriber exports: de-duplication figures and conflicting versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_copies(rows: DataFrame) -> DataFrame:
    """Each distinct row once (null equal to null), with its number of ``copies``."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_counts(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """One row: rows_read, rows_kept and duplicate_rows, from all rows and those kept of them."""
    read = rows.agg(F.count(F.lit(1))).scalar()
    return distinct.agg(F.count(F.lit(1)).alias("rows_kept")).select(
        read.alias("rows_read"), "rows_kept", (read - F.col("rows_kept")).alias("duplicate_rows"))


def wallet_subscriber_conflicts(rows: DataFrame) -> DataFrame:
    """Subscribers with more than one distinct row across exports.

    versions: distinct rows; copies: all rows; statuses: distinct non-null statuses,
    sorted. The per-id set of statuses is bounded by the status vocabulary.
    """
    per_id = with_copies(rows).groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").cast("bigint").alias("copies"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return per_id.where(F.col("versions") > 1).select(
        F.col("id").cast("string").alias("id"), "versions", "copies", "statuses"
    )
