"""Validation report of the raw text time columns.

Each table is scanned once; all of its time columns are measured by one
aggregation and unpivoted into one row per column.
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.functions.dates import parse_time_parts

# Text time columns of each raw table.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "subscription_events": ("timestamp",),
    "subscriptions": ("start_date",),
    "business_subscriptions": ("created", "ended_at"),
    "wallet_payments": ("date_created", "date_approved"),
    "card_payments": ("created",),
    "wallet_subscribers": ("start_date", "last_charge_date"),
    "failed_payments": ("initial_payment_failed_at", "recovered_at"),
    "recovery_subscriptions": ("entered_recovery_at",),
    "onboardings": ("createdAt",),
}


def audit_table(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """rows, nulls, usable, zoned and unusable counts per time column of one table."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        p = parse_time_parts(c)
        usable = p["event_time"].isNotNull()
        zoned = usable & (F.length(p["zone"]) == 6) & (p["zone"] != "+00:00")
        aggs += [
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}"),
            F.count_if(usable).cast("bigint").alias(f"u{i}"),
            F.count_if(zoned).cast("bigint").alias(f"z{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
            F.col(f"n{i}").alias("nulls"), F.col(f"u{i}").alias("usable"), F.col(f"z{i}").alias("zoned"),
        )
        for i, c in enumerate(columns)
    ])
    return one.select(F.inline(rows)).withColumn("unusable", F.col("rows") - F.col("nulls") - F.col("usable"))


def timestamp_parse_audit(read: Callable[[str], DataFrame],
                          columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The audit over every listed table; ``read(name)`` returns a raw table."""
    spec = dict(columns if columns is not None else TIME_COLUMNS)
    parts = [audit_table(read(t), t, cols) for t, cols in spec.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
