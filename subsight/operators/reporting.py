"""Reporting helpers: positions in a global order, stacked totals, shares and pages.

``with_positions`` numbers rows in a total order without moving them to one task:
the rows are range-partitioned by the sort, each row's index inside its partition
comes from ``monotonically_increasing_id`` (partition index in the high bits), and
the rows of earlier partitions are added from a table with one row per partition.
The sort's shuffle is shared by both uses, so the data is sorted once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOW_BITS = 33


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   extra_totals: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``name`` (1-based bigint) following ``order``, which must be a total order.

    ``extra_totals`` maps output names to aggregate expressions computed over the
    whole input (e.g. a grand total for percentages) from per-partition partials.
    """
    sorted_rows = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.withColumn("__part", F.shiftright("__mid", _LOW_BITS))
    partial_aggs = [F.count(F.lit(1)).alias("__n")]
    extra_totals = extra_totals or {}
    for key, agg in extra_totals.items():
        partial_aggs.append(agg.alias(f"__p_{key}"))
    per_part = sorted_rows.groupBy("__part").agg(*partial_aggs)
    # One row per partition: a small, bounded table ordered by partition index.
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_part.select(
        "__part",
        F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"),
        *[F.sum(f"__p_{k}").over(everything).alias(k) for k in extra_totals],
    )
    local = F.col("__mid") - F.shiftleft(F.col("__part"), _LOW_BITS)
    out = sorted_rows.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + local + F.lit(1)).cast("bigint")
    )
    return out.drop("__mid", "__part", "__offset")


def stacked_totals(df: DataFrame, x: str, stack: str, *values: str) -> DataFrame:
    """A two-dimensional breakdown of ``values`` plus one total row per ``x`` value (``is_total``)."""
    return df.groupingSets([[x, stack], [x]], x, stack).agg(
        (F.grouping(stack) == 1).alias("is_total"), *[F.sum(v).alias(v) for v in values]
    )


def share_within(df: DataFrame, value: str, partition: Sequence[str], name: str = "share") -> DataFrame:
    """Each row's percentage of its partition's total of ``value`` (unrounded)."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    return df.withColumn(name, F.try_divide(F.col(value).cast("double") * 100.0, total.cast("double")))


def report_page(df: DataFrame, order: Sequence[Column], page: int = 1, page_size: int = 10,
                name: str = "position") -> DataFrame:
    """Rows ``(page-1)*page_size+1 .. page*page_size`` of ``order`` with their position.

    The sort plus limit is planned as a per-partition top-k and one merge.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    top = df.orderBy(*order).limit(page * page_size)
    numbered = top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col(name) > (page - 1) * page_size)
