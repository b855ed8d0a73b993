"""Reports stored in order, so that any page opens at the same small cost.

Every row is stored with its position in the order, and rows of neighbouring positions share a folder. A
page is a range of positions: it is read from one folder or two, however far down it lies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.operators.reporting import with_positions
from subsight.sources.snapshot import read_version, write_version

FOLDER_ROWS = 1_000_000


def store_in_order(report: DataFrame, order: Sequence[Column], path: str, folder_rows: int = FOLDER_ROWS) -> DataFrame:
    """Write ``report`` as the newest version at ``path`` with each row's ``position`` (from 1); ``order`` must leave no ties."""
    folder = F.expr(f"(position - 1) div {folder_rows}").alias("folder")
    return write_version(with_positions(report, order).select("*", folder), path, partition_by=["folder"])


def read_page(spark: SparkSession, path: str, page: int, page_size: int = 10, folder_rows: int = FOLDER_ROWS) -> DataFrame:
    """One page (from 1) of a stored report, in order; none beyond its end. ``folder_rows`` is what it was stored with."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size start at 1")
    first, last = (page - 1) * page_size + 1, page * page_size
    there = F.col("folder").between((first - 1) // folder_rows, (last - 1) // folder_rows) & F.col("position").between(first, last)
    return read_version(spark, path).where(there).drop("folder").orderBy("position")
