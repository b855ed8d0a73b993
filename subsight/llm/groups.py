"""Comparing rows that share a bucket, without ever holding a crowded bucket in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import Scratch

#: Rows of a bucket that are compared with each other in one place. A task holds two such blocks.
BLOCK_ROWS = 2048


def meeting_cells(rows: DataFrame, bucket: str, item: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of each bucket into cells so that every two of them meet in exactly one.

    A bucket of up to ``block_rows`` rows is one cell. A larger one is split into blocks by
    the hash of ``item`` (distinct within a bucket), with a cell for each pair of blocks.
    Buckets of a single row are dropped. The result is partitioned and sorted by the columns
    ``bucket, low, high``; ``own`` is the row's block. Two rows of a cell with ``low < high``
    are to be compared only if their blocks differ. Bucket sizes are stored first: Spark can split a
    crowded bucket in a join with a stored table, but not in one with an aggregate.
    """
    sizes = rows.groupBy(bucket).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"),
                                     F.count(F.lit(1)).alias("bucket_rows")).where("bucket_rows > 1")
    sizes = Scratch(rows.sparkSession).store(sizes.drop("bucket_rows"), "sizes")
    own = F.pmod(F.xxhash64(item, F.lit(1)), F.col("blocks")).cast("int")
    return (
        rows.join(sizes, bucket)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .drop("other", "blocks")
        .repartition(bucket, "low", "high")
        .sortWithinPartitions(bucket, "low", "high")
    )


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a sorted stream of batches anew so that no group of equal ``keys`` spans two of them."""
    rest: pd.DataFrame | None = None
    for batch in batches:
        if not len(batch):
            continue
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        values = [batch[k].to_numpy() for k in keys]
        same = np.logical_and.reduce([v == v[-1] for v in values])
        cut = len(batch) - int(same.sum())
        if cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        rest = batch.iloc[cut:]
    if rest is not None:
        yield rest.reset_index(drop=True)


def group_starts(frame: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Position of the first row of each group of equal ``keys`` in a sorted frame."""
    new = np.zeros(len(frame), bool)
    new[0] = True
    for k in keys:
        v = frame[k].to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def pairs_within(starts: np.ndarray, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, as arrays of positions; one array per distance."""
    sizes = np.diff(np.append(starts, rows))
    end = np.repeat(starts + sizes, sizes)
    left, apart = np.arange(rows), 1
    while len(left := left[left + apart < end[left]]):
        yield left, left + apart
        apart += 1


def join_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` in ``root``, where every row points at its set's first row."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        if len(a):
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root[:] = root[root]
