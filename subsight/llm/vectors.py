"""Reading embedding columns: which vectors count, and how they travel to Python functions."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(embeddings: DataFrame) -> tuple[DataFrame, list[int]]:
    """vec_id and vector (doubles) of the rows that can be compared, and the lengths that occur.

    Left out are vectors that are null, all zero, or hold a null or non-finite component. Only
    vectors of one length can be compared with each other; a table has few lengths, one for each
    model that wrote to it.
    """
    vector = F.col("embedding").cast("array<double>")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)
    )
    return whole, sorted(r["length"] for r in whole.select(F.size("vector").alias("length")).distinct().collect())


def matrix(vectors: Iterable, length: int) -> np.ndarray:
    """One row of doubles for each array or byte string."""
    rows = [np.frombuffer(v, "<f8") if isinstance(v, bytes) else v for v in vectors]
    return np.stack(rows).astype(float) if rows else np.empty((0, length))
