"""Document-collection exports: JSON lines (or Parquet) with a declared schema.

Documents may omit fields; an omitted field reads as null. Exclusion flags are
special: a flag that is *present* in a document counts as set whatever its value,
so a flag written as ``null`` must not look like an absent one. JSON-lines exports
are therefore parsed from text, and the keys present in each document are checked
with ``json_object_keys``; a present-but-null flag becomes ``false`` (set). Parquet
cannot tell null from absent, so its nulls stay null.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subsight import schemas
from subsight.sources.tables import read_documents

PRESENCE_FLAGS = ("is_experiment_gift", "is_free_balance_error")


def read_json_documents(spark: SparkSession, path: str | list[str], schema: StructType,
                        presence_flags: Sequence[str] = ()) -> DataFrame:
    """JSON-lines documents with ``schema``; listed flags that are present but null become false."""
    raw = spark.read.text(path)
    parsed = raw.select(
        F.from_json("value", schema, {"mode": "PERMISSIVE"}).alias("d"),
        F.json_object_keys("value").alias("__keys"),
    ).where(F.col("d").isNotNull())
    cols = []
    for field in schema.fields:
        c = F.col(f"d.`{field.name}`")
        if field.name in presence_flags:
            present = F.coalesce(F.array_contains("__keys", field.name), F.lit(False))
            c = F.when(c.isNull() & present, F.lit(False)).otherwise(c)
        cols.append(c.alias(field.name))
    return parsed.select(*cols)


def read_subscription_documents(spark: SparkSession, path: str | list[str], fmt: str = "json") -> DataFrame:
    """Consumer subscription documents from a JSON-lines or Parquet export."""
    if fmt == "json":
        return read_json_documents(spark, path, schemas.SUBSCRIPTIONS, PRESENCE_FLAGS)
    return read_documents(spark, path, schemas.SUBSCRIPTIONS, fmt)
