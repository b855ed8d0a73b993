"""Reading the raw tables with declared schemas.

Every table lives under one folder as ``<folder>/<name>.parquet`` (a file or a
folder of part files). Other formats of the same collections, such as JSON-lines
exports of a document store, are read with the same schema through
``read_documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subsight import schemas


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table under ``root`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_location(root, name))


def read_documents(spark: SparkSession, path: str | list[str], schema: StructType,
                   fmt: str = "parquet", **options) -> DataFrame:
    """A collection export in any batch format Spark reads, with a declared schema.

    Fields absent from a document come back null. ``fmt`` may be ``json`` (JSON
    lines), ``parquet``, ``orc`` or any installed connector name.
    """
    reader = spark.read.schema(schema).format(fmt).options(**options)
    return reader.load(path)
