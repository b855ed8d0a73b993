"""CSV exports: wallet subscriber exports and the revenue-recovery export.

Exports from different dates may list their columns in a different order. Spark
maps a multi-file CSV read by position, so files are grouped by their header line
and each group is read with its own header, then aligned by name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from subsight import schemas


class NotCsvError(ValueError):
    """A batch of exports held a file whose name does not end in ``.csv``."""


def check_csv_batch(paths: Sequence[str]) -> None:
    bad = [p for p in paths if not p.endswith(".csv")]
    if bad:
        raise NotCsvError(f"not CSV files: {bad}; the whole batch is rejected")


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names of a CSV file, of which only the first bytes are read; none if it is empty."""
    java = spark.sparkContext._jvm
    place = java.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(place)
    try:
        line = java.java.io.BufferedReader(java.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()
    return tuple(name.strip() for name in next(csv.reader([line.removeprefix("\ufeff")]), []))


def _group_by_header(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by their header line."""
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(max_workers=16) as pool:
        for path, names in zip(paths, pool.map(lambda p: _header(spark, p), paths)):
            groups[names].append(path)
    return groups


def read_csv_exports(spark: SparkSession, paths: Sequence[str], schema: StructType, blank_text: bool = True) -> DataFrame:
    """Read CSV exports with headers, matching columns by header name, never by position.

    Columns of ``schema`` missing from a file come back null, and columns it doesn't name are kept as
    text. Values are cast with ``try_cast``, so a malformed value is null instead of failing
    the job. Text is kept as it is written, line breaks included; with ``blank_text=False``, text
    of blanks only is null.
    """
    paths = list(paths)
    check_csv_batch(paths)
    declared = {f.name: f.dataType for f in schema.fields}
    frames = []
    for files in _group_by_header(spark, paths).values():
        raw = spark.read.options(header=True, mode="PERMISSIVE", multiLine=True, escape='"').csv(files)
        cols = []
        for name in [*declared, *[c for c in raw.columns if c not in declared]]:
            kind = declared.get(name, StringType())
            value = F.col(f"`{name}`") if name in raw.columns else F.lit(None).cast("string")
            if isinstance(kind, StringType):
                cols.append((value if blank_text else F.when(F.trim(value) != "", value)).alias(name))
            else:
                cols.append(F.trim(value).try_cast(kind).alias(name))
        frames.append(raw.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_subscriber_exports(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Wallet subscriber exports as one table with the declared schema."""
    return read_csv_exports(spark, paths, schemas.WALLET_SUBSCRIBERS)


def read_failed_payments_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The revenue-recovery export: booleans, amounts and blanks (as null) typed."""
    return read_csv_exports(spark, paths, schemas.FAILED_PAYMENTS, blank_text=False)


def read_failed_payments_upload(spark: SparkSession, paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Uploaded revenue-recovery exports: the records that fit the declared types, and the others.

    The others come as the text of each column with a ``reason``: a value that is no number
    or boolean, or another number of values than the header has. Files that aren't CSV, or lack a
    declared column, are rejected before any record is read.
    """
    check_csv_batch(paths)
    declared, broken = schemas.FAILED_PAYMENTS, "__record"
    frames = []
    for names, files in _group_by_header(spark, paths).items():
        missing = [f.name for f in declared if f.name not in names]
        if missing:
            raise NotCsvError(f"{files} lack the columns {missing}")
        text = StructType([StructField(n, StringType()) for n in (*names, broken)])
        raw = spark.read.schema(text).options(header=True, multiLine=True, escape='"', columnNameOfCorruptRecord=broken).csv(files)
        frames.append(raw.select(*[F.when(F.trim(f.name) != "", F.col(f.name)).alias(f.name) for f in declared], broken))
    rows = reduce(DataFrame.unionByName, frames)
    typed = [f for f in declared if not isinstance(f.dataType, StringType)]
    value = {f.name: F.trim(f.name).try_cast(f.dataType) for f in typed}
    reason = F.when(F.col(broken).isNotNull(), F.lit("wrong number of values"))
    for f in typed:
        reason = reason.when(F.col(f.name).isNotNull() & value[f.name].isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}"))
    judged = rows.withColumn("reason", reason)
    fitting = judged.where("reason is null").withColumns(value).select(*declared.names)
    return fitting, judged.where("reason is not null").drop(broken)
