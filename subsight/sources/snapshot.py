"""Report results stored as tables: versions of one table, and all-or-none result sets.

A table is stored in *versions*, each a folder of its own that counts once Spark has marked it
complete. A write that fails midway so leaves the version before it current, and readers of
an earlier version are not disturbed. Earlier versions stay until the owner of the
folder removes them. A *result set* is several named results published together: each run
writes into its own run folder, and only after every result is written does one manifest
row naming the run get appended. Readers follow the newest manifest row, so a failed or
interrupted run is never visible and results of two runs never mix.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_name() -> str:
    """A name that no other run has and that sorts by time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def is_file(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isFile()


def entries(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return the stored copy."""
    version = f"{path.rstrip('/')}/version-{new_name()}"
    df.write.partitionBy(*(partition_by or [])).parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``, if there is one."""
    for name in sorted(entries(spark, path), reverse=True):
        if name.startswith("version-") and "_SUCCESS" in entries(spark, f"{path}/{name}"):
            return f"{path.rstrip('/')}/{name}"
    return None


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``, with the types it was written with."""
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table under {path}")
    return spark.read.parquet(version)


MANIFEST_SCHEMA = (
    "run_id string, published_at timestamp, names array<string>, schemas map<string,string>, row_counts map<string,bigint>"
)


def publish_results(spark: SparkSession, root: str,
                    results: Mapping[str, Callable[[], DataFrame]] | Mapping[str, DataFrame],
                    run_id: str | None = None, parallelism: int = 4) -> tuple[str, dict[str, int]]:
    """Write every named result into a fresh run folder, then publish the run.

    Results are written by concurrent Spark jobs. Their row counts are then taken
    in one job over the written files (Parquet footers hold them, so no data is
    read). If any write fails, nothing is appended to the manifest and the previous
    published run stays current. Returns the run id and the row count of every result.
    """
    from concurrent.futures import ThreadPoolExecutor

    run = run_id or new_name()

    def write(name: str) -> tuple[str, StructType]:
        result = results[name]
        df = result() if callable(result) else result
        df.write.mode("overwrite").parquet(f"{root}/runs/{run}/{name}")
        return name, df.schema

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = list(pool.map(write, list(results)))
    schemas_by_name = {n: sch.json() for n, sch in written}
    parts = [
        spark.read.schema(sch).parquet(f"{root}/runs/{run}/{n}").select(F.lit(n).alias("name")) for n, sch in written
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counted = {r["name"]: r["rows"] for r in stacked.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).collect()}
    counts = {n: int(counted.get(n, 0)) for n in results}
    manifest = spark.createDataFrame(
        [(run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), list(results), schemas_by_name, counts)],
        MANIFEST_SCHEMA,
    )
    manifest.coalesce(1).write.mode("append").json(f"{root}/manifest")
    return run, counts


def _manifest_row(spark: SparkSession, root: str, run_id: str | None):
    if not entries(spark, f"{root}/manifest"):
        return None
    m = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/manifest")
    if run_id is not None:
        m = m.where(F.col("run_id") == run_id)
    return m.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()


def current_run(spark: SparkSession, root: str) -> str | None:
    """The newest published run id, or None."""
    row = _manifest_row(spark, root, None)
    return row["run_id"] if row else None


def read_result(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """One named result of the current (or given) published run, with its saved schema."""
    row = _manifest_row(spark, root, run_id)
    if row is None:
        raise FileNotFoundError(f"no published results under {root}")
    schema = StructType.fromJson(json.loads(row["schemas"][name]))
    return spark.read.schema(schema).parquet(f"{root}/runs/{row['run_id']}/{name}")
