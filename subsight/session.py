"""Session-level helpers: where jobs write tables and how lineage is cut.

Jobs write their results under a shared folder. It comes from the session: the
``subsight.warehouse.dir`` setting if present, else a ``subsight`` folder inside
``spark.checkpoint.dir``, which a cluster points at shared storage. Only a local
session without either setting gets a fresh private folder, so tests run anywhere.
"""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "subsight.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    path = tempfile.mkdtemp(prefix="subsight-ckpt-")
    sc.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    The shared folder named by ``spark.checkpoint.dir`` is used as configured (not the
    per-application subfolder Spark creates inside it), so every application of a
    cluster finds the same tables.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    path = base.rstrip("/") + "/subsight"
    spark.conf.set(WAREHOUSE_CONF, path)
    return path


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, for jobs whose Python functions need it there. Repeats do nothing."""
    name = "subsight-library.zip"
    if not any(path.endswith(name) for path in spark.sparkContext.listFiles):
        package = Path(__file__).resolve().parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='subsight-')}/{name.removesuffix('.zip')}", "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)


class Scratch:
    """Tables that one run writes and reads back, in a new folder on the shared storage.

    Writing an intermediate result cuts its lineage: it survives lost executors, is
    computed once, and later plans start from its true size. ``drop`` removes a table
    that this object wrote and that nothing reads any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under ``name`` and return the stored copy."""
        df.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._written:
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._written.remove(name)
