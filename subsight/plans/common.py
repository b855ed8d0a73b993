"""Shared plumbing of the jobs: table access and where a job's outputs go."""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from subsight.session import warehouse_dir
from subsight.sources.snapshot import write_version
from subsight.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def output_root(spark: SparkSession, root: str) -> str:
    """Output folder of jobs over the input folder ``root``.

    Inputs get separate output folders (named after the folder plus a short hash
    of its full path), so jobs over different inputs never overwrite each other.
    """
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", root.rstrip("/").split("/")[-1]) or "input"
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:8]
    return f"{warehouse_dir(spark).rstrip('/')}/{base}-{digest}"


def output_path(spark: SparkSession, root: str, name: str) -> str:
    return f"{output_root(spark, root)}/{name}"


def write_tables(frames: dict[str, DataFrame], parallelism: int = 4) -> dict[str, DataFrame]:
    """Write several independent results (path -> frame) with concurrent Spark jobs; returns the stored copies."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return dict(zip(frames, pool.map(lambda path: write_version(frames[path], path), frames)))
