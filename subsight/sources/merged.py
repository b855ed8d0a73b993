"""A table kept up to date by deliveries of whole documents, of which only changed parts are rewritten.

The table is dealt into *parts* by a hash of the document id. Each document is stored with a digest of its
content, so a delivery is compared by id and digest alone. Parts with a new or changed document are written anew
under a folder of their own; the others stay as they are. A merge counts once the list of parts, a small
table in versions, is written, so one that fails leaves the table as it was, and readers who
started before still find what they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subsight.session import Scratch
from subsight.sources.snapshot import new_name, newest_version, write_version

DIGEST, PART = "content_digest", "part"


def listed_parts(spark: SparkSession, path: str) -> tuple[dict[int, str], int]:
    """The folder of each part of the table at ``path`` that holds documents, and the number of all parts; 0 before the first merge."""
    version = newest_version(spark, f"{path}/parts")
    rows = spark.read.parquet(version).collect() if version else []
    return {r[PART]: r["folder"] for r in rows}, rows[0]["parts"] if rows else 0


def _read_parts(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    stored = StructType([*schema.fields]).add(DIGEST, "binary")
    return spark.read.schema(stored).parquet(*folders) if folders else spark.createDataFrame([], stored)


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All documents as last delivered."""
    return _read_parts(spark, sorted(listed_parts(spark, path)[0].values()), schema).select(*schema.names)


def merge_delivery(delivery: DataFrame, path: str, key: str, parts: int = 64) -> DataFrame:
    """Bring the table at ``path`` up to date with ``delivery``; return what changed: ``key``, old, new.

    ``old`` and ``new`` are structs of all columns; ``old`` is null for an added document. Two documents are the same if
    every column is, null equal to null. Documents that the delivery leaves out stay as they are, and
    merging the same delivery again writes nothing. ``parts`` is set by the first merge; choose it so that one part is
    a few hundred megabytes. Of documents that repeat a key, one is taken, always the same; those without are left out.
    """
    spark, names, schema = delivery.sparkSession, delivery.columns, delivery.schema
    scratch, (before, number) = Scratch(spark), listed_parts(spark, path)
    parts = number or parts
    document = F.struct(*[F.col(f"`{n}`") for n in names])
    digest = F.unhex(F.sha2(F.to_json(document, {"ignoreNullFields": "false"}), 256))
    incoming = delivery.where(F.col(key).isNotNull()).select(F.struct(digest.alias(DIGEST), document.alias("new")).alias("d"), key)
    incoming = incoming.groupBy(key).agg(F.max_by("d", f"d.{DIGEST}").alias("d"))
    stored = _read_parts(spark, list(before.values()), schema).select(key, F.col(DIGEST).alias("stored_digest"))
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    changed = scratch.store(
        incoming.join(stored, key, "left").where(f"not d.{DIGEST} <=> stored_digest").select(key, "d.new", f"d.{DIGEST}", part.alias(PART)), "changed")
    touched = [r[PART] for r in changed.select(PART).distinct().collect()]
    old = _read_parts(spark, [before[p] for p in touched if p in before], schema)
    if touched:
        kept = old.join(changed.select(key), key, "left_anti").select(*names, DIGEST)
        whole = kept.unionByName(changed.select("new.*", DIGEST)).withColumn("dealt", part)
        folder = f"{path.rstrip('/')}/merge-{new_name()}"
        whole.repartition("dealt").write.partitionBy("dealt").parquet(folder)
        listed = before | {p: f"{folder}/dealt={p}" for p in touched}
        rows = [(p, place, parts) for p, place in sorted(listed.items())]
        write_version(spark.createDataFrame(rows, f"{PART} int, folder string, parts int").coalesce(1), f"{path}/parts")
    replaced = old.select(F.col(key), F.struct(*[F.col(f"`{n}`") for n in names]).alias("old"))
    return changed.select(key, "new").join(replaced, key, "left").select(key, "old", "new")
