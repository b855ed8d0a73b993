"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of corpus tables) and returns the documents that go on, with
the columns they came with; the last one returns the packed sequences. ``run`` writes what a stage
returns to shared storage and reads it back for the next, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.jobs import corpus_table, learned_labels, rank_file
from subsight.llm.mixing import mix_sources
from subsight.llm.packing import pack
from subsight.llm.simhash_dedup import simhash_groups
from subsight.llm.substring_dedup import without_repeats
from subsight.llm.toxicity import toxicity
from subsight.session import Scratch, ship_library


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and a struct ``others`` of the rest, which no operator's own column can replace there."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("others"))


def laid_out_as(docs: DataFrame, result: DataFrame, *used: str) -> DataFrame:
    """``result``, made from ``set_aside(docs, *used)``, with the columns of ``docs`` again."""
    return result.select(*[F.col(c if c in used else f"others.{c}").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity is below 0.7."""
    ship_library(spark)
    scored = toxicity(set_aside(docs, "doc_id", "text"), learned_labels(spark, root))
    return laid_out_as(docs, scored.where("toxicity < 0.7"), "doc_id", "text")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents whose fingerprints are near each other, the one of smallest doc_id; all without a doc_id."""
    ship_library(spark)
    groups = simhash_groups(docs, shingle_words=4, max_bits=4)
    left_out = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(left_out, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages of 50 words and more that an earlier one has.

    Others keep their text as it is. A document that consists of such passages alone goes.
    """
    ship_library(spark)
    cleaned = without_repeats(set_aside(docs, "doc_id", "text"), window=50).where("cleaned.n_removed = 0 or cleaned.n_removed < cleaned.n_words")
    changed, text = F.col("cleaned.n_removed") > 0, F.col("cleaned.text")
    length = F.when(changed, F.length(text)).otherwise(F.col("others.n_chars")).cast(docs.schema["n_chars"].dataType)
    cleaned = cleaned.withColumns({"text": F.when(changed, text).otherwise(F.col("text")), "n_chars": length})
    return laid_out_as(docs, cleaned, "doc_id", "text", "n_chars")


def balance_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document at least once, those of small sources up to one and a half times on average.

    The rows are sorted by their turn in the mixture, so each stored file holds the target weights.
    """
    mixed = mix_sources(set_aside(docs, "doc_id", "text", "source"), most_repeats=1.5)
    return laid_out_as(docs, mixed.orderBy("mixed.turn"), "doc_id", "text", "source")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    ship_library(spark)
    return pack(docs, rank_file(), length=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", one_of_each_group),
    ("substring dedup", cut_repeats),
    ("source mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of ``documents`` under ``root``."""
    scratch, docs = Scratch(spark), corpus_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, root), f"stage-{number}")
        scratch.drop(f"stage-{number - 1}")
    return docs
