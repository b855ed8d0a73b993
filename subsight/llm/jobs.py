"""Jobs over a folder of corpus tables: each reads ``<root>/<table>.parquet`` whole and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subsight.llm.embedding_dedup import embedding_groups
from subsight.llm.filter_audit import audit_filters
from subsight.llm.infilling import fill_in_middle, restored
from subsight.llm.language import identify_language
from subsight.llm.mixing import mix_sources
from subsight.llm.multi_index import nearest_neighbours
from subsight.llm.packing import pack
from subsight.llm.quality import quality
from subsight.llm.simhash_dedup import simhash_groups
from subsight.llm.substring_dedup import without_repeats
from subsight.llm.token_counts import count_tokens, model_pieces
from subsight.llm.toxicity import toxicity
from subsight.llm.warc import archive_and_read
from subsight.session import ship_library
from subsight.sources.tables import table_location


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root``, with this package at hand for the Python functions that will read it."""
    ship_library(spark)
    return spark.read.parquet(table_location(root, name))


def rank_file() -> str:
    """Vocabulary of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_copies_by_simhash(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every document."""
    return simhash_groups(corpus_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens, with a checksum of its tokens."""
    pieces = pack(corpus_table(spark, root, "documents"), rank_file(), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat a passage of 50 words of an earlier one, and a digest of the rest."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text")
    return without_repeats(docs, window=50).select(
        "doc_id", "cleaned.n_words", "cleaned.n_removed", F.sha2("cleaned.text", 256).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it comes back from the web archives written for it, equal pages stored once."""
    records = archive_and_read(corpus_table(spark, root, "pages"), least_bytes=0)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out() -> F.Column:
    """A third of the documents, by a checksum of doc_id, whose labels are kept for judging the classifiers."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels that classifiers may learn from."""
    return corpus_table(spark, root, "labels").where(~held_out())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned without the held-out labels; 0.7 and more counts as toxic."""
    scored = toxicity(corpus_table(spark, root, "documents").select("doc_id", "text"), learned_labels(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         F.expr("cast(toxicity >= 0.7 as int)").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned without the held-out labels; 0.5 and more counts as good."""
    scored = quality(corpus_table(spark, root, "documents").select("doc_id", "text", "n_chars"), learned_labels(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
                         F.expr("cast(quality >= 0.5 as int)").alias("predicted"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents make up a mixture of evened-out sources, how often, and at which point of it."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, entropy=0.97, most_repeats=4).select("doc_id", "source", "mixed.*")


def word_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document, under the vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = model_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(corpus_table(spark, root, "documents"), pieces)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, count=5)


def near_copies_by_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 and more."""
    return embedding_groups(corpus_table(spark, root, "embeddings"), least_cosine=0.9)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source in every order, and what they cost in good documents."""
    return audit_filters(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned without the quarter of them that is held out."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.code").alias("lang_pred"), "language.score")


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """How every document was cut for fill-in-the-middle training, with digests of the outcome and of the text restored from it."""
    changed = fill_in_middle(corpus_table(spark, root, "documents").select("doc_id", "text"))
    text, form = F.col("infilled.text"), F.col("infilled.form")
    return changed.select(
        "doc_id", F.col("infilled.units").alias("n"), form.alias("form"), F.col("infilled.prefix_units").alias("prefix_chars"),
        F.col("infilled.middle_units").alias("middle_chars"), F.sha2(text, 256).alias("output_sha256"),
        F.sha2(restored(text, form), 256).alias("restored_sha256"),
    )
