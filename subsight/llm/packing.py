"""Packing documents into token sequences of fixed length: concatenate and cut.

All documents form one long stream of tokens, each closed by an end token, which is cut
every ``length`` tokens. Only the very last sequence can be shorter. Two passes find the
cuts without moving any text:

1. Each partition tokenizes its documents once and notes how many tokens stand before each
   document within the partition. The tokens are stored.
2. A prefix sum over the partitions' totals, one number for each partition, gives where each
   partition begins in the stream, and so where each document lies. A document is then cut
   where a window ends; a piece records its sequence and its place there.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.session import Scratch

#: How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Runs of blanks (Unicode White_Space) too long for the splitting pattern, which looks back over them step by step.
MOST_BLANKS = 10_000
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % MOST_BLANKS)
ID_BYTES = 4


@lru_cache(maxsize=4)
def encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Encoder of a rank file's content; the end-of-text marker follows the last rank."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})


def encode(text: str, ranks: bytes) -> np.ndarray:
    """The ids of a text.

    The splitting pattern leaves the last blank of a run to the word after it and merges the
    others as one piece. Long runs are taken out and merged as such a piece here.
    """
    whole, piece, parts, done = encoder(ranks), encoder(ranks, r"[\s\S]+"), [], 0
    for run in LONG_BLANKS.finditer(text) if len(text) >= MOST_BLANKS else ():
        end = run.end() if run.end() == len(text) or text.startswith(SPECIAL, run.end()) else run.end() - 1
        parts += [whole.encode_to_numpy(text[done : run.start()], allowed_special="all"), piece.encode_to_numpy(text[run.start() : end])]
        done = end
    return np.concatenate([*parts, whole.encode_to_numpy(text[done:], allowed_special="all")])


def tokenized(docs: DataFrame, ranks: bytes, end_id: int) -> DataFrame:
    """part, before, doc_id, doc_tokens, ids: little-endian 32-bit ids, and the tokens before them in the partition."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), 512):
                some = batch.iloc[i : i + 512]
                ids = [np.append(encode(t or "", ranks), end_id).astype("<u4") for t in some["text"]]
                sizes = np.array([len(x) for x in ids], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pd.DataFrame({"part": part, "before": starts, "doc_id": some["doc_id"].astype("Int64").to_numpy(),
                                    "doc_tokens": sizes, "ids": [x.tobytes() for x in ids]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        run, "part int, before long, doc_id long, doc_tokens long, ids binary"
    )


def pack(docs: DataFrame, rank_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: doc_id; start, the document's tokens before the piece; length; ids, the piece's
    tokens as little-endian unsigned 32-bit numbers; doc_tokens, the document's tokens with
    its end token; sequence_id, from 0; offset, the piece's place in the sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``rank_file`` is read
    where the job is started. A null or empty text is a lone end token. Repeated rows are
    packed each on their own, and a null doc_id stays null. An empty table gives no rows.
    """
    with open(rank_file, "rb") as f:
        ranks = f.read()
    stored = Scratch(docs.sparkSession).store(tokenized(docs, ranks, end_id), "tokens")
    totals = stored.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("begin"))
    placed = stored.join(F.broadcast(begins), "part").withColumn("at", F.expr("begin + before"))
    pieces = placed.withColumn("sequence_id", F.explode(F.expr(f"sequence(at div {length}, (at + doc_tokens - 1) div {length})")))
    start = F.greatest(F.expr(f"sequence_id * {length} - at"), F.lit(0))
    end = F.least(F.expr(f"(sequence_id + 1) * {length} - at"), F.col("doc_tokens"))
    return pieces.withColumns({"start": start, "length": end - start}).select(
        "doc_id", "start", "length",
        F.expr(f"substring(ids, cast({ID_BYTES} * start + 1 as int), cast({ID_BYTES} * length as int))").alias("ids"),
        "doc_tokens", "sequence_id", F.expr(f"at + start - sequence_id * {length}").alias("offset"),
    )
