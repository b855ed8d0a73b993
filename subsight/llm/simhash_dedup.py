"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

A document's 64-bit fingerprint has a bit set where more than half of its word shingles'
hashes have it set. Documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked documents form groups.

Comparing all fingerprints is out of the question, so each goes to a few *anchors*, chosen
so that two close fingerprints always share one:

* Of two 32-bit halves, one differs in at most ``max_bits // 2`` bits, here 2.
* The anchors of a half are the words of the Hamming code of length 31, which covers all
  31-bit words within radius 1 (the half's last bit is left out of the anchor).
* Between two halves that differ in 2 bits lies a word at distance 1 of both, and an
  anchor at distance 1 of that. So each half goes to every anchor within distance
  1 + 1 = 2 of it: the covering radius plus the threshold's half. That is 16 anchors or 1.

There are 2 * 2**26 anchors, so few strangers meet; fingerprints that meet are compared
exactly. Equal fingerprints are reduced to one before, and crowded anchors are split into
blocks, so a group that holds a third of the corpus is no obstacle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from subsight.llm.groups import group_starts, join_sets, meeting_cells, pairs_within, whole_groups
from subsight.operators.components import connected_components
from subsight.session import Scratch

SEED = 42
HALF_BITS = 31
#: Shingles whose bits are counted at once.
CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the ASCII-lower-cased text over XXH64 of its shingles; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    k = min(shingle_words, len(words))
    slices = map(slice, starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    shingles = len(words) - k + 1
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, slices), repeat(SEED)), "<u8", shingles)
    ones = np.zeros(64, np.int64)
    for i in range(0, shingles, CHUNK):
        part = hashes[i : i + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint (long) of every row of ``docs``."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": np.array(marks, np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def _flips() -> list[list[int]]:
    """For each syndrome, the bit sets of at most two bits that lead from a word to an anchor.

    A word's syndrome is the exclusive or of the positions, from 1, of its set bits; anchors
    have syndrome 0.
    """
    at = range(1, HALF_BITS + 1)
    pairs = [[(1 << i - 1) | (1 << (i ^ s) - 1) for i in at if i < i ^ s] for s in range(HALF_BITS + 1)]
    return [[0]] + [[1 << s - 1, *pairs[s]] for s in at]


def anchors(marks: DataFrame) -> DataFrame:
    """Repeat each row of ``marks`` for every anchor near either half of its fingerprint."""
    half = F.explode(F.array(F.lit(0), F.lit(1)))
    word = F.expr(f"shiftright(fingerprint, 32 * half) & {(1 << HALF_BITS) - 1}L")
    odd = [sum(1 << i - 1 for i in range(1, HALF_BITS + 1) if i >> j & 1) for j in range(5)]
    syndrome = F.expr(" + ".join(f"(bit_count(word & {m}L) & 1) * {1 << j}" for j, m in enumerate(odd)))
    table = F.array(*[F.array(*[F.lit(f).cast("long") for f in row]) for row in _flips()])
    return (
        marks.withColumn("half", half)
        .withColumn("word", word)
        .withColumn("flip", F.explode(F.element_at(table, syndrome.cast("int") + 1)))
        .withColumn("anchor", F.expr("(word ^ flip) + shiftleft(cast(half as long), 31)"))
        .drop("half", "word", "flip")
    )


def close_fingerprints(marks: DataFrame, max_bits: int) -> DataFrame:
    """a, b: pairs of nodes that tie together all fingerprints linked within ``max_bits`` bits.

    ``marks`` has distinct ``fingerprint`` values and a node (``nameless``, ``id``) for each. Each
    place of comparison returns a tree over the fingerprints linked there, not every pair.
    """
    keys = ["anchor", "low", "high"]

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            mark = rows["fingerprint"].to_numpy().view(np.uint64)
            root = np.arange(len(rows))
            for i, j in pairs_within(group_starts(rows, keys), len(rows)):
                near = np.bitwise_count(mark[i] ^ mark[j]) <= max_bits
                join_sets(root, i[near], j[near])
            tied = np.flatnonzero(root != np.arange(len(rows)))
            ends = {"a": tied, "b": root[tied]}
            yield pd.DataFrame({f"{end}_{c}": rows[c].to_numpy()[at] for end, at in ends.items() for c in ("nameless", "id")})

    pairs = meeting_cells(anchors(marks), "anchor", "fingerprint").mapInPandas(run, "a_nameless boolean, a_id long, b_nameless boolean, b_id long")
    return pairs.select(*[F.struct(F.col(f"{end}_nameless").alias("nameless"), F.col(f"{end}_id").alias("id")).alias(end) for end in "ab"])


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id of every row of ``docs``.

    ``docs`` needs the columns ``doc_id`` and ``text``; others are ignored. ``component_id``
    is the smallest doc_id reachable over links of at most ``max_bits`` (up to 5) bits.

    * A text without words (null, empty, only blanks) has fingerprint 0 and is linked by it.
    * A text of fewer words than a shingle is one shingle.
    * Repeated rows stay repeated.
    * A row without doc_id links like any other but never names its group; a group of such rows
      alone has a null component_id.
    * An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must lie between 0 and 5: one half then differs in at most 2 bits")
    scratch = Scratch(docs.sparkSession)
    marks = scratch.store(fingerprints(docs, shingle_words), "marks")
    # Fingerprints without any doc_id sort after all others, so the smallest node is the smallest doc_id.
    distinct = scratch.store(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).select(
        "fingerprint", F.col("low").isNull().alias("nameless"), F.coalesce("low", "fingerprint").alias("id")), "distinct")
    groups = connected_components(close_fingerprints(distinct, max_bits))
    node = distinct.select("fingerprint", F.struct("nameless", "id").alias("node"))
    component = F.coalesce("component", "node")
    named = scratch.store(node.join(groups, "node", "left").select(
        "fingerprint", F.when(~component["nameless"], component["id"]).alias("component_id")), "named")
    return marks.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
