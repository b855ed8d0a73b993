"""Removing passages that repeat across documents, with prefix-partitioned suffix trees.

A window is ``window`` consecutive words of a document. Every word that lies in a window
which an earlier document (one of smaller doc_id) also holds is removed.

A suffix tree over all documents shows every repeat as a node with several leaves, but it
fits no machine. So the suffixes are split by a prefix into many small trees:

1. In each window, the ``PREFIX_WORDS`` words whose hash is smallest are its *prefix*. Equal
   windows have equal prefixes wherever they stand, so they end up in the same tree.
   Neighbouring windows mostly share theirs and travel together, as one *run* of words.
   Only prefixes seen in several documents go on.
2. Runs of equal words, as whole copies have them, are reduced to one, with the earliest
   document that has it.
3. The runs of a prefix form a subtree. Its suffixes are sorted into nodes by their first 1,
   2, 4, ... and at last ``window`` words; a node at that depth with leaves from several
   documents is a repeat.
4. Where the runs of a prefix are too many for one tree, they are cut anew by prefixes that are
   ``PREFIX_STEP`` words longer, and again until every tree fits. A prefix as long as the
   window holds one window only, and nothing is left to sort.

The text is shuffled once to cut out runs and once to remove words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.groups import whole_groups
from subsight.session import Scratch

PREFIX_WORDS = 20
PREFIX_STEP = 10
#: Text in a subtree, which one task builds at once.
TREE_BYTES = 1 << 21
#: Words hashed at once.
CHUNK_WORDS = 500_000


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII blanks, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def chunks_of_words(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in lists of texts that hold about CHUNK_WORDS words."""
    held, size = [], 0
    for text in texts:
        held.append(split_words(text))
        size += len(held[-1])
        if size >= CHUNK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def prefix_codes(codes: np.ndarray, words: int) -> np.ndarray:
    """A well-mixed 64-bit code of each stretch of ``words`` words."""
    out = np.zeros(len(codes) - words + 1, np.uint64)
    for k in range(words):
        out += codes[k : k + len(out)] * np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64))
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(32)


def window_runs(codes: np.ndarray, window: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefix code, first window and number of windows of each run of a text, for prefixes of ``words`` words.

    A run goes on while the prefix reads the same, wherever it stands, so a text that repeats one
    word or phrase is a single run.
    """
    windows = len(codes) - window + 1
    if windows <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = sliding_window_view(prefix_codes(codes, words), window - words + 1).min(axis=1)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return least[first], first, np.diff(np.append(first, windows))


def run_of(words: list[bytes], first: int, windows: int, window: int, prefix_words: int) -> tuple[bytes, bytes]:
    """Digest and text of a run. All windows of a run are the same if the prefix is as long; one tells all, by its digest."""
    alike = prefix_words == window
    held = b" ".join(words[first : first + (1 if alike else windows) + window - 1])
    return hashlib.md5(held, usedforsecurity=False).digest(), b"" if alike else held


def document_runs(docs: DataFrame, window: int, prefix_words: int) -> DataFrame:
    """prefix, doc_id, first, windows: the runs of every document."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in chunks_of_words(batch["text"]):
                ids = batch["doc_id"].to_numpy()[done : done + len(texts)]
                done += len(texts)
                ends = np.cumsum([len(w) for w in texts])
                codes = pd.util.hash_array(np.array([w for t in texts for w in t], dtype=object))
                runs = [window_runs(c, window, prefix_words) for c in np.split(codes, ends[:-1])]
                yield pd.DataFrame({
                    "prefix": np.concatenate([r[0] for r in runs]).view(np.int64),
                    "doc_id": np.repeat(ids, [len(r[0]) for r in runs]),
                    "first": np.concatenate([r[1] for r in runs]).astype(np.int32),
                    "windows": np.concatenate([r[2] for r in runs]).astype(np.int32),
                })

    return docs.mapInPandas(run, "prefix long, doc_id long, first int, windows int")


def run_texts(docs: DataFrame, runs: DataFrame, window: int, prefix_words: int) -> DataFrame:
    """``runs`` with their words: run (a digest of them), prefix, doc_id, first, windows, text."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = []
                for doc_id, text, places in batch.iloc[i : i + 256].itertuples(index=False):
                    words = split_words(text)
                    for p in places:
                        run, held = run_of(words, p["first"], p["windows"], window, prefix_words)
                        rows.append((run, p["prefix"], doc_id, p["first"], p["windows"], held))
                yield pd.DataFrame(rows, columns=["run", "prefix", "doc_id", "first", "windows", "text"])

    places = runs.groupBy("doc_id").agg(F.collect_list(F.struct("prefix", "first", "windows")).alias("places"))
    return docs.join(places, "doc_id").select("doc_id", "text", "places").mapInPandas(
        cut, "run binary, prefix long, doc_id long, first int, windows int, text binary"
    )


def shorter_runs(runs: DataFrame, window: int, prefix_words: int) -> DataFrame:
    """``runs`` (run, owner, text) cut by longer prefixes: run, prefix, whole (the run it was cut from), owner, first, windows, text."""

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = []
                for whole, owner, text in batch.iloc[i : i + 256].itertuples(index=False):
                    words = text.split(b" ")
                    codes = pd.util.hash_array(np.array(words, dtype=object))
                    prefixes, first, windows = window_runs(codes, window, prefix_words)
                    for p, at, n in zip(prefixes.view(np.int64).tolist(), first.tolist(), windows.tolist()):
                        run, held = run_of(words, at, n, window, prefix_words)
                        rows.append((run, p, whole, owner, at, n, held))
                yield pd.DataFrame(rows, columns=["run", "prefix", "whole", "owner", "first", "windows", "text"])

    return runs.select("run", "owner", "text").mapInPandas(
        cut, "run binary, prefix long, whole binary, owner long, first int, windows int, text binary"
    )


def deepen(node: np.ndarray, by: int) -> np.ndarray:
    """Nodes of the suffixes when each is followed ``by`` words further, to where that suffix's node ends."""
    keys = node[:-by] * (node.max() + 1) + node[by:]
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def repeats_in_subtree(texts: list[bytes], owners: np.ndarray, window: int) -> list[list[int]]:
    """For each run, [from, to, from, to, ...]: its windows that a run of a smaller owner also holds."""
    words = [t.split(b" ") for t in texts]
    sizes = np.array([len(w) for w in words])
    node = pd.factorize(np.array([w for t in words for w in t], dtype=object))[0].astype(np.int64)
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        node, depth = deepen(node, step), depth + step
    leaves = sizes - window + 1
    text = np.repeat(np.arange(len(texts)), leaves)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(leaves) - leaves, leaves)
    at = node[(np.cumsum(sizes) - sizes)[text] + nth]
    least = np.full(node.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, at, owners[text])
    found = np.flatnonzero(least[at] < owners[text])
    out: list[list[int]] = [[] for _ in texts]
    if len(found):
        new = np.append(True, (np.diff(found) != 1) | (np.diff(text[found]) != 0))
        first, last = found[new], found[np.append(new[1:], True)]
        for t, a, b in zip(text[first].tolist(), nth[first].tolist(), nth[last].tolist()):
            out[t] += [a, b]
    return out


def repeats_in_runs(runs: DataFrame, window: int, prefix_words: int, tree_bytes: int) -> DataFrame:
    """run, inside: the windows of each run that also stand in a run of a smaller owner.

    ``runs`` has one row for each distinct run: run, prefix, owner, text.
    """

    def trees(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, ["prefix"]):
            inside = repeats_in_subtree(list(rows["text"]), rows["owner"].to_numpy(), window)
            found = [i for i, x in enumerate(inside) if x]
            yield pd.DataFrame({"run": rows["run"].iloc[found], "inside": pd.Series([inside[i] for i in found], found, object)})

    scratch = Scratch(runs.sparkSession)
    sizes = runs.groupBy("prefix").agg(F.count(F.lit(1)).alias("runs"), F.sum(F.octet_length("text")).alias("bytes"))
    sizes = scratch.store(sizes.where("runs > 1").drop("runs"), "sizes")
    small = runs.join(sizes.where(F.col("bytes") <= tree_bytes), "prefix").drop("bytes")
    in_trees = small.repartition("prefix").sortWithinPartitions("prefix").mapInPandas(trees, "run binary, inside array<int>")
    crowded = sizes.where(F.col("bytes") > tree_bytes).select("prefix")
    if crowded.isEmpty():
        return in_trees
    longer = min(window, prefix_words + PREFIX_STEP)
    cut = scratch.store(shorter_runs(runs.join(crowded, "prefix"), window, longer), "cut")
    deeper = repeated_spans(cut, window, longer, tree_bytes).groupBy("whole").agg(F.flatten(F.collect_list("spans")).alias("inside"))
    return in_trees.unionByName(deeper.withColumnRenamed("whole", "run"))


def repeated_spans(cut: DataFrame, window: int, prefix_words: int, tree_bytes: int) -> DataFrame:
    """The rows of ``cut`` that hold repeats, with ``spans``: [from, to, from, to, ...], the windows that a smaller owner also has.

    ``cut`` has run, prefix, owner, first, windows, text and any other columns; spans count from where ``first`` does.
    """
    scratch = Scratch(cut.sparkSession)
    distinct = scratch.store(
        cut.groupBy("run").agg(F.min("owner").alias("owner"), F.first("prefix").alias("prefix"), F.first("text").alias("text")), "distinct"
    )
    known = distinct.select("run", F.col("owner").alias("least"))
    if prefix_words < window:
        known = known.join(repeats_in_runs(distinct, window, prefix_words, tree_bytes), "run", "left")
    else:
        known = known.withColumn("inside", F.lit(None).cast("array<int>"))
    spans = F.expr("if(owner > least, array(first, first + windows - 1), transform(inside, x -> x + first))")
    return cut.drop("prefix", "text").join(scratch.store(known, "known"), "run").withColumn("spans", spans).where("spans is not null")


def without_repeats(docs: DataFrame, window: int = 50, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """``docs`` with a struct column ``cleaned``: text, n_words, n_removed.

    ``cleaned.text`` holds the words that stay, joined by one space; ``n_words`` counts those
    of the input. ``docs`` needs ``doc_id`` and ``text``; other columns are passed through, and
    one named ``cleaned`` is replaced.

    * A null text has no words and an empty ``cleaned.text``.
    * Texts shorter than a window lose nothing.
    * Of equal documents, the one of smallest doc_id stays whole and the others lose every
      window. Rows that repeat a doc_id count as one document and get the same result.
    * A row without doc_id is neither earlier nor later than others and stays whole.
    * An empty table gives an empty result.
    """
    scratch, prefix_words = Scratch(docs.sparkSession), min(PREFIX_WORDS, window)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    runs = scratch.store(document_runs(texts, window, prefix_words), "runs")
    shared = runs.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = scratch.store(shared.select("prefix"), "shared")
    cut = scratch.store(run_texts(texts, runs.join(shared, "prefix"), window, prefix_words), "texts")
    scratch.drop("runs", "shared")
    places = repeated_spans(cut.withColumn("owner", F.col("doc_id")), window, prefix_words, tree_bytes)
    spans = places.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def clean(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            words = split_words(text)
            if found is None:
                rows.append((b" ".join(words).decode("utf-8", "surrogatepass"), len(words), 0))
                continue
            stays = np.ones(len(words), bool)
            for a, b in np.asarray(found).reshape(-1, 2):
                stays[a : b + window] = False
            kept = [words[i] for i in np.flatnonzero(stays)]
            rows.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    kept = [c for c in docs.columns if c != "cleaned"]
    whole = docs.select(F.struct(*kept).alias("doc"), F.col("doc_id").cast("long").alias("id"))
    joined = whole.join(spans.withColumnRenamed("doc_id", "id"), "id", "left")
    return joined.select("doc.*", clean("doc.text", "spans").alias("cleaned"))
