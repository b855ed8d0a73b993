"""How text filters act together: what each removes, and what it removes alone, in every order.

A filter's worth depends on those before it. The audit applies five filters in all 120 orders, so each
can be judged where it would stand, and by its Shapley value: what it removes on average over all orders.

The word filters read the rows of a sparse document-term matrix. With the other filters' flags, each
document falls into one of 32 kinds by the set of filters it fails. The documents are counted by kind once,
and every figure of every order follows from those counts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.term_matrix import Measure, matrix_rows, term_matrix
from subsight.session import Scratch

#: What a document fails by, in the order of their bits.
FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
    "E": "repeats",
}
KINDS = 1 << len(FILTERS)
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def count_of(characters: str) -> Measure:
    """Counts how many characters of each text are among some ASCII ones."""
    among = np.isin(np.arange(256), list(characters.encode()))

    def count(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(among[data]), edges))

    return count


def flagged(docs: DataFrame) -> DataFrame:
    """part, doc_id and fails (a bit for each filter failed) of every document."""
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), "doc_id", text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.length(text).alias("n_chars"),
    )
    matrix, _ = term_matrix(marked, measures={"n_capitals": count_of(string.ascii_uppercase), "n_symbols": count_of("#$%&*|")})
    rows = Scratch(docs.sparkSession).store(matrix_rows(matrix), "rows")
    # A text's first document is joined by both columns, so that copies without number are no common key.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    told = rows.join(first, ["digest", "doc_id"], "left").withColumn("repeats", F.expr("first is null and doc_id is not null"))
    fails = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(FILTERS.values())]
    return told.select("part", "doc_id", sum(fails[1:], fails[0]).alias("fails"))


def figures_by_order() -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """All orders and steps, and for each figure which kinds of documents it counts there."""
    kinds, letters = np.arange(KINDS), list(FILTERS)
    steps, counted = [], {name: [] for name in FIGURES[:4]}
    for order in permutations(letters):
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << letters.index(letter)
            steps.append(("".join(order), step))
            counted["kept"].append((kinds & (earlier | bit)) == 0)
            counted["removed"].append(((kinds & earlier) == 0) & ((kinds & bit) > 0))
            counted["redundant"].append(((kinds & earlier) > 0) & ((kinds & bit) > 0))
            counted["unique_fails"].append(kinds == bit)
            earlier |= bit
    return steps, {name: np.array(rows, np.int64) for name, rows in counted.items()}


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters do to the documents of every source, in every order.

    A document fails A with under 200 words, B if under half of its words are distinct, C if over 2 % of its
    characters are capitals from A to Z, D if it holds one of ``#$%&*|``, and E if a document of smaller doc_id
    has the same text. One row for each ``part`` (a source), ``filter_order`` and ``step``, with counts of
    documents: kept after the step; removed by it; redundant, failing its filter but removed earlier;
    unique_fails, failing no other filter; good_lost and toxic_lost, removed here and labelled so; and
    shapley, those its filter removes, added up over all orders.

    ``docs`` needs doc_id, text and source, ``labels`` doc_id, quality and toxic; other columns are ignored.

    * A null text is an empty one, and a null source the empty name.
    * A document counts as good or toxic if any label of its doc_id says so.
    * A document without doc_id never fails E, has no label and makes no other fail E. Rows that repeat a
      doc_id are not each other's copies.
    * An empty table gives an empty result.
    """
    said = lambda label: F.coalesce(F.max((F.col(label) == 1).cast("int")), F.lit(0)).alias(label)
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(said("quality").alias("good"), said("toxic"))
    counts = flagged(docs).join(known, "doc_id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("docs"), *[F.coalesce(F.sum(label), F.lit(0)).alias(label) for label in ("good", "toxic")])
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("kinds"))
    steps, counted = figures_by_order()
    letter = np.array([order[step - 1] for order, step in steps])

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, kinds in zip(batch["part"], batch["kinds"]):
                docs, good, toxic = np.zeros((3, KINDS), np.int64)
                for k in kinds:
                    docs[k["fails"]], good[k["fails"]], toxic[k["fails"]] = k["docs"], k["good"], k["toxic"]
                out = pd.DataFrame({"part": part, "filter_order": [o for o, _ in steps], "step": [s for _, s in steps]})
                for name, which in counted.items():
                    out[name] = which @ docs
                out["good_lost"], out["toxic_lost"] = counted["removed"] @ good, counted["removed"] @ toxic
                yield out.assign(shapley=out.groupby(letter)["removed"].transform("sum"))

    return parts.mapInPandas(run, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in FIGURES))
