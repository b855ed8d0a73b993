"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its character n-grams of 3 to 8 bytes (as lower-case UTF-8), hashed into a
fixed number of buckets. Naive Bayes gives each bucket a log-count ratio: how much more often
toxic examples have it than others. A logistic regression is then fitted on the presence of
the buckets whose ratio can't be chance, each scaled by it. This keeps the boldness of naive Bayes on rare,
telling strings and lets the regression correct it where n-grams overlap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.classifiers import SparseRows, fit_machine, labelled_examples, share_of_ones

BUCKET_BITS = 20
GRAMS = range(3, 9)
LEAST_EVIDENCE = 24.0


def gram_buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's n-grams; a blank stands before and after it."""
    raw = np.frombuffer(b" " + (text or "").lower().encode("utf-8", "surrogatepass") + b" ", np.uint8).astype(np.uint64)
    present = np.zeros(1 << BUCKET_BITS, bool)
    code = np.zeros(len(raw), np.uint64)
    for n in range(1, GRAMS[-1] + 1):
        if len(raw) < n:
            break
        code = code[: len(raw) - n + 1] * np.uint64(257) + raw[n - 1 :] + np.uint64(1)
        if n in GRAMS:
            present[(code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)] = True
    return np.flatnonzero(present)


def bucket_counts(examples: DataFrame) -> DataFrame:
    """bucket, ones, zeros: how many examples of each class have each bucket."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[label, gram_buckets(text)] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"bucket": seen, "zeros": counts[0, seen], "ones": counts[1, seen]})

    parts = examples.select("text", "label").mapInPandas(run, "bucket int, zeros long, ones long")
    return parts.groupBy("bucket").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 8000, features: int = 1 << 14) -> tuple[float, np.ndarray]:
    """Bias, and a weight for each bucket, learned from ``labels.toxic`` of at most ``most_rows`` documents.

    Only buckets are used whose counts speak against chance by ``LEAST_EVIDENCE`` (twice the
    log-likelihood ratio), and of those the ``features`` with the most evidence.
    """
    examples = labelled_examples(docs.select("doc_id", "text"), labels, "toxic", most_rows)
    count = examples.groupBy("label").count().collect()
    rows = {r["label"]: r["count"] for r in count}
    smooth = lambda column, label: (F.col(column) + 0.5) / (rows.get(label, 0) + 1)
    ratio = F.log(smooth("ones", 1) / smooth("zeros", 0))
    evidence = sum(
        2 * F.when(count > 0, count * F.log(count * (rows.get(0, 0) + rows.get(1, 0)) / (F.col("ones") + F.col("zeros")) / size)).otherwise(0)
        for label, name in ((0, "zeros"), (1, "ones"))
        for count, size in ((F.col(name), max(1, rows.get(label, 0))),)
    )
    best = (
        bucket_counts(examples).withColumns({"ratio": ratio, "evidence": evidence}).where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "bucket").limit(features).select("bucket", "ratio").toPandas()
    )
    place, ratios = np.full(1 << BUCKET_BITS, -1, np.int32), best["ratio"].to_numpy(float)
    place[best["bucket"].to_numpy(int)] = np.arange(len(best))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [place[gram_buckets(t)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "found": [x[x >= 0].tobytes() for x in found]})

    held = examples.select("doc_id", "text", "label").mapInPandas(run, "doc_id long, label int, found binary").toPandas().sort_values("doc_id")
    columns = [np.frombuffer(x, np.int32) for x in held["found"]]
    joined = np.concatenate([np.empty(0, np.int32), *columns])
    sparse = SparseRows(np.array([len(c) for c in columns], int), joined, ratios[joined])
    model = fit_machine(sparse, held["label"].to_numpy(float), len(best), 0, share_of_ones(labels, "toxic"), rate=0.002, decay=1e-3)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[best["bucket"].to_numpy(int)] = model.weights * ratios
    return model.bias, weights


def toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> DataFrame:
    """``docs`` with a column ``toxicity``: the probability that a text is toxic.

    ``docs`` needs doc_id and text; other columns are passed through, and one named ``toxicity``
    is replaced. ``labels`` needs doc_id and toxic; only its documents are learned from.

    * A null text is scored as an empty one.
    * Equal texts get equal scores, whatever their rows.
    * Without labels of both classes, every score is the share of toxic labels.
    * An empty table gives an empty result.
    """
    bias, weights = fit_toxicity(docs, labels, most_rows)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        raw = np.array([bias + weights[gram_buckets(t)].sum(dtype=np.float64) for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -500, 500))))

    return docs.withColumn("toxicity", score("text"))
