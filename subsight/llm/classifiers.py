"""What the text classifiers share: examples, and a learner for sparse rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.session import Scratch

BATCH_ROWS = 256


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """The columns of ``docs`` and ``label`` (0 or 1) for at most ``most_rows`` labelled documents, stored.

    Each class gives up to half of them, picked by a hash of doc_id. Labels that are null or
    neither 0 nor 1 are left out, and so are documents without a text.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)").dropDuplicates(["doc_id"])
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows // 2) for k in (0, 1)]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    return Scratch(docs.sparkSession).store(docs.drop("label").where("text is not null").join(chosen, "doc_id"), "examples")


def share_of_ones(labels: DataFrame, label: str) -> float:
    """Share of label 1 among all rows labelled 0 or 1; 0 if there are none."""
    ones = F.avg(F.col(label).cast("int").cast("double"))
    return labels.where(F.col(label).isin(0, 1)).select(ones).first()[0] or 0.0


@dataclass
class SparseRows:
    """Rows of (column, value) pairs, one after another; ``sizes`` has the number of each row's pairs."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass
class Machine:
    """A factorisation machine: bias, a weight and a factor vector for each column. Of rank 0 it is linear."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each row, and its summed factors.

        All pairwise terms together are half of the squared sum less the sum of squares, so the
        time is linear in the row's length.
        """
        n, row = len(rows.sizes), np.repeat(np.arange(len(rows.sizes)), rows.sizes)
        out = self.bias + np.bincount(row, self.weights[rows.columns] * rows.values, n)
        sums = np.zeros((n, self.factors.shape[1]))
        for k in range(self.factors.shape[1]):
            term = self.factors[rows.columns, k] * rows.values
            sums[:, k] = np.bincount(row, term, n)
            out += 0.5 * (sums[:, k] ** 2 - np.bincount(row, term**2, n))
        return out, sums

    def score(self, rows: SparseRows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows)[0], -500, 500)))


def fit_machine(rows: SparseRows, labels: np.ndarray, columns: int, rank: int, share: float,
                batches: int = 1500, rate: float = 0.02, decay: float = 1e-5, seed: int = 7) -> Machine:
    """Fit by logistic loss with Adam steps over ``batches`` small batches or a few more, in a fixed random order.

    ``share`` is that of label 1 where the machine will be used; the bias is moved from the
    examples' share to it. Without examples of both classes, every score is ``share``.
    """
    rng = np.random.default_rng(seed)
    ones = labels.mean() if len(labels) else 0.0
    odds = lambda p: np.log(p / (1 - p))
    share = float(np.clip(share, 1e-6, 1 - 1e-6))
    if not 0 < ones < 1:
        return Machine(odds(share), np.zeros(columns), np.zeros((columns, rank)))
    model = np.concatenate([np.zeros((1, columns)), rng.normal(0, 0.01, (rank, columns))])
    first, second, bias, steps = np.zeros_like(model), np.zeros_like(model), odds(ones), 0
    starts = np.cumsum(rows.sizes) - rows.sizes
    while steps < batches:
        order = rng.permutation(len(labels))
        for i in range(0, len(order), BATCH_ROWS):
            some = order[i : i + BATCH_ROWS]
            sizes = rows.sizes[some]
            at = np.repeat(starts[some] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            part = SparseRows(sizes, rows.columns[at], rows.values[at])
            raw, sums = Machine(bias, model[0], model[1:].T).raw(part)
            error = (1 / (1 + np.exp(-np.clip(raw, -500, 500))) - labels[some]) / len(some)
            row = np.repeat(np.arange(len(some)), sizes)
            pull = error[row] * part.values
            slope = decay * model
            slope[0] += np.bincount(part.columns, pull, columns)
            for k in range(rank):
                slope[k + 1] += np.bincount(part.columns, pull * (sums[row, k] - model[k + 1, part.columns] * part.values), columns)
            steps += 1
            first += 0.1 * (slope - first)
            second += 0.001 * (slope**2 - second)
            model -= rate * (first / (1 - 0.9**steps)) / (np.sqrt(second / (1 - 0.999**steps)) + 1e-8)
            bias -= rate * error.sum()
    return Machine(bias + odds(share) - odds(ones), model[0], model[1:].T)
