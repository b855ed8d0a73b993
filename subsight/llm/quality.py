"""Quality scores from a factorisation machine over words, structure and metadata.

A text becomes a sparse row: its distinct words, hashed, and one column for the level of each
structure statistic (letter case, symbols, repetition, line and word lengths) and of the
recorded length. The machine gives each column a weight and a short vector, and each pair of
columns the product of their vectors, so that, say, short lines can mean one thing in
prose and another among many symbols.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.classifiers import SparseRows, fit_machine, labelled_examples, share_of_ones

LEVELS = 16
STATISTICS = 10
WORD_COLUMNS = 1 << 15
COLUMNS = WORD_COLUMNS + LEVELS * STATISTICS
RANK = 4
SYMBOLS = re.compile(r"[^\w\s]")


def structure(text: str, words: list[str], distinct: int, n_chars: float | None) -> list[int]:
    """The level, from 0 to LEVELS - 1, of each statistic; the metadata's is 0 if it is missing."""
    chars, count = max(1, len(text)), max(1, len(words))
    lines = [x for x in text.split("\n") if x.strip()]
    shares = [
        sum(w.isupper() and len(w) > 1 for w in words) / count,
        len(SYMBOLS.findall(text)) / chars,
        sum(map(text.count, "0123456789")) / chars,
        sum(not w[-1].isalnum() for w in words) / count,
        1 - distinct / count,
        1 - len(set(lines)) / max(1, len(lines)),
    ]
    sizes = [len(words), len(text) / count, len(text) / max(1, len(lines)), 0 if n_chars is None or not n_chars > 0 else n_chars + 1]
    levels = [int((LEVELS - 1) * x**0.5) for x in shares] + [int(np.log2(1 + x)) for x in sizes]
    return [min(x, LEVELS - 1) for x in levels]


def sparse_rows(texts: Iterable[str | None], lengths: Iterable[float | None]) -> SparseRows:
    """A row for each text: words weigh one together, and each statistic's level one."""
    sizes, columns, values = [], [], []
    for text, n_chars in zip(texts, lengths):
        words = (text or "").split()
        distinct = set(words)
        hashed = {zlib.crc32(w.encode("utf-8", "surrogatepass")) % WORD_COLUMNS for w in distinct}
        levels = structure(text or "", words, len(distinct), None if pd.isna(n_chars) else n_chars)
        columns.append(np.array(sorted(hashed) + [WORD_COLUMNS + k * LEVELS + x for k, x in enumerate(levels)], np.int32))
        values.append(np.append(np.full(len(hashed), max(1, len(hashed)) ** -0.5), np.ones(len(levels))))
        sizes.append(len(columns[-1]))
    return SparseRows(np.array(sizes, int), np.concatenate(columns), np.concatenate(values))


def quality(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> DataFrame:
    """``docs`` with a column ``quality``: the probability that a text is of good quality.

    ``docs`` needs doc_id, text and n_chars; other columns are passed through, and one named
    ``quality`` is replaced. ``labels`` needs doc_id and quality; the machine is fitted on at
    most ``most_rows`` of its documents.

    * A null text is scored as an empty one, and a null or negative n_chars as missing.
    * Without labels of both classes, every score is the share of good labels.
    * An empty table gives an empty result.
    """
    examples = labelled_examples(docs.select("doc_id", "text", "n_chars"), labels, "quality", most_rows)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = sparse_rows(batch["text"], batch["n_chars"])
            cuts = np.cumsum(rows.sizes)[:-1]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "columns": [x.tobytes() for x in np.split(rows.columns, cuts)],
                                "values": [x.astype(np.float32).tobytes() for x in np.split(rows.values, cuts)]})

    held = examples.select("doc_id", "text", "n_chars", "label").mapInPandas(
        run, "doc_id long, label int, columns binary, values binary").toPandas().sort_values("doc_id")
    columns = [np.frombuffer(x, np.int32) for x in held["columns"]]
    values = np.frombuffer(b"".join(held["values"]), np.float32).astype(float)
    sparse = SparseRows(np.array([len(c) for c in columns], int), np.concatenate([np.empty(0, np.int32), *columns]), values)
    model = fit_machine(sparse, held["label"].to_numpy(float), COLUMNS, RANK, share_of_ones(labels, "quality"), batches=1000, rate=0.005)

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        parts = [model.score(sparse_rows(texts.iloc[i : i + 256], lengths.iloc[i : i + 256])) for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate([np.empty(0), *parts]))

    return docs.withColumn("quality", score("text", "n_chars"))
