"""The sparse document-term matrix of a corpus, with one dictionary for all documents.

The matrix is cut into *shards* of neighbouring documents, each in compressed sparse row form: the
word numbers and counts of one document after another, and where each document begins. A shard is
built in three steps, and only words, never texts, are shuffled:

1. Each shard counts its words under numbers of its own and lists its vocabulary.
2. The vocabularies are sorted by word, spread over all tasks. Each new word gets the next number
   there, and a prefix sum over the tasks, one row each, makes the numbers run through.
3. Each shard gets back the numbers of its vocabulary and puts them in place of its own.

However common a word is, it comes up once for each shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from subsight.llm.text_batches import blanks, joined_texts, stretches
from subsight.session import Scratch

#: A figure of each text, from the bytes of several texts and where each begins, with the end of the last.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: Text in a shard, unless a single document is longer.
SHARD_BYTES = 24_000_000


def words_of(data: np.ndarray, edges: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of several texts, and how many each text has."""
    word = ~blanks(data)
    starts, ends = edges[:-1][edges[:-1] < edges[1:]], edges[1:][edges[:-1] < edges[1:]]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[starts], last[ends - 1] = word[starts], word[ends - 1]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    places = np.append(0, np.cumsum(last - first + 1)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(places), pa.py_buffer(data[word])])
    return words, np.diff(np.searchsorted(first, edges))


def count_terms(words: pa.Array, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words; then where each text's terms begin, their numbers and their counts."""
    coded = words.dictionary_encode()
    width = max(1, len(coded.dictionary))
    cells = np.repeat(np.arange(len(sizes)), sizes) * width + coded.indices.to_numpy()
    cells, counts = np.unique(cells, return_counts=True)
    return coded.dictionary, np.searchsorted(cells, np.arange(len(sizes) + 1) * width), cells % width, counts


def counted_shards(docs: DataFrame, shard_bytes: int, measures: dict[str, Measure]) -> DataFrame:
    """shard, documents, starts, terms, counts, words: shards under their own word numbers, the places in ``words``."""
    carried = docs.drop("text").schema
    row = to_arrow_schema(carried)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, edges = joined_texts(batch.column("text"))
            others = [batch.column(f.name).cast(f.type) for f in row]
            for i, j in stretches(edges, shard_bytes):
                held, own = data[edges[i] : edges[j]], edges[i : j + 1] - edges[i]
                measured = [pa.array(measure(held, own).astype(np.int64)) for measure in measures.values()]
                rows = pa.StructArray.from_arrays([*(x[i:j] for x in others), *measured], [*row.names, *measures])
                words, starts, terms, counts = count_terms(*words_of(held, own))
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard]), pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), rows),
                    *(pa.array([x.astype(t).tobytes()]) for x, t in ((starts, "<i8"), (terms, "<i4"), (counts, "<i4"))),
                    pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                ], ["shard", "documents", "starts", "terms", "counts", "words"])
                shard += 1

    kinds = ", ".join([f"`{f.name}`: {f.dataType.simpleString()}" for f in carried] + [f"`{name}`: long" for name in measures])
    return docs.mapInArrow(run, f"shard long, documents array<struct<{kinds}>>, starts binary, terms binary, counts binary, words array<binary>")


def numbered_words(shards: DataFrame, scratch: Scratch) -> DataFrame:
    """shard, place, number, word: the vocabularies of all shards, equal words with equal numbers from 0 without gaps.

    ``word`` is told once for each number and null elsewhere. Sorting by a hash first spares comparing long words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, last = TaskContext.get().partitionId(), -1, None
        for batch in batches:
            if not len(batch):
                continue
            words = batch.column("word")
            new = np.ones(len(words), bool)
            new[1:] = pa.compute.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
            new[0] = last is None or words[0].as_py() != last
            numbers = number + np.cumsum(new)
            number, last = int(numbers[-1]), words[-1].as_py()
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("place"), pa.array(np.full(len(words), task, np.int32)), pa.array(numbers),
                 pa.compute.if_else(pa.array(new), words, None)],
                ["shard", "place", "task", "within", "word"])

    words = shards.select("shard", F.posexplode("words").alias("place", "word")).withColumn("hash", F.xxhash64("word"))
    sorted_words = words.repartition("hash").sortWithinPartitions("hash", "word")
    found = scratch.store(sorted_words.mapInArrow(run, "shard long, place int, task int, within long, word binary"), "words")
    sizes = found.groupBy("task").agg((F.max("within") + 1).alias("size"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("task", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    return found.join(F.broadcast(begins), "task").select("shard", "place", (F.col("begin") + F.col("within")).alias("number"), "word")


def term_matrix(docs: DataFrame, shard_bytes: int = SHARD_BYTES, measures: dict[str, Measure] | None = None) -> tuple[DataFrame, DataFrame]:
    """The matrix of ``docs``, and its dictionary: word (UTF-8) and number, from 0 without gaps.

    The matrix has one row for each shard: shard; documents, an array of the other columns of
    ``docs`` and of whole-number ``measures``, taken of each text while it is at hand; and as little-endian numbers starts (64 bits, one more than documents), terms (64 bits)
    and counts (32 bits). ``matrix_rows`` reads it document by document. Words are what stands
    between ASCII blanks, in their own letter case.

    * A null or empty text is a row without terms.
    * Repeated rows stay repeated. An empty table gives an empty matrix and dictionary.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    shards = scratch.store(counted_shards(texts, shard_bytes, measures or {}), "shards")
    words = numbered_words(shards, scratch)
    own = words.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("place", "number"))).getField("number").alias("numbers"))

    def renumber(terms: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([(np.asarray(n, "<i8")[np.frombuffer(t, "<i4")] if len(t) else np.empty(0)).tobytes() for t, n in zip(terms, numbers)])

    placed = shards.drop("words").join(own, "shard", "left")
    terms = F.pandas_udf(renumber, "binary")("terms", F.coalesce("numbers", F.array().cast("array<bigint>")))
    return placed.select("shard", "documents", "starts", terms.alias("terms"), "counts"), words.select("word", "number").where("word is not null")


def matrix_rows(matrix: DataFrame) -> DataFrame:
    """Each document's columns with n_words, the sum of its row, and n_distinct, the row's nonzero counts."""

    @F.pandas_udf("struct<n_words: array<long>, n_distinct: array<long>>")
    def sums(starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        edges = [np.frombuffer(s, "<i8") for s in starts]
        totals = [np.append(0, np.cumsum(np.frombuffer(c, "<i4"), dtype=np.int64)) for c in counts]
        return pd.DataFrame({"n_words": [np.diff(t[e]) for t, e in zip(totals, edges)], "n_distinct": [np.diff(e) for e in edges]})

    told = matrix.select("documents", sums("starts", "counts").alias("sums"))
    each = told.select(F.explode(F.arrays_zip("documents", "sums.n_words", "sums.n_distinct")).alias("row"))
    return each.select("row.documents.*", "row.n_words", "row.n_distinct")
