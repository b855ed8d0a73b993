"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, with ``centroids`` centroids each, so the
index has centroids**2 cells at the price of learning 2 * centroids. A query visits the cells in
the order of its summed distance to the two centroids, walking the pairs with a heap, until the
visited cells hold the wanted share of all entries. Those entries are ranked by their exact cosine.

The share is the price of recall. Embeddings that form clusters need little; those that
point everywhere alike, where a fifth neighbour is hardly nearer than a fiftieth, need half.

Cells are laid on shelves of bounded size, a crowded cell on several, and queries come in
blocks of bounded size. One task ranks one block against one shelf, a few queries at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.llm.vectors import matrix, usable_vectors
from subsight.session import Scratch

SHELF_ROWS = 8192
BLOCK_QUERIES = 8192
#: Queries of a block that are ranked at once.
CHUNK_QUERIES = 512


def centres(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm, from a fixed start."""
    out = points[np.random.default_rng(5).choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        at = distances(points, out).argmin(axis=1)
        sizes = np.bincount(at, minlength=len(out))
        sums = np.zeros_like(out)
        np.add.at(sums, at, points)
        out = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], out)
    return out


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Mark the cells, nearest first, that together hold ``wanted`` entries.

    ``first`` and ``second`` are a query's distances to the two halves' centroids. A pair of
    ranks is pushed once, after one that can't be farther: its left neighbour or, in the
    first column, the one above.
    """
    a, b, found = np.argsort(first, kind="stable"), np.argsort(second, kind="stable"), 0
    near, far = first[a].tolist(), second[b].tolist()
    seen = np.zeros(len(sizes), bool)
    heap = [(near[0] + far[0], 0, 0)]
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        cell = a[i] * len(b) + b[j]
        seen[cell] = True
        found += sizes[cell]
        if i + 1 < len(a):
            heapq.heappush(heap, (near[i + 1] + far[j], i + 1, j))
        if i == 0 and j + 1 < len(b):
            heapq.heappush(heap, (near[0] + far[j + 1], 0, j + 1))
    return seen


def best(queries: pd.DataFrame, entries: pd.DataFrame, length: int, count: int) -> pd.DataFrame:
    """The ``count`` nearest of ``entries`` for each query, among the cells it visits."""
    entries = entries.sort_values(["cell", "vec_id"], ignore_index=True)
    ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
    points, asked = matrix(entries["vector"], length), matrix(queries["vector"], length)
    norms, lengths = np.linalg.norm(points, axis=1), np.linalg.norm(asked, axis=1)
    seen = np.stack([np.unpackbits(np.frombuffer(s, np.uint8)) for s in queries["seen"]]).astype(bool)
    scores = np.full((len(queries), len(entries)), -np.inf)
    edges = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    for start, end in zip(edges, np.append(edges[1:], len(cells))):
        who = np.flatnonzero(seen[:, cells[start]])
        scores[who, start:end] = np.einsum("qd,ed->qe", asked[who], points[start:end]) / (lengths[who, None] * norms[start:end])
    asked_ids, out = queries["vec_id"].to_numpy(), []
    scores[asked_ids[:, None] == ids] = -np.inf
    for row, query in zip(scores, asked_ids):
        least = np.partition(row, -count)[-count] if len(row) > count else -np.inf
        at = np.flatnonzero((row >= least) & (row > -np.inf))
        at = at[np.lexsort((ids[at], -row[at]))[:count]]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
    return pd.concat(out)


def nearest_neighbours(embeddings: DataFrame, queries: F.Column, count: int = 5, share: float = 0.55,
                       centroids: int = 64, sample_rows: int = 8192) -> DataFrame:
    """query_id, rank (from 1), vec_id, score of the nearest vectors found for each query.

    The queries are the rows of ``embeddings`` where the condition ``queries`` holds; the
    candidates are all rows but the query's own. ``score`` is the cosine in double precision; equal
    scores are ranked by vec_id. The centroids are learned from at most ``sample_rows`` rows.
    ``embeddings`` needs vec_id and embedding; other columns are ignored.

    * Vectors that ``usable_vectors`` leaves out are neither asked nor found. Vectors of each
      length have an index of their own.
    * With fewer candidates than ``count``, all are returned.
    * Rows that repeat a vec_id count once, with the first of their vectors in sorting order; a row
      without one is left out.
    * An empty table gives an empty result.
    """
    usable, lengths = usable_vectors(embeddings)
    single = usable.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    stored = Scratch(embeddings.sparkSession).store(single, "vectors")
    found = [nearest_of_length(stored.where(F.size("vector") == n), n, queries, count, share, centroids, sample_rows) for n in lengths or [1]]
    return reduce(DataFrame.unionByName, found)


def nearest_of_length(stored: DataFrame, length: int, queries: F.Column, count: int, share: float,
                      centroids: int, sample_rows: int) -> DataFrame:
    """``nearest_neighbours`` among vectors of one length; ``stored`` has vec_id, once each, and vector."""
    scratch = Scratch(stored.sparkSession)
    sample = matrix((r["vector"] for r in stored.orderBy(F.xxhash64("vec_id")).limit(sample_rows).collect()), length)
    if not len(sample):
        return stored.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "0D as score")
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    half = (length + 1) // 2
    first, second = centres(sample[:, :half], centroids), centres(sample[:, half:], centroids)

    def to_centroids(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return distances(unit[:, :half], first), distances(unit[:, half:], second)

    def placed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = matrix(batch["vector"], length)
            a, b = to_centroids(vectors)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [v.tobytes() for v in vectors],
                                "cell": a.argmin(axis=1) * len(second) + b.argmin(axis=1)})

    index = scratch.store(stored.mapInPandas(placed, "vec_id long, vector binary, cell int"), "index")
    sizes = np.zeros(len(first) * len(second), np.int64)
    for r in index.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    parts = np.maximum(1, -(-sizes // SHELF_ROWS))
    shelf, room, shelves = [], 0, -1
    for size, split in zip(sizes.tolist(), parts.tolist()):
        if split > 1 or size > room:
            shelves, room = shelves + 1, SHELF_ROWS
        shelf.append(shelves)
        room -= size
        if split > 1:
            shelves, room = shelves + split - 1, 0
    shelf, wanted = np.array(shelf), max(count + 1, int(np.ceil(share * sizes.sum())))

    def asked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for vec_id, vector, a, b in zip(batch["vec_id"], batch["vector"], *to_centroids(matrix(batch["vector"], length))):
                seen = visited_cells(a, b, sizes, wanted)
                cells = np.flatnonzero(seen & (sizes > 0))
                there = sorted({s + k for s, n in set(zip(shelf[cells].tolist(), parts[cells].tolist())) for k in range(n)})
                yield pd.DataFrame({"shelf": there, "vec_id": vec_id, "vector": vector, "seen": np.packbits(seen).tobytes()})

    questions = index.where(queries)
    blocks = max(1, -(-questions.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(blocks)).cast("int")
    spread = questions.repartition(max(blocks, questions.sparkSession.sparkContext.defaultParallelism), "vec_id")
    questions = spread.mapInPandas(asked, "shelf int, vec_id long, vector binary, seen binary").withColumn("block", block)
    layout = stored.sparkSession.createDataFrame(list(zip(range(len(shelf)), shelf.tolist(), parts.tolist())), "cell int, at int, parts int")
    entries = index.join(F.broadcast(layout), "cell").select(
        "vec_id", "vector", "cell", (F.col("at") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int").alias("shelf"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )

    def ranked(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
        return pd.concat([best(left.iloc[i : i + CHUNK_QUERIES], right, length, count) for i in range(0, len(left), CHUNK_QUERIES)])

    found = questions.groupBy("shelf", "block").cogroup(entries.groupBy("shelf", "block")).applyInPandas(
        ranked, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
