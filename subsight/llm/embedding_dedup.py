"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by a pseudo-random rotation, made of sign flips and fast Hadamard
transforms, and hashed to the axis it then lies nearest to, with its sign. Vectors at a small angle
often share that axis. ``HASHES`` rotations make a bucket and ``TABLES`` sets of them give
a pair many chances. Each vector also enters the buckets of its next-nearest axes where little
separates them from the nearest (multiprobe). Of pairs with a cosine of exactly 0.9 in 64
dimensions, all but about one in 10,000 meet in some bucket; nearer ones are surer still.

Vectors that meet are compared exactly. A pair that meets in several buckets counts in the first
only, so links can be counted where they are found and no list of pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subsight.llm.groups import group_starts, join_sets, meeting_cells, pairs_within, whole_groups
from subsight.llm.vectors import matrix, usable_vectors
from subsight.operators.components import connected_components
from subsight.session import Scratch

TABLES, HASHES, PROBES = 10, 2, 3
#: Linked pairs whose buckets are compared at once.
CHUNK = 1 << 16


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
        half *= 2
    return rows


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The TABLES x PROBES buckets of each vector; a bucket's number tells its table."""
    size = 1 << max(1, int(vectors.shape[1] - 1).bit_length())
    unit = np.zeros((len(vectors), size))
    unit[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng(11).choice([-1.0, 1.0], (TABLES, HASHES, 3, size))
    tries = min(3, size)
    choices = list(product(range(tries), repeat=HASHES))
    out = []
    for table in range(TABLES):
        loss, code = np.zeros((len(unit), len(choices))), np.full((len(unit), len(choices)), table, np.int64)
        for h in range(HASHES):
            turned = unit
            for flips in signs[table, h]:
                turned = hadamard(turned * flips) / size**0.5
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :tries]
            there = np.take_along_axis(turned, axes, 1)
            pick = [c[h] for c in choices]
            loss += (there[:, :1] ** 2 - there**2)[:, pick]
            code = code * 2 * size + (2 * axes + (there > 0))[:, pick]
        out.append(np.take_along_axis(code, np.argsort(loss, axis=1, kind="stable")[:, :PROBES], 1))
    return np.concatenate(out, axis=1)


def first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket that each row of ``a`` shares with that of ``b``."""
    a, b = (x.reshape(len(x), TABLES, -1) for x in (a, b))
    shared = np.where((a[:, :, :, None] == b[:, :, None, :]).any(3), a, np.iinfo(np.int64).max)
    return shared.min(axis=(1, 2))


def found_links(classes: DataFrame, length: int, least_cosine: float) -> DataFrame:
    """node, links, tied_to: links found with other classes, counted by their rows, to be summed by node.

    ``classes`` has distinct vectors of one length: node, rows and vector. ``tied_to`` ties together what is linked.
    """
    keys = ["bucket", "low", "high"]

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = matrix(batch["vector"], length)
            codes = buckets(vectors)
            yield pd.DataFrame({"node": batch["node"], "rows": batch["rows"], "vector": [v.tobytes() for v in vectors],
                                "codes": [c.tobytes() for c in codes], "buckets": list(codes)})

    def compared(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            vectors = matrix(rows["vector"], length)
            norms = np.linalg.norm(vectors, axis=1)
            codes = np.stack([np.frombuffer(c, np.int64) for c in rows["codes"]])
            bucket, own, weight, node = (rows[c].to_numpy() for c in ("bucket", "own", "rows", "node"))
            within = (rows["low"] == rows["high"]).to_numpy()
            links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for i, j in pairs_within(group_starts(rows, keys), len(rows)):
                cosine = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j])
                near = (cosine >= least_cosine) & (within[i] | (own[i] != own[j]))
                i, j = i[near], j[near]
                join_sets(root, i, j)
                for k in range(0, len(i), CHUNK):
                    a, b = i[k : k + CHUNK], j[k : k + CHUNK]
                    first = first_meeting(codes[a], codes[b]) == bucket[a]
                    np.add.at(links, a[first], weight[b[first]])
                    np.add.at(links, b[first], weight[a[first]])
            told = (links > 0) | (root != np.arange(len(rows)))
            yield pd.DataFrame({"node": node[told], "links": links[told], "tied_to": node[root[told]]})

    spread = classes.mapInPandas(hashed, "node long, rows long, vector binary, codes binary, buckets array<long>")
    spread = Scratch(classes.sparkSession).store(spread, "hashed")
    each = spread.select("node", "rows", "vector", "codes", F.explode("buckets").alias("bucket"))
    return meeting_cells(each, "bucket", "node").mapInPandas(compared, "node long, links long, tied_to long")


def embedding_groups(embeddings: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``embeddings``.

    ``n_links`` counts the other rows at a cosine of at least ``least_cosine`` that were found,
    ``component_id`` is the smallest vec_id reachable over links, and ``kept`` marks the row of
    that id. ``embeddings`` needs vec_id and embedding; other columns are ignored.

    * A vector that ``usable_vectors`` leaves out links with nothing and is kept.
    * Vectors are compared with those of their own length.
    * Equal vectors are linked with each other and are compared with others once for all. That
      holds for rows that repeat a vec_id, too: each is a row of its own.
    * A row without vec_id takes no part and has a null component.
    * An empty table gives an empty result.
    """
    scratch = Scratch(embeddings.sparkSession)
    usable, lengths = usable_vectors(embeddings)
    usable = usable.where("vec_id is not null")
    classes = scratch.store(usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("rows")), "classes")
    each = [found_links(classes.where(F.size("vector") == n), n, least_cosine) for n in lengths or [1]]
    found = scratch.store(reduce(DataFrame.unionByName, each), "links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("tied_to").alias("b")).where("a != b"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    told = scratch.store(
        classes.join(counted, "node", "left").join(groups, "node", "left").select(
            "vector", (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
        ), "told"
    )
    linked = usable.join(told, "vector").select("vec_id", "n_links", "component_id").distinct()
    every = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    component = F.coalesce("component_id", "vec_id")
    return every.join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
