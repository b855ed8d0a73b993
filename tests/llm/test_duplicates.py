"""Near-duplicate documents, repeated passages and near-duplicate vectors against brute force on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from subsight.llm.embedding_dedup import embedding_groups
from subsight.llm.multi_index import nearest_neighbours
from subsight.llm.simhash_dedup import simhash_groups
from subsight.llm.substring_dedup import window_runs, without_repeats

DOCS = "doc_id long, text string, component string, cleaned int, doc int"


def made_up_docs(seed: int) -> list[tuple]:
    """Random prose with copies, near copies, shared passages, and null, blank, short and very long texts."""
    rng = random.Random(seed)
    prose = lambda n: [rng.choice("aBcdefghij") * rng.randint(1, 3) + str(rng.randint(0, 300)) for _ in range(n)]
    passage, long = prose(70), prose(20_000)
    texts = [" ".join(prose(rng.randint(1, 200))) for _ in range(30)]
    texts += [" ".join(prose(20) + passage + prose(30)) for _ in range(6)] + [texts[3]] * 4
    texts += [texts[4] + " end", "\n".join(texts[5].split(" ")), " ".join(long), " ".join(long[:-1]), " ".join(["same"] * 300), None, "", " \t ", "é ß A"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k], "x", 1, 2) for i, k in enumerate(order)] + [(None, texts[3], "x", 1, 2)]


def smallest_reachable(nodes: list, linked) -> dict:
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rows = [r for r in made_up_docs(1) if len(r[1] or "") < 20_000]
    got = simhash_groups(spark.createDataFrame(rows + rows[:2], DOCS)).collect()
    marks = {r[0]: plain_fingerprint(r[1]) for r in rows}
    groups = smallest_reachable([i for i in marks if i is not None], lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    assert len(got) == len(rows) + 2
    for r in got:
        assert r.fingerprint == f"{marks[r.doc_id]:016x}"
        assert r.component_id == (groups[r.doc_id] if r.doc_id is not None else min(i for i in groups if marks[i] == marks[None]))
    assert simhash_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_without_id_link_documents(spark):
    # Made-up texts with fingerprints in a chain: only the middle one, which has no id, is near both ends.
    rng, chain = random.Random(8), None
    while chain is None:
        words = [str(rng.randint(0, 99)) for _ in range(400)]
        texts = [" ".join(words[: 400 - cut]) for cut in range(0, 60, 2)]
        marks = [plain_fingerprint(t) for t in texts]
        apart = lambda i, j: (marks[i] ^ marks[j]).bit_count()
        n = range(len(texts))
        chain = next(((texts[i], texts[j], texts[k]) for i in n for j in n for k in n if 0 < apart(i, j) <= 4 and 0 < apart(j, k) <= 4 < apart(i, k)), None)
    rows = [(7, chain[0], "", 1, 2), (None, chain[1], "", 1, 2), (5, chain[2], "", 1, 2), (None, "alone in the world here", "", 1, 2)]
    got = {(r.doc_id, r.component_id) for r in simhash_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(7, 5), (None, 5), (5, 5), (None, None)}


def test_repeated_passages(spark):
    rows = made_up_docs(2)
    first: dict = {}
    words = {i: (text or "").encode().split() for i, text, *_ in rows}
    for i in sorted(k for k in words if k is not None):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at : at + 50]), i)
    expected = {}
    for i, split in words.items():
        gone = np.zeros(len(split), bool)
        for at in range(len(split) - 49):
            if i is not None and first[tuple(split[at : at + 50])] < i:
                gone[at : at + 50] = True
        expected[i] = (b" ".join(w for w, g in zip(split, gone) if not g).decode(), len(split), int(gone.sum()))
    for tree_bytes in (1 << 21, 1):
        got = without_repeats(spark.createDataFrame(rows, DOCS), tree_bytes=tree_bytes)
        assert got.columns == ["doc_id", "text", "component", "doc", "cleaned"]
        assert {r.doc_id: tuple(r.cleaned) for r in got.collect()} == expected
    assert without_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_phrases_make_few_runs():
    for phrase in (["ha"], ["he", "said", "so"]):
        codes = pd.util.hash_array(np.array(phrase * 20_000, dtype=object))
        prefixes, first, windows = window_runs(codes, 50, 20)
        assert len(first) == 1 and windows.sum() == len(codes) - 49


def made_up_vectors() -> list[tuple]:
    """Random vectors with near and equal copies, and some that can't be compared."""
    rng = np.random.default_rng(3)
    base = rng.normal(size=(120, 16))
    near = base[:20] + rng.normal(scale=0.1, size=(20, 16))
    whole = np.concatenate([base, near, base[:5], 2 * base[5:8]])
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [], [float("inf")] * 16]
    short = [[1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [-1.0, 2.0, 3.0]]
    return [(i, v, "x") for i, v in enumerate([*whole.tolist(), *short, *odd])]


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    """-2, less than any cosine, for vectors of different lengths."""
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b) if len(a) == len(b) else -2.0


VECTORS = "vec_id long, embedding array<double>, node string"


def test_embedding_groups(spark):
    rows = made_up_vectors()
    usable = {i: np.array(v) for i, v, _ in rows[:-6]}
    near = lambda a, b: a in usable and b in usable and a != b and cosine(usable[a], usable[b]) >= 0.9
    ids = [r[0] for r in rows]
    groups = smallest_reachable(ids, near)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_groups(spark.createDataFrame(rows, VECTORS)).collect()}
    assert got == {a: (sum(near(a, b) for b in ids), groups[a], groups[a] == a) for a in ids}
    assert embedding_groups(spark.createDataFrame([], VECTORS)).count() == 0


def test_nearest_neighbours(spark):
    rows = made_up_vectors()
    usable = {i: np.array(v) for i, v, _ in rows[:-6]}
    found = nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, count=5, centroids=8).collect()
    hits = wanted = 0
    for q in range(0, len(usable), 5):
        scores = {i: cosine(usable[q], v) for i, v in usable.items() if i != q and len(v) == len(usable[q])}
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        wanted += min(5, len(scores))
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5][: len(scores)] and all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in own)
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in own} & set(sorted(scores, key=lambda i: (-scores[i], i))[:5]))
    assert hits >= 0.9 * wanted
    assert {r.query_id for r in found if len(usable[r.query_id]) == 3}
    few = nearest_neighbours(spark.createDataFrame(rows[:3], VECTORS), F.col("vec_id") == 0).collect()
    assert {r.vec_id for r in few} == {1, 2}
    assert nearest_neighbours(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
