"""The document-term matrix, the filter audit, language identification and infilling against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from subsight.llm.filter_audit import audit_filters
from subsight.llm.infilling import fill_in_middle, restored
from subsight.llm.language import identify_language
from subsight.llm.term_matrix import matrix_rows, term_matrix
from subsight.llm.wavelet import WaveletMatrix

#: Made-up texts: odd blanks, marks, several scripts, repeated and very long ones.
TEXTS = [
    None, "", " ", "one", "a b\nc d\r\n\te ", "é ß 漢字 𝒳 x", "has <S> inside", "<P", "S> and <", "plain words " * 20_000,
    "same text here", "same text here", "UPPER Case TEXT", "hash # tag", "w " * 250, " ".join(f"w{i}" for i in range(250)), "\x0b\x0c|\x00x",
]
DOCS = "doc_id long, text string, source string, infilled int, language int, documents int, first string"


def made_up_docs() -> list[tuple]:
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 2}", 1, 2, 3, "x") for i, t in enumerate(TEXTS)]
    return [*rows, rows[10], (None, "same text here", "s1", 1, 2, 3, "x"), (None, None, None, None, None, None, None)]


def test_wavelet_matrix_counts_symbols():
    rng = np.random.default_rng(2)
    for size in (0, 1, 63, 64, 65, 1000):
        symbols = rng.integers(0, 8, size).astype(np.uint8)
        places = np.arange(size + 1)
        matrix = WaveletMatrix(symbols, 3)
        for s in range(8):
            counts = np.append(0, np.cumsum(symbols == s))
            assert (matrix.rank(s, places) == counts).all()
            at = matrix.last_place([s], counts, np.zeros_like(places), np.full_like(places, size))
            assert (at == np.searchsorted(counts, counts, "right") - 1).all()


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_infilling_moves_the_middle(spark, unit):
    docs = spark.createDataFrame(made_up_docs() + [(100 + i, f"text {i} of a few\nwords", "s", 1, 2, 3, "x") for i in range(300)], DOCS)
    out = fill_in_middle(docs, unit=unit).withColumn("again", restored(F.col("infilled.text"), F.col("infilled.form")))
    assert out.columns == ["doc_id", "text", "source", "language", "documents", "first", "infilled", "again"]
    rows = out.collect()
    assert {r.infilled.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(TEXTS) + 303
    for r in rows:
        text, form = r.text or "", r.infilled.form
        starts = {
            "character": list(range(len(text))),
            "word": [i for i, c in enumerate(text) if c not in " \t\n\x0b\x0c\r" and (i == 0 or text[i - 1] in " \t\n\x0b\x0c\r")],
            "line": [i for i in range(len(text)) if i == 0 or text[i - 1] == "\n"],
        }[unit]
        h = [int(hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()[k : k + 8], 16) for k in range(0, 32, 8)]
        assert r.again == text and r.infilled.units == len(starts)
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            assert (form, r.infilled.text, r.infilled.prefix_units, r.infilled.middle_units) == ("plain", text, None, None)
            continue
        low, high = sorted(x % (len(starts) + 1) for x in h[:2])
        a, b = ([*starts, len(text)][k] for k in (low, high))
        expected = f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}" if h[3] % 100 >= 20 else f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        assert (r.infilled.text, r.infilled.prefix_units, r.infilled.middle_units) == (expected, low, high - low)
    assert fill_in_middle(docs.where("false")).count() == 0


def test_term_matrix_equals_counted_words(spark):
    docs = spark.createDataFrame(made_up_docs(), DOCS).repartition(3)
    for shard_bytes in (30, 1 << 20):
        matrix, dictionary = term_matrix(docs, shard_bytes)
        words = {r.number: bytes(r.word) for r in dictionary.collect()}
        assert sorted(words) == list(range(len({w for t in TEXTS for w in (t or "").encode().split()}))) and len(set(words.values())) == len(words)
        got = []
        for shard in matrix.collect():
            starts, terms, counts = (np.frombuffer(x, t) for x, t in ((shard.starts, "<i8"), (shard.terms, "<i8"), (shard.counts, "<i4")))
            for k, doc in enumerate(shard.documents):
                own = slice(starts[k], starts[k + 1])
                got.append((doc.doc_id, doc.first, {words[t]: c for t, c in zip(terms[own].tolist(), counts[own].tolist())}))
        expected = [(r[0], r[6], dict(Counter((r[1] or "").encode().split()))) for r in made_up_docs()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)
        sums = {(r.doc_id, r.n_words, r.n_distinct) for r in matrix_rows(matrix).collect()}
        assert sums == {(i, sum(c.values()), len(c)) for i, _, c in expected}
    assert matrix_rows(term_matrix(docs.where("false"))[0]).count() == 0


def test_filter_audit_equals_filtering_in_every_order(spark):
    rows = made_up_docs()
    labels = [(i, i % 2, i % 3 == 0) for i in range(12)] + [(3, 0, False), (None, 1, True)]
    fails = lambda i, t: {
        "A": len(t.split()) < 200, "B": 100 * len(set(t.encode().split())) < 50 * len(t.encode().split()),
        "C": 100 * sum("A" <= c <= "Z" for c in t) > 2 * len(t), "D": any(c in t for c in "#$%&*|"),
        "E": i is not None and any(r[0] is not None and r[0] < i and (r[1] or "") == t for r in rows),
    }
    docs = [(i, s or "", fails(i, t or "")) for i, t, s, *_ in rows]
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, x in labels if x and i is not None}
    expected = {}
    for part in {p for _, p, _ in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[1] == part]
            all_failing = {x: [d for d in left if d[2][x]] for x in "ABCDE"}
            for step, x in enumerate(order, 1):
                gone = [d for d in left if d[2][x]]
                left = [d for d in left if not d[2][x]]
                alone = sum(sum(d[2].values()) == 1 for d in all_failing[x])
                expected[part, "".join(order), step] = [
                    len(left), len(gone), len(all_failing[x]) - len(gone), alone, sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
    shapley = Counter()
    for (part, order, step), figures in expected.items():
        shapley[part, order[step - 1]] += figures[1]
    got = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic boolean").withColumn("toxic", F.col("toxic").cast("int")))
    assert {tuple(r[:3]): list(r[3:]) for r in got.collect()} == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_languages_of_held_out_texts(spark):
    # Made-up languages: relatives share most syllables.
    rng = random.Random(8)
    syllables = {"en": "tha wi ng er on", "de": "tha wi ng sch ei", "fr": "ou eau que la re", "es": "ou ci que la ez", "xx": "zu qo ki vy"}
    text = lambda code, n: " ".join("".join(rng.choices(syllables[code].split(), k=3)) for _ in range(n)).capitalize()
    rows = [(i, text(code, rng.choice([3, 20, 200])), code) for i, code in enumerate(list(syllables) * 80)]
    docs = spark.createDataFrame([(i, t, "s", 1, 2, 3, "x") for i, t, _ in rows] + [(900 + i, *r[1:]) for i, r in enumerate(made_up_docs())], DOCS)
    labelled = spark.createDataFrame([*rows[:250], (5, None, "en"), (6, "x", None), (None, "y", "zz")], "doc_id long, text string, lang string")
    got = identify_language(docs, labelled)
    assert got.columns == docs.columns
    found = {r.doc_id: r.language for r in got.collect()}
    assert sum(found[i].code == code for i, _, code in rows[250:]) >= 0.95 * 150
    assert all(0 <= x.score <= 1 for x in found.values())
    lettered = {900 + i: any(c.isalpha() for c in r[1] or "") for i, r in enumerate(made_up_docs())}
    assert all((found[i].code != "und") == there for i, there in lettered.items())
    assert found[910] == found[911]
    assert identify_language(docs.where("false"), labelled).count() == 0
    assert {r.language.code for r in identify_language(docs, labelled.where("false")).collect()} == {"und"}
    alone = {r.language.code for r in identify_language(docs, labelled.where("lang = 'fr'")).collect()}
    assert alone == {"fr", "und"}
