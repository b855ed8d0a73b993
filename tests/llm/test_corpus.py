"""Packing, mixing, counting, archiving, classifying, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from subsight.llm.mixing import mix_sources
from subsight.llm.packing import pack
from subsight.llm.quality import quality
from subsight.llm.token_counts import WORD_START, PieceCounter, count_tokens
from subsight.llm.toxicity import toxicity
from subsight.llm.warc import archive_and_read

DOCS = "doc_id long, text string, source string, n_chars int, part int, weight double"
TEXTS = ["Plain words, twice.", None, "", "  ", "a <|endoftext|> b", "ünïcode ✓ 1234", "long " * 30_000, "Plain words, twice."]
#: Runs of blanks that reach the end, a word, a blank of another kind and a mark.
BLANK = [" " * 2_000_000, "\n" * 2_000_000, "a" + " " * 2_000_000 + "word", "\n" * 2_000_000 + "word", " \n" * 20_000 + "<|endoftext|>" + " " * 10_000 + "\t!",
         "\x1c" * 10_001 + "\u3000" * 10_001 + "x"]


def rows_of(texts: list) -> list[tuple]:
    return [(i, t, f"s{i % 3}", None if t is None else len(t), 0, 0.5) for i, t in enumerate(texts)]


def test_packing_keeps_every_token(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(rows_of(TEXTS + BLANK), DOCS)
    pieces = pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=100).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    held: dict = {}
    for p in pieces:
        held.setdefault(p.doc_id, []).append(p)
    for i, text in enumerate(TEXTS + BLANK):
        own = sorted(held[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.doc_tokens == len(ids) for p in own) and [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
    filled: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled))) and all(n == 100 for k, n in filled.items() if k < len(filled) - 1)
    assert pack(docs.where("false"), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_mixture_meets_its_weights(spark):
    sizes = {"big": 3000, "small": 300, None: 500}
    rows = [(i, "w " * 9, s, 1, 0, 0.5) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([*rows, (9999, None, "big", None, 0, 0.5)], DOCS)
    mixed = mix_sources(docs, most_repeats=4, block_tokens=1000)
    assert mixed.columns == [*docs.columns, "mixed"]
    told = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("mixed.tokens").alias("tokens"), F.first("mixed.weight").alias("weight"), F.count_distinct("doc_id").alias("docs")).collect()}
    total = sum(r.tokens for r in told.values())
    assert all(abs(r.tokens / total - r.weight) < 0.01 for r in told.values())
    assert {s: r.docs for s, r in told.items()} == {"big": 3001, "small": 300, None: 500}
    assert abs(told["small"].tokens / 3000 - 4) < 0.05
    turns = mixed.where("mixed.turn >= 0.5").groupBy("source").agg(F.sum("mixed.tokens").alias("tokens")).collect()
    assert all(abs(r.tokens / sum(t.tokens for t in turns) - told[r.source].weight) < 0.05 for r in turns)
    even = mix_sources(docs, entropy=1.0, most_repeats=1000, budget=3000).groupBy("source").agg(F.sum("mixed.tokens").alias("t")).collect()
    assert all(abs(r.t - 1000) <= 10 for r in even)
    assert mix_sources(docs.where("false")).count() == 0


def test_token_counts_equal_greedy_cutting(spark):
    rng = random.Random(4)
    for _ in range(50):
        pieces = {"".join(rng.choices("abc" + WORD_START, k=rng.randint(1, 5))) for _ in range(12)}
        counter = PieceCounter(pieces)
        for _ in range(50):
            word, at, tokens = "".join(rng.choices("abcdé" + WORD_START, k=rng.randint(0, 12))), 0, 0
            while at < len(word):
                size = max((len(p) for p in pieces if word.startswith(p, at)), default=0)
                tokens += 1 if size else len(word[at].encode())
                at += size or 1
            assert counter.count(word) == tokens
    docs = spark.createDataFrame([(1, "ab  b"), (2, None), (None, "")], "doc_id long, text string")
    assert {tuple(r) for r in count_tokens(docs, [WORD_START, WORD_START + "a", "b"]).collect()} == {(1, 2, 4), (2, 0, 0), (None, 0, 0)}


def test_archived_pages_come_back(spark):
    # Made-up pages; one holds what looks like a record.
    html = ["<p>a</p>", None, "", "<p>a</p>", "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n", "ü" * 200_000, "<p>a</p>"]
    rows = [(i, None if i == 1 else f"http://x/{i} y\n", h, "z") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    got = {r.page_id: r for r in archive_and_read(pages).collect()}
    last = {(h or ""): i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        body, response = (h or "").encode(), last[h or ""]
        kind = ("response", None, body) if response == i else ("revisit", response, b"")
        assert (got[i].record_type, got[i].refers_to, bytes(got[i].payload)) == kind
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert got[i].url == (None if i == 1 else f"http://x/{i}%20y%0A")
    assert archive_and_read(pages.where("false")).count() == 0


@pytest.mark.parametrize("score, label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_tell_held_out_texts_apart(spark, score, label):
    # Made-up texts: those of label 1 hold an invented bad or good word.
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["one", "two", "three", "four", "five"], k=20) + ["grumblor"] * (i % 2)) for i in range(600)]
    docs = spark.createDataFrame([*rows_of(texts), *[(1000 + i, t, None, None, 0, 0.5) for i, t in enumerate(TEXTS)]], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(400, None), (1001, 0)], f"doc_id long, {label} int")
    got = {r.doc_id: r[label if label == "quality" else "toxicity"] for r in score(docs, labels).collect()}
    assert len(got) == 608 and all(0 <= s <= 1 for s in got.values())
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(401, 600)) >= 0.97 * 199
    assert got[1000] == got[1007] and got[1001] == got[1002 if label == "toxicity" else 1001]
    assert score(docs.where("false"), labels).count() == 0
    assert all(r[-1] < 1e-5 for r in score(docs.limit(3), labels.where("false")).collect())


def test_pipeline_stages(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    docs = docs.withColumns({c: F.col("doc_id") for c in ("mixed", "toxicity", "cleaned", "component_id")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert after.where("not (mixed <=> doc_id and toxicity <=> doc_id and cleaned <=> doc_id and component_id <=> doc_id)").isEmpty(), name
        assert stage(spark, docs.where("false"), odd_dir).count() == 0, name
    assert corpus_pipeline.run(spark, odd_dir).select("doc_id").distinct().count() > 700
