"""Counting word pieces in linear time, without making them.

Greedy tokenization cuts a word into the longest vocabulary entries from left to right. The naive
way reads characters again after each cut. Here the vocabulary is a trie in which every node
knows what to do when the next character doesn't continue it: how many tokens are complete by then
(``popped``), and the node for what is left (``failure``). Each character is read once, and
since only the count is wanted, no piece is built.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 1 << 20


class PieceCounter:
    """Number of tokens of a word under greedy longest match.

    A character that is no entry itself costs as many tokens as it has UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        costs = {p: 1 for p in pieces if p}
        costs |= {c: len(c.encode("utf-8", "surrogatepass")) for p in list(costs) for c in p if c not in costs}
        self.children: list[dict[str, int]] = [{}]
        cost = [0]
        for piece, tokens in costs.items():
            node = 0
            for c in piece:
                after = self.children[node].get(c)
                if after is None:
                    after = self.children[node][c] = len(self.children)
                    self.children.append({})
                    cost.append(0)
                node = after
            cost[node] = tokens
        self.failure, self.popped = [0] * len(cost), [0] * len(cost)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for c, node in self.children[parent].items():
                    deeper.append(node)
                    if cost[node]:
                        self.popped[node] = cost[node]
                        continue
                    rest, tokens = self.failure[parent], self.popped[parent]
                    while c not in self.children[rest]:
                        tokens += self.popped[rest]
                        rest = self.failure[rest]
                    self.failure[node], self.popped[node] = self.children[rest][c], tokens
            level = deeper

    def count(self, word: str) -> int:
        children, failure, popped = self.children, self.failure, self.popped
        node = tokens = 0
        for c in word:
            while (after := children[node].get(c)) is None and node:
                tokens += popped[node]
                node = failure[node]
            if after is None:
                tokens += len(c.encode("utf-8", "surrogatepass"))
            else:
                node = after
        while node:
            tokens += popped[node]
            node = failure[node]
        return tokens


def model_pieces(model_file: str) -> list[str]:
    """The entries of a sentencepiece model, without control, unknown and byte entries."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(docs: DataFrame, pieces: list[str]) -> DataFrame:
    """doc_id, n_words, n_tokens of every row of ``docs``.

    Words are what stands between white space; each is read with ``WORD_START`` before it, as in
    entries that begin a word. ``docs`` needs doc_id and text; other columns are ignored. A null or
    blank text has no words and no tokens. Repeated rows and a null doc_id stay as they are.
    An empty table gives an empty result.
    """

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, known = PieceCounter(pieces), {}
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                total, split = 0, (text or "").split()
                for word in split:
                    n = known.get(word)
                    if n is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        n = known[word] = counter.count(WORD_START + word)
                    total += n
                words.append(len(split))
                tokens.append(total)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": np.array(words, np.int64), "n_tokens": np.array(tokens, np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, "doc_id long, n_words long, n_tokens long")
