"""Language identification in two steps: first the language family, then the language within it.

Related languages share most of their letter patterns, and what sets them apart is drowned by
what sets their family apart from others. So each step has its own linear support vector
machines: one for each family against the rest, and within a family one for each pair of languages, which vote.

A text is the distribution of its letter n-grams of 1 to 4 bytes (as lower-case UTF-8; all that is no
letter counts as a blank), hashed into a fixed number of columns. The roots of the shares are taken, which
gives every text the same length, whatever its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subsight.session import Scratch

#: Languages by family (ISO 639-1). Any other code is a family of its own.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nl", "nb", "nn", "no", "sv", "yi"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Uralic": ("et", "fi", "hu"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Baltic": ("lt", "lv"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Austronesian": ("id", "jv", "mg", "ms", "tl"),
}
COLUMNS = 1 << 13
GRAMS = 4
#: Bytes of a text that are counted at once.
CHUNK = 1 << 20
#: ASCII characters other than small letters become blanks.
LETTERS_ONLY = bytes(c if c >= 128 or chr(c).islower() else 32 for c in range(256))


def profile(text: str | None) -> np.ndarray:
    """The root of each column's share of the text's n-grams; all zero without letters."""
    words = b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(LETTERS_ONLY).split())
    counts = np.zeros(COLUMNS, np.int64)
    if not words:
        return counts.astype(np.float32)
    raw = np.frombuffer(b" " + words + b" ", np.uint8)
    for i in range(0, len(raw), CHUNK):
        part = raw[i : i + CHUNK + GRAMS - 1].astype(np.uint32)
        code = np.zeros(len(part), np.uint32)
        for n in range(min(GRAMS, len(part))):
            code = code[: len(part) - n] * np.uint32(257) + part[n:] + np.uint32(1)
            column = code[:CHUNK] * np.uint32(0x9E3779B1) >> np.uint32(32 - COLUMNS.bit_length() + 1)
            counts += np.bincount(column, minlength=COLUMNS)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def fit_svm(rows: np.ndarray, sides: np.ndarray, decay: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights, the bias last, of a linear support vector machine for ``sides`` of 1 and -1; rows of side 0 take no part.

    Minimises the squared hinge loss, both sides weighing the same, by accelerated gradient steps.
    """
    sides = sides.astype(np.float32)
    share = (0.5 * (sides > 0) / max(1, (sides > 0).sum()) + 0.5 * (sides < 0) / max(1, (sides < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1] + 1, np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sides * (rows @ ahead[:-1] + ahead[-1]))
        pull = -2 * share * sides * short
        slope = np.float32(decay) * ahead + np.append(pull @ rows, pull.sum())
        before, weights = weights, ahead - slope / np.float32(4 + decay)
        ahead = weights + np.float32(step / (step + 3)) * (weights - before)
    return weights


@dataclass
class LanguageModel:
    """Languages and their families, with one machine for each family and each pair of relatives."""

    languages: list[str]
    family: np.ndarray
    family_weights: np.ndarray
    pairs: np.ndarray
    pair_weights: np.ndarray

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each profile's language in ``languages``, and its score."""
        squash = lambda margin: 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
        sure = squash(profiles @ self.family_weights[:, :-1].T + self.family_weights[:, -1])
        chosen = sure.argmax(axis=1)
        wins, odds = np.zeros((2, len(profiles), len(self.languages)))
        for (a, b), w in zip(self.pairs, self.pair_weights):
            won = squash(profiles @ w[:-1] + w[-1])
            for language, p in ((a, won), (b, 1 - won)):
                wins[:, language] += p >= 0.5
                odds[:, language] += p / len(self.languages)
        wins[self.family[None, :] != chosen[:, None]] = -1
        best = (wins + odds).argmax(axis=1)
        duels = np.bincount(self.pairs.ravel(), minlength=len(self.languages))[best]
        within = np.where(duels > 0, odds[np.arange(len(best)), best] * len(self.languages) / np.maximum(duels, 1), 1)
        return best, sure.max(axis=1) * within


def labelled_profiles(labelled: DataFrame, most_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Languages and profiles of up to ``most_rows`` documents, as many of each language as there are room and rows for."""
    named, scratch = labelled.where("doc_id is not null and lang is not null"), Scratch(labelled.sparkSession)
    sizes = scratch.store(named.groupBy("lang").agg(F.count(F.lit(1)).alias("size")), "sizes")
    each = max(1, most_rows // max(1, sizes.count()))
    # A threshold on the hash leaves a few times the wanted rows of each language to be ranked, however large it is.
    draw = F.xxhash64("doc_id").alias("draw")
    near = named.select("doc_id", "lang", draw).join(F.broadcast(sizes), "lang").where(
        F.expr(f"draw / {2.0**64} + 0.5 <= {4 * each + 100} / size"))
    drawn = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = near.withColumn("nth", F.row_number().over(drawn)).where(F.col("nth") <= each)
    texts = named.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    examples = scratch.store(texts.where("text rlike '\\\\p{L}'"), "examples")

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.iloc[i : i + 256]
                yield pd.DataFrame({"doc_id": some["doc_id"], "lang": some["lang"], "profile": [profile(t).astype(np.float16).tobytes() for t in some["text"]]})

    rows = examples.mapInPandas(run, "doc_id long, lang string, profile binary").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    profiles = np.empty((len(rows), COLUMNS), np.float32)
    for i, held in enumerate(rows["profile"]):
        profiles[i] = np.frombuffer(held.as_buffer(), np.float16)
    return np.array(rows["lang"].to_pylist(), object), profiles


def fit_languages(labelled: DataFrame, most_rows: int = 4000, families: Mapping[str, Iterable[str]] = FAMILIES) -> LanguageModel | None:
    """Learn the languages of column ``lang`` from at most ``most_rows`` rows (32 kB of the driver's memory each); none without a usable row."""
    names, rows = labelled_profiles(labelled, most_rows)
    languages = sorted(set(names))
    if not languages:
        return None
    home = {code: name for name, codes in families.items() for code in codes}
    homes = [home.get(x.lower(), x) for x in languages]
    family = np.unique(homes, return_inverse=True)[1]
    own = np.array([languages.index(x) for x in names])
    against_rest = [fit_svm(rows, np.where(family[own] == f, 1.0, -1.0)) for f in range(family.max() + 1)]
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family[a] == family[b]]
    duels = [fit_svm(rows, (own == a) * 1.0 - (own == b)) for a, b in pairs]
    return LanguageModel(languages, family, np.stack(against_rest), np.array(pairs, int).reshape(-1, 2), np.array(duels, np.float32))


def identify_language(docs: DataFrame, labelled: DataFrame, most_rows: int = 4000) -> DataFrame:
    """``docs`` with a struct column ``language``: code and score (0 to 1, higher: surer).

    ``docs`` needs text; other columns are passed through, and one named ``language`` is replaced.
    ``labelled`` needs doc_id, text and lang, and is all that is learned from; rows where one is null teach nothing.

    * A text that is null or has no letter gets the code ``und`` and the score 0.
    * So do all texts if ``labelled`` has no row with a language and a letter.
    * With a single language to learn, every text with a letter gets it.
    * Equal texts get equal results. An empty table gives an empty result.
    """
    model = fit_languages(labelled, most_rows)
    languages = model.languages if model else ["und"]

    @F.pandas_udf("code string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame({"code": [], "score": []})]
        for i in range(0, len(texts) if model else 0, 256):
            best, score = model.predict(np.stack([profile(t) for t in texts.iloc[i : i + 256]]))
            parts.append(pd.DataFrame({"code": np.array(languages, object)[best], "score": score}))
        return pd.concat(parts, ignore_index=True)

    unknown = F.struct(F.lit("und").alias("code"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("language", unknown)
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return docs.withColumn("language", F.when(lettered, predict("text")).otherwise(unknown))
