"""Fill-in-the-middle examples: a text is cut in three, and its middle moved to the end.

A model that reads ``<P>`` prefix ``<S>`` suffix ``<M>`` middle learns to write what belongs between two
given texts. Where a text is cut is counted in *units*: characters, words or lines.

Every byte of a text gets a class: it continues a character, or begins one that is inside a word
or blank, begins a word, begins a line, or both. A unit begins wherever a byte of certain classes
stands, so counting units before a place is a matter of ranks in a wavelet matrix over the classes.
A matrix covers many texts at once, and bisection on its ranks finds the cuts of all of them together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.llm.text_batches import blanks, joined_texts, stretches, strings
from subsight.llm.wavelet import WaveletMatrix

#: Bits of a byte's class.
CHARACTER, WORD, LINE = 1, 2, 4
#: The classes that begin each unit.
UNITS = {"character": (1, 3, 5, 7), "word": (3, 7), "line": (5, 7)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that one wavelet matrix covers, unless a single text is longer.
MATRIX_BYTES = 1 << 22


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte; ``starts`` are the places where texts begin."""
    blank = blanks(data)
    after_blank, after_line = np.roll(blank, 1), np.roll(data == 0x0A, 1)
    after_blank[starts] = after_line[starts] = True
    return ((data & 0xC0) != 0x80) * np.uint8(CHARACTER) | (after_blank & ~blank) * np.uint8(WORD) | after_line * np.uint8(LINE)


def cut_texts(data: np.ndarray, edges: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and for both cuts (rows of a 2 x n array) the units before them and their places.

    A drawn number is taken modulo the units and one, so a cut may lie at either end.
    """
    starts, ends = edges[:-1], edges[1:]
    matrix = WaveletMatrix(byte_classes(data, starts[starts < ends]), 3)
    before = matrix.ranks(UNITS[unit], starts)
    units = matrix.ranks(UNITS[unit], ends) - before
    cuts = np.sort(draws % (units + 1).astype(np.uint64), axis=0).astype(np.int64)
    places = matrix.last_place(UNITS[unit], (before + cuts).ravel(), np.tile(starts, 2), np.tile(ends, 2))
    return units, cuts, places.reshape(2, -1)


def drawn(key: Column, seed: int, nth: int) -> Column:
    """The ``nth`` of eight repeatable numbers from 0 to 2**32 - 1 for a key and a seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, unit: str = "character", percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """``docs`` with a struct column ``infilled``: text, form, units, prefix_units, middle_units.

    ``form`` is ``plain`` (the text as it is), ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix,
    middle), and ``percent`` of the texts are cut, of which ``suffix_first_percent`` begin with the suffix. Both
    choices and both cuts depend on doc_id and ``seed`` alone. ``units`` counts the text's units; the counts
    before and between the cuts are null for plain texts. ``docs`` needs doc_id and text; other columns are
    passed through, and one named ``infilled`` is replaced. ``restored`` undoes the change.

    * A null text is an empty one, and empty texts stay plain.
    * So do texts that hold one of the marks ``<P>``, ``<S>``, ``<M>``, which could not be restored.
    * What stands before the first word belongs to the prefix, and no cut falls inside a character.
    * Rows that repeat a doc_id, or have none, draw the same numbers.
    * An empty table gives an empty result.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    key = F.col("doc_id")
    form = (
        F.when((text == "") | marked | (drawn(key, seed, 2) % 100 >= percent), "plain")
        .when(drawn(key, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    )
    kept = [c for c in docs.columns if c != "infilled"]
    asked = docs.select(F.struct(*kept).alias("doc"), text.alias("text"), form.alias("form"), drawn(key, seed, 0).alias("first"), drawn(key, seed, 1).alias("second"))
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    @F.arrow_udf("struct<text: string, form: string, units: long, prefix_units: long, middle_units: long>")
    def change(texts: pa.Array, forms: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        data, edges = joined_texts(texts)
        draws, forms = np.stack([x.to_numpy().astype(np.uint64) for x in (first, second)]), forms.to_pylist()
        out, counts = [], [np.empty((3, 0), np.int64)]
        for i, j in stretches(edges, MATRIX_BYTES):
            own, held = edges[i : j + 1] - edges[i], data[edges[i] : edges[j]]
            units, cuts, places = cut_texts(held, own, draws[:, i:j], unit)
            counts.append(np.stack([units, cuts[0], cuts[1] - cuts[0]]))
            raw = held.tobytes()
            for form, a, b, c, d in zip(forms[i:j], own[:-1].tolist(), *places.tolist(), own[1:].tolist()):
                if form == "psm":
                    out.append(b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c])))
                elif form == "spm":
                    out.append(b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c])))
                else:
                    out.append(raw[a:d])
        units, before, between = np.concatenate(counts, axis=1)
        plain = np.array([f == "plain" for f in forms], bool)
        return pa.StructArray.from_arrays(
            [strings(out), pa.array(forms, pa.string()), pa.array(units), pa.array(before, mask=plain), pa.array(between, mask=plain)],
            ["text", "form", "units", "prefix_units", "middle_units"],
        )

    return asked.select("doc", change("text", "form", "first", "second").alias("infilled")).select("doc.*", "infilled")


def restored(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its ``text`` and ``form``."""
    parts = F.split(text, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text)
    )
