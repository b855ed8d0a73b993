"""Mixing sources to target weights by temperature.

A source's natural weight is its share of all tokens. Raising the shares to an exponent between
1 and 0 and normalising them moves the mixture from natural to even. The exponent is found by
bisection: as close to 0 as a target entropy asks for, but never so low that some
document repeats more than ``most_repeats`` times as often as one of the largest source.

The weights become a budget of tokens for each source. Its documents are dealt into blocks; for each
pass over the source, an *epoch*, the blocks are put in a new random order and taken until the
budget is spent, the last one only up to the document that fills it. ``turn`` tells how much of its
source's budget lies before a document, so a corpus sorted by it holds the target weights in every
part. Within its block a document's turn is random.

All steps are DataFrame operations. Sums over documents are by block, and those over blocks by
stretches of their random order, so a source that holds a third of the corpus is spread like any other.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subsight.session import Scratch

#: Exponents tried at once; each round narrows their range by as much.
TRIES = 32
ROUNDS = 4
#: Blocks of a source, on average, whose order is settled in one place.
STRETCH_BLOCKS = 1024


def word_tokens() -> Column:
    """A document's tokens if none are given: its words and an end mark."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1


def mixing_exponent(sources: DataFrame, entropy: float | None, most_repeats: float) -> float:
    """The smallest exponent from 0 to 1 whose weights keep to both limits.

    ``sources`` has the token ``share`` of each source. ``entropy`` is the target as a share of the
    largest possible, that of even weights; without it only the repeats count. A target that
    even natural weights exceed gives 1.
    """
    known = sources.agg(F.max("share").alias("most"), F.min("share").alias("least"), F.count(F.lit(1)).alias("n")).first()
    if known["n"] < 2 or known["most"] == known["least"]:
        return 1.0
    by_repeats = max(0.0, 1 - log(most_repeats) / log(known["most"] / known["least"]))
    if entropy is None:
        return by_repeats
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / TRIES for k in range(TRIES + 1)]
        powers = [F.pow("share", F.lit(a)) for a in tried]
        sums = sources.agg(*[F.sum(p).alias(f"sum{k}") for k, p in enumerate(powers)],
                           *[F.sum(p * F.log("share")).alias(f"log{k}") for k, p in enumerate(powers)]).first()
        reached = [k for k, a in enumerate(tried) if log(sums[f"sum{k}"]) - a * sums[f"log{k}"] / sums[f"sum{k}"] >= entropy * log(known["n"])]
        last = max(reached, default=0)
        low, high = tried[last], tried[min(last + 1, TRIES)]
    return max(by_repeats, low)


def mix_sources(docs: DataFrame, entropy: float | None = None, most_repeats: float = 1.5, budget: int | None = None,
                block_tokens: int = 100_000, tokens: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` repeated and cut to the target weights, with a struct column ``mixed``.

    ``mixed`` has weight (the source's target), epoch (from 1), turn (from 0 to 1) and tokens. ``budget``
    is the mixture's size in tokens; by default it is just large enough for every document to
    appear, so the largest source comes once and smaller ones up to ``most_repeats`` times. ``docs``
    needs doc_id, text and source; others are passed through, and one named ``mixed`` is replaced.

    * Documents with a null source form a source of their own.
    * A null or empty text counts as one token.
    * Rows that repeat a doc_id are taken or left together, so a source may exceed its budget by them.
      That holds for a source's rows without doc_id, too.
    * A single source, or several of equal size, keeps its natural weight.
    * An empty table gives an empty result.
    """
    if most_repeats < 1 or (entropy is not None and not 0 <= entropy <= 1):
        raise ValueError("most_repeats must be 1 or more, and entropy between 0 and 1")
    scratch = Scratch(docs.sparkSession)
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = (word_tokens() if tokens is None else tokens).cast("long")
    drawn = F.xxhash64(F.lit(seed), "doc_id")
    sized = scratch.store(docs.select(name.alias("name"), drawn.alias("drawn"), size.alias("tokens")), "sized")
    totals = sized.groupBy("name").agg(F.sum("tokens").alias("total"))
    whole = totals.agg(F.sum("total")).first()[0]
    sources = scratch.store(totals.withColumn("share", F.col("total") / F.lit(whole or 1)), "sources")
    exponent = mixing_exponent(sources, entropy, most_repeats) if whole else 1.0
    raised = sources.agg(F.sum(F.pow("share", F.lit(exponent))).alias("sum"), F.max("share").alias("most")).first()
    power_sum, most = raised["sum"] or 1.0, raised["most"] or 1.0
    size_of_mix = budget if budget is not None else (whole or 0) * power_sum * most ** (1 - exponent)
    planned = sources.withColumn("weight", F.pow("share", F.lit(exponent)) / power_sum).select(
        "name", "weight", F.greatest(F.round(F.col("weight") * size_of_mix), F.lit(0)).cast("long").alias("budget"), "total",
        F.ceil(F.col("total") / block_tokens).cast("int").alias("blocks"),
    )

    block = F.pmod(F.xxhash64("drawn", F.lit(1)), F.col("blocks")).cast("int")
    dealt = sized.join(planned.select("name", "blocks"), "name").withColumn("block", block)
    held = dealt.groupBy("name", "block").agg(F.sum("tokens").alias("held"))
    passes = F.explode(F.expr("sequence(1, cast(ceil(budget / total) as int) + 1)"))
    shuffled = held.join(planned, "name").withColumn("epoch", passes).withColumn("place", F.xxhash64(F.lit(seed), "epoch", "block"))
    stretch = F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("blocks") / STRETCH_BLOCKS))
    shuffled = scratch.store(shuffled.withColumn("stretch", stretch), "shuffled")
    up_to_here = (Window.unboundedPreceding, 0)
    stretches = Window.partitionBy("name").orderBy("epoch", "stretch").rowsBetween(*up_to_here)
    earlier = shuffled.groupBy("name", "epoch", "stretch").agg(F.sum("held").alias("sum")).select(
        "name", "epoch", "stretch", (F.sum("sum").over(stretches) - F.col("sum")).alias("earlier"))
    within = Window.partitionBy("name", "epoch", "stretch").orderBy("place", "block").rowsBetween(*up_to_here)
    taken = (
        shuffled.join(earlier, ["name", "epoch", "stretch"])
        .withColumn("before", F.col("earlier") + F.sum("held").over(within) - F.col("held"))
        .where("before < budget")
    )
    taken = scratch.store(taken.withColumn("room", F.expr("budget - before")), "taken")

    cut = taken.where("held > room").select("name", "block", "epoch", "room")
    so_far = Window.partitionBy("name", "block", "epoch").orderBy("drawn").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        dealt.join(cut, ["name", "block"]).withColumn("filled", F.sum("tokens").over(so_far) - F.col("tokens"))
        .where("filled < room").groupBy("name", "block", "epoch").agg(F.max("drawn").alias("last"))
    )
    plan = scratch.store(taken.join(last, ["name", "block", "epoch"], "left").select(
        F.col("name").alias("name"), "blocks", "block", "epoch", "weight", "last", (F.col("before") / F.col("budget")).alias("turn"),
        (F.least("held", "room") / F.col("budget")).alias("width")), "plan")

    kept = [c for c in docs.columns if c != "mixed"]
    rows = docs.select(F.struct(*kept).alias("doc"), name.alias("name"), drawn.alias("drawn"), size.alias("tokens"))
    counts = plan.select("name", "blocks").distinct()
    turn = F.col("turn") + F.col("width") * F.pmod(F.xxhash64("drawn", "epoch"), F.lit(1 << 20)) / (1 << 20)
    return (
        rows.join(counts, "name").withColumn("block", block).drop("blocks").join(plan.drop("blocks"), ["name", "block"])
        .where("last is null or drawn <= last").select("doc.*", F.struct("weight", "epoch", turn.alias("turn"), "tokens").alias("mixed"))
    )
