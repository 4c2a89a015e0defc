"""Mixing sources to target weights with a low-discrepancy schedule.

Each source is one stream of words, its documents in shuffled order, cut into blocks of equal
length. The mix is a sequence of slots, each for one block. Slot i goes to the source in whose
stretch of the cumulative targets the van der Corput point of i falls, so every prefix of the
mix is close to the target weights. The k-th slot of a source takes its k-th block, and starts
over after the last. A slot's place in the mix is its part of the way through all slots. Sources that are too small for blocks of that length are scheduled again
with shorter blocks, in as many rounds as it takes. Everything is DataFrame operations.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.batches import stored

#: Weights of the sources in code point order (null last), repeating.
WEIGHTS = (3, 1, 2)
#: A block is this part of the smallest source, or of everything where that is more.
BLOCKS_OF_SMALLEST = 1000
MOST_BLOCKS = 1 << 24
#: Sources of fewer blocks wait for a round with shorter ones. Even where very many sources share a
#: round, its greatest source has four times as many, so that every round settles some.
ENOUGH_BLOCKS = 100
#: Slots and documents are numbered in parts, so that no window holds a whole source.
SLOT_PARTS = 10
DOC_PARTS = 16
#: Words in one partition of the mixed documents, about 20 MB.
STRETCH_WORDS = 3_000_000


def source_targets(sized: DataFrame, share: float = 1.5, cap: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """A row per source: its number, source_size and target, which add up to share of all words.

    Targets follow the weights, but none exceeds cap times its source. If a source reaches that
    for a smaller common factor than the others, its excess raises the factor for them.
    """
    everything = Window.partitionBy()  # one row per source from here on
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limits = Window.orderBy("full_at", "source_no")
    before = limits.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.array(*map(F.lit, weights))[F.col("source_no") % F.lit(len(weights))]
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum(F.lit(cap) * F.col("source_size")).over(before), F.lit(0.0))
    factor = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", (F.row_number().over(by_name) - 1).cast("int"))
        .withColumn("weight", weight)
        .withColumn("full_at", F.lit(cap) * F.col("source_size") / F.col("weight"))
        .withColumn("factor", factor)
        .withColumn("factor", F.max(F.when(F.col("factor") <= F.col("full_at"), F.col("factor"))).over(everything))
        .withColumn("target", F.least(F.lit(cap) * F.col("source_size"), F.coalesce(F.col("factor"), F.col("full_at")) * F.col("weight")))
        .select("source", "source_no", "source_size", "target")
    )


class Round(NamedTuple):
    """Sources of least to below words, dealt 2**bits slots together with all smaller ones."""

    least: float
    below: float
    bits: int
    block: float


def rounds(sources: DataFrame) -> list[Round]:
    """The rounds that together settle every source, those of the longest blocks first."""
    found, below = [], math.inf
    while below:
        size = F.when(F.col("source_size") > 0, F.col("source_size"))
        smallest, greatest, total, words = sources.where(F.col("source_size") < below).agg(F.min(size), F.max(size), F.sum(size), F.sum("target")).first()
        if not total:
            break
        finest = max(2, smallest / BLOCKS_OF_SMALLEST)
        aim = max(finest, min(total / MOST_BLOCKS, greatest / (4 * ENOUGH_BLOCKS)))
        bits = max(0, math.ceil(math.log2(words / aim)))
        block = words / (1 << bits)
        least = 0 if aim == finest or smallest >= ENOUGH_BLOCKS * block else ENOUGH_BLOCKS * block
        found.append(Round(least, below, bits, block))
        below = least
    return found


def schedule(sources: DataFrame, bits: int) -> DataFrame:
    """2**bits slots: slot, source_no and turn, the slot's place among those of its source."""
    slots = 1 << bits
    part_bits = min(max(SLOT_PARTS, sources.count().bit_length()), bits)
    per_part = slots >> part_bits
    upto = F.sum("target").over(Window.orderBy("source_no"))
    total = F.sum("target").over(Window.partitionBy())
    stretches = (
        sources.select("source_no", F.least(F.ceil(upto / total * slots), F.lit(slots)).alias("end"))
        .withColumn("begin", F.coalesce(F.lag("end").over(Window.orderBy("source_no")), F.lit(0)))
        .where("begin < end")
        .withColumn("stretch", F.explode(F.sequence(F.floor(F.col("begin") / per_part), F.floor((F.col("end") - 1) / per_part))))
    )
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long") if bits else F.lit(0).cast("long")
    dealt = (
        sources.sparkSession.range(slots).withColumnRenamed("id", "slot")
        .withColumn("point", point)
        .withColumn("stretch", F.floor(F.col("point") / per_part))
        .join(stretches, "stretch")
        .where("begin <= point AND point < end")
        .select("slot", "source_no", F.floor(F.col("slot") / per_part).alias("part"))
    )
    turn = _numbered(dealt, ["source_no"], "part", ["slot"], F.lit(1))
    return turn.select("slot", "source_no", F.col("before").alias("turn"))


def _numbered(rows: DataFrame, keys: list[str], part: str, order: list[str], amount: Column) -> DataFrame:
    """Add before: the sum of amount over all earlier rows of the same keys, by part and order."""
    rows = rows.withColumn("amount", amount)
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, part).agg(F.sum("amount").alias("own")).select(*keys, part, F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*keys, part).orderBy(*order)
    return (
        rows.withColumn("place", F.row_number().over(within))
        .withColumn("upto", F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(parts, [*keys, part])
        .withColumn("before", F.col("offset") + F.col("upto") - F.col("amount"))
        .drop("offset", "upto", "amount")
    )


def mix(docs: DataFrame, share: float = 1.5, cap: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """For every row of docs (doc_id, text, source) the words that the mix takes of it.

    Returns doc_id, size, source_size, target, taken (repeats counted) and places: where in the
    mix, from 0 to 1, the document comes first, and where again. No word is taken more than cap
    times, rounded up. A null text has no words and gives none; null is a source of its own. Rows
    that repeat count each by itself, and other columns are ignored. The same rows give the same
    mix however they are dealt out.
    """
    most = math.ceil(cap)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")))
    sources = stored(source_targets(sized, share, cap, weights))
    planned = rounds(sources)
    if not planned:
        return sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"), F.lit(None).cast("array<double>").alias("places"))
    block = F.lit(planned[-1].block)
    for r in reversed(planned[:-1]):
        block = F.when(F.col("source_size") >= r.least, F.lit(r.block)).otherwise(block)

    starting = lambda k: F.ceil(k * block)
    blocks_in = F.floor((F.col("source_size") - 1) / block) + 1
    slots = reduce(DataFrame.union, [
        schedule(sources.where(F.col("source_size") < r.below), r.bits).join(sources.where(F.col("source_size") >= r.least), "source_no")
        .withColumn("place", F.col("slot") / F.lit(float(1 << r.bits)))
        for r in planned
    ])
    round_no = F.floor(F.col("turn") / blocks_in)
    times = slots.where(round_no < most).groupBy("source_no", (F.col("turn") % blocks_in).alias("block")).agg(
        F.count("*").alias("times"), *[F.min(F.when(round_no == i, F.col("place"))).alias(f"place_{i}") for i in range(most)],
    )
    drawn = F.xxhash64("doc_id", F.lit("mix"))
    numbered = _numbered(
        sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_no", "source_size", "target", drawn.alias("draw"), F.shiftrightunsigned(drawn, 64 - DOC_PARTS).alias("part")),
        ["source_no"], "part", ["draw", "doc_id", "size"], F.col("size"),
    )
    first = F.floor(F.col("before") / block)
    last = F.floor((F.col("before") + F.greatest(F.col("size"), F.lit(1)) - 1) / block)
    overlap = F.least(F.col("before") + F.col("size"), starting(F.col("block") + 1)) - F.greatest(F.col("before"), starting(F.col("block")))
    return (
        numbered.withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("words", F.greatest(overlap, F.lit(0)))
        .join(times, ["source_no", "block"], "left")
        .groupBy("source_no", "part", "place", "doc_id", "size", "source_size", "target")
        .agg(
            F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).cast("long").alias("taken"),
            *[F.min(F.when(F.col("words") > 0, F.col(f"place_{i}"))).alias(f"place_{i}") for i in range(most)],
        )
        .select("doc_id", "size", "source_size", "target", "taken", F.array_compact(F.array(*[f"place_{i}" for i in range(most)])).alias("places"))
    )


def mixed_documents(docs: DataFrame, share: float = 1.5, cap: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The rows of docs as often as the mix takes them, in its order, with all their columns unchanged.

    A row appears taken / size times, rounded. Texts without words are never taken. Rows that
    share a doc_id appear equally often. Each partition is one stretch of the mix, so that the first
    partitions, or files written of them, hold the sources near their target weights.
    """
    mixed = stored(mix(docs, share, cap, weights).where("taken > 0"))
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = (
        mixed.groupBy(F.col("doc_id").alias("_taken_id")).agg(F.max(F.struct(copies.alias("copies"), "places")).alias("_taken"))
        .select("_taken_id", F.slice("_taken.places", F.lit(1), F.col("_taken.copies")).alias("_places"))
        .where(F.size("_places") > 0)
    )
    stretches = math.ceil((mixed.agg(F.sum("taken")).first()[0] or 1) / STRETCH_WORDS)
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_id"))).withColumn("_place", F.explode("_places"))
    return (
        rows.repartitionById(stretches, F.floor(F.col("_place") * stretches).cast("int"))
        .sortWithinPartitions("_place").select(*docs.columns)
    )
