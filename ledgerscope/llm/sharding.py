"""Dealing records into weighted shards by rendezvous hashing.

Every record draws a number for every shard, from its key and the shard's number alone, and goes
to the shard with the least draw for its weight. A shard that is added takes only the records for
which its own draw is the least, a removed one gives up only its own, and no record moves between
the others. Rows of one key stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.running import running_sums

#: Each shard is numbered in this many parts, as a power of two, so that no window holds a shard.
PART_BITS = 12


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard of a key. A shard's part of all keys is its part of the weights; shards of
    weight 0 get none. All null keys share a shard."""
    if min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign(rows: DataFrame, weights: list[float], key: str = "doc_id", size: str | None = None) -> DataFrame:
    """Add shard and slot, the row's place in its shard, gapless from 0 and in shuffled order.

    Rows of the same key are told apart by the column size, if given; alike rows take any order.
    An existing column shard or slot is replaced.
    """
    draw = F.xxhash64(F.col(key), F.lit("slot"))
    dealt = rows.withColumns({"shard": shard_of(F.col(key), weights), "_draw": draw, "_part": F.shiftrightunsigned(draw, 64 - PART_BITS)})
    numbered = running_sums(dealt, ["shard"], "_part", ["_draw", key, *([size] if size else [])], {"slot": F.lit(1).cast("long")})
    return numbered.withColumn("slot", F.col("slot") - 1).drop("_draw", "_part")


def write_shards(rows: DataFrame, folder: str, weights: list[float], key: str = "doc_id") -> None:
    """Write rows to folder, which must not exist, as one subfolder of Parquet files a shard.

    Many tasks write a shard, each a stretch of its slots in order.
    """
    numbered = assign(rows, weights, key)
    numbered.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
