"""The trie of conversations that begin with the same turns.

Each conversation is cut into blocks of a few turns, and conversations are grouped by the digest
of all turns up to the end of each block. Where a whole group goes on with the same block, its
turns are nodes as they stand. Only where it divides are the turns of that block compared one by
one. A node is named by the smallest conversation through it and its depth, so every conversation
owns one unbroken chain of nodes, which hangs from a node of a smaller conversation. Sums over
subtrees are taken along chains and, between chains, by doubling the distance in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.batches import stored
from ledgerscope.llm.running import running_sums
from ledgerscope.session import ship_code

BLOCK_TURNS = 4
#: Windows hold this many turns of a conversation, as a power of two.
STRETCH_BITS = 12
#: Members are written out in runs of this many ids, as a power of two.
RUN_BITS = 14


class Trie(NamedTuple):
    """nodes: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens;
    ends: for every conversation (member) the node (conv_id, depth) of its last turn."""

    nodes: DataFrame
    ends: DataFrame


class _Groups(NamedTuple):
    turns: DataFrame
    blocks: DataFrame


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> Trie:
    """Trie of turns (conv_id, turn, role, text); conv_ids may add conversations without turns.

    Turns are ordered by turn, nulls first, and turns with the same number by their contents. A
    null role or text is an empty one. Rows without a conv_id are left out, other columns are
    ignored, and no conversations give no nodes. saved_tokens counts the code points that need not
    be stored again: those of the node's text and all below, once for every conversation but one.
    """
    known = turns.where("conv_id IS NOT NULL").select("conv_id")
    if conv_ids is not None:
        known = known.union(conv_ids.where("conv_id IS NOT NULL").select("conv_id"))
    known = known.distinct()
    everyone = known.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    count, least = everyone.first()
    groups = _grouped(_placed(turns), count, least)
    divided = _divided(groups.turns)
    root = everyone.where("n_convs > 0").select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", F.lit(0).cast("long").alias("chars"))
    alike = groups.turns.where("NOT divides").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.col("n_before").alias("n_convs"), "chars")
    nodes = stored(root.union(alike).union(_with_parents(divided)))
    return Trie(_summed(nodes), _ends(groups.blocks, divided, known, least))


def _placed(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, its block, and two hashes of its depth and contents.

    The exclusive or of such hashes names a set of turns in their places, in any order.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    stretch = F.coalesce(F.shiftright("turn", STRETCH_BITS), F.lit(-(1 << 62))).alias("stretch")
    contents = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", stretch, F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"), F.char_length(text).cast("long").alias("chars"),
    )
    placed = running_sums(contents, ["conv_id"], "stretch", ["turn", "x", "y"], {"depth": F.lit(1).cast("long")})
    return stored(placed.select(
        "conv_id", "depth", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"), "chars",
        F.xxhash64("depth", "x", "y").alias("a"), F.xxhash64("y", "depth", "x").alias("b"),
    ))


def _grouped(placed: DataFrame, count: int, least: int | None) -> _Groups:
    """Group conversations by all turns up to the end of each full block.

    Blocks know how many conversations reach them alike (n_before), and the smallest of those
    (least_before) and of those that also share the block (least). A block divides its group if
    some of it end inside or go on otherwise. Of blocks that don't, only the smallest
    conversation's turns are returned.
    """
    by_block = Window.partitionBy("conv_id").orderBy("block")
    upto = by_block.rowsBetween(Window.unboundedPreceding, 0)
    blocks = stored(
        placed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"), F.count("*").alias("turns"))
        .select("conv_id", "block", "turns", "own_a", "own_b", F.bit_xor("own_a").over(upto).alias("upto_a"), F.bit_xor("own_b").over(upto).alias("upto_b"))
    )
    digest = ["block", "upto_a", "upto_b"]
    shared = stored(blocks.where(F.col("turns") == BLOCK_TURNS).groupBy(*digest).agg(F.count("*").alias("n"), F.min("conv_id").alias("least")))
    blocks = stored(
        blocks.join(shared, digest, "left")
        .withColumn("n_before", F.coalesce(F.lag("n").over(by_block), F.lit(count).cast("long")))
        .withColumn("least_before", F.coalesce(F.lag("least").over(by_block), F.lit(least).cast("long")))
        .withColumn("divides", F.expr("n_before > 1 AND (n IS NULL OR n < n_before)"))
        .withColumn("last", F.lead("block").over(by_block).isNull())
    )
    wanted = blocks.where("divides OR conv_id = coalesce(least, conv_id)").select(
        "conv_id", "block", "divides", "n_before", "least_before",
        F.col("upto_a").bitwiseXOR(F.col("own_a")).alias("before_a"), F.col("upto_b").bitwiseXOR(F.col("own_b")).alias("before_b"),
    )
    return _Groups(stored(placed.join(wanted, ["conv_id", "block"])), blocks)


def _divided(turns: DataFrame) -> DataFrame:
    """Nodes inside the blocks that divide, by the digest of all turns up to each."""
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    each = (
        turns.where("divides")
        .withColumn("upto_a", F.col("before_a").bitwiseXOR(F.bit_xor("a").over(upto)))
        .withColumn("upto_b", F.col("before_b").bitwiseXOR(F.bit_xor("b").over(upto)))
    )
    same = {
        "chars": F.col("chars"), "parent_a": F.col("upto_a").bitwiseXOR(F.col("a")), "parent_b": F.col("upto_b").bitwiseXOR(F.col("b")),
        "top": F.when(F.col("depth") % BLOCK_TURNS == 1, F.col("least_before")),
    }
    return stored(each.groupBy("depth", "upto_a", "upto_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *[F.min(value).alias(name) for name, value in same.items()],
    ))


def _with_parents(divided: DataFrame) -> DataFrame:
    above = divided.select((F.col("depth") + 1).alias("depth"), F.col("upto_a").alias("parent_a"), F.col("upto_b").alias("parent_b"), F.col("conv_id").alias("above"))
    parent = F.coalesce("top", "above").alias("parent_conv_id")
    return divided.join(above, ["depth", "parent_a", "parent_b"], "left").select("conv_id", "depth", parent, "n_convs", "chars")


def _summed(nodes: DataFrame) -> DataFrame:
    """Add the sums over each node's subtree."""
    saved = (F.col("n_convs") - 1) * F.col("chars")
    hanging = nodes.where("parent_conv_id IS NULL OR parent_conv_id <> conv_id").select("conv_id", F.col("parent_conv_id").alias("parent"), (F.col("depth") - 1).alias("at"))
    branches = hanging.where("parent IS NOT NULL").select(F.col("parent").alias("conv_id"), F.col("at").alias("last"), F.lit(0).alias("leaves")).distinct()
    chains = stored(
        nodes.groupBy("conv_id").agg(F.sum(saved).alias("saved"), F.max("depth").alias("last"))
        .join(hanging, "conv_id")
        .join(branches, ["conv_id", "last"], "left")
        .select("conv_id", "parent", "at", "last", "saved", F.coalesce("leaves", F.lit(1)).cast("long").alias("leaves"))
    )
    below = _subtrees(chains).where("parent IS NOT NULL").select(F.col("parent").alias("conv_id"), F.col("at").alias("depth"), F.lit(1).alias("children"), "leaves", "saved")
    tips = chains.select("conv_id", F.col("last").alias("depth"), F.lit(0).alias("children"), "leaves", F.lit(0).cast("long").alias("saved"))
    joints = below.union(tips).groupBy("conv_id", "depth").agg(*[F.sum(c).alias(f"joined_{c}") for c in ("children", "leaves", "saved")])
    joined = stored(nodes.join(joints, ["conv_id", "depth"], "left").fillna(0, ["joined_children", "joined_leaves", "joined_saved"]).withColumn("stretch", -F.shiftright("depth", STRETCH_BITS)))
    amounts = {"n_leaves": F.col("joined_leaves"), "saved_tokens": saved + F.col("joined_saved"), "chain": F.lit(1).cast("long")}
    n_children = (F.col("joined_children") + F.when(F.col("chain") > 1, 1).otherwise(0)).alias("n_children")
    return running_sums(joined, ["conv_id"], "stretch", [F.col("depth").desc()], amounts).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", n_children, "n_leaves", "saved_tokens",
    )


def _subtrees(chains: DataFrame) -> DataFrame:
    """chains with saved and leaves summed over all chains that hang from each, near or far.

    After k rounds a chain has the sums of those fewer than 2**k steps below it, and up names the
    chain 2**k steps above. The number of rounds is the logarithm of the greatest distance.
    """
    chains = chains.withColumn("up", F.col("parent"))
    while not chains.where("up IS NOT NULL").isEmpty():
        gained = chains.where("up IS NOT NULL").groupBy(F.col("up").alias("conv_id")).agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))
        further = chains.where("up IS NOT NULL").select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        plus = lambda name: (F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
        chains = stored(chains.join(further, "up", "left").join(gained, "conv_id", "left").select("conv_id", "parent", "at", plus("saved"), plus("leaves"), F.col("next").alias("up")))
    return chains


def _ends(blocks: DataFrame, divided: DataFrame, known: DataFrame, least: int | None) -> DataFrame:
    """member, conv_id, depth: the node at which each conversation ends."""
    last = blocks.where("last").withColumn("depth", F.col("block") * BLOCK_TURNS + F.col("turns"))
    inside = F.expr("divides AND n IS NULL")
    owner = F.coalesce("least", "conv_id")
    plain = last.where(~inside).select(F.col("conv_id").alias("member"), owner.alias("conv_id"), "depth")
    at = ["depth", "upto_a", "upto_b"]
    found = last.where(inside).select(F.col("conv_id").alias("member"), *at).join(divided.select("conv_id", *at), at).select("member", "conv_id", "depth")
    empty = known.join(last.select("conv_id"), "conv_id", "left_anti").select(F.col("conv_id").alias("member"), F.lit(least).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"))
    return plain.union(found).union(empty)


def member_digests(ends: DataFrame) -> DataFrame:
    """conv_id, depth and ends_sha256 of every node at which conversations end: the digest of their
    ids in ascending order, joined by commas. Long lists are written in runs and never held whole."""
    ship_code(ends.sparkSession)
    run = F.shiftright("member", RUN_BITS).alias("run")
    runs = ends.groupBy("conv_id", "depth", run).agg(F.array_join(F.array_sort(F.collect_list("member")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            found = []
            for *at, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
                if at == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, state.hexdigest()))
                node, state = at, hashlib.sha256(ids.encode())
            yield _rows(found)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["conv_id", "depth", "ends_sha256"])

    ordered = runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run")
    return ordered.mapInArrow(digests, "conv_id long, depth long, ends_sha256 string")


def described(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie, each with the digest of the conversations that end there."""
    trie = prefix_trie(turns, conv_ids)
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return trie.nodes.join(member_digests(trie.ends), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
