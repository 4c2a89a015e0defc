"""One-to-one settlement of ledger and bank lines.

Every ledger line is settled by at most one bank line, so a line booked twice stays over. Lines
with a transaction ID pair up in row_id order within their ID. ID-less lines pair by description,
the most similar pair first.

Taking the best pair, striking out the other pairs of its rows and starting over is a sequence
of steps that each depend on all before. It is computed in parallel in rounds. The candidates are cut
into chunks of neighbouring ledger rows, and each task walks through a chunk from its best pair down. It
settles a pair unless a better one of the same rows is still open, in this chunk or another. What
stays open goes to the next round, in fewer chunks. The best open pair of all is settled in every
round, so the rounds end, and the result doesn't depend on how the chunks are cut.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.fuzzy import idless
from ledgerscope.plans.outputs import shared_folder
from ledgerscope.schema import ROW_ID, TRANSACTION_ID
from ledgerscope.session import ship_code

#: A task keeps the row_ids of its chunk in memory, never its pairs.
PAIRS_PER_TASK = 2_000_000
#: Rows of one ID are numbered in stretches of so many row_ids, so that no task sorts a common ID whole.
ROW_IDS_PER_STRETCH = 1_000_000
PAIR = ["row_id_ledger", "row_id_bank"]


def _numbered(rows: DataFrame, side: str) -> DataFrame:
    """Transaction_ID, row_id and the row's place, from 1, among all rows of its ID."""
    stretch = F.floor(F.col(ROW_ID) / ROW_IDS_PER_STRETCH).alias("stretch")
    rows = rows.where(F.col(TRANSACTION_ID).isNotNull()).select(TRANSACTION_ID, ROW_ID, stretch)
    earlier = Window.partitionBy(TRANSACTION_ID).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(TRANSACTION_ID, "stretch").count().select(
        TRANSACTION_ID, "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy(TRANSACTION_ID, "stretch").orderBy(ROW_ID))
    return rows.withColumn("place", place).join(before, [TRANSACTION_ID, "stretch"]).select(
        TRANSACTION_ID, (F.col("before") + F.col("place")).alias("place"), F.col(ROW_ID).alias(f"row_id_{side}")
    )


def _settle_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The settled pairs of rows sorted by chunk, then from the best pair down.

    A row marked elsewhere says that from there on its bank row has a better open pair in another chunk.
    """
    chunk, taken, waiting = None, (set(), set()), (set(), set())
    for batch in batches:
        settled = []
        for i, (at, ledger, bank, elsewhere) in enumerate(zip(*(batch[c].to_pylist() for c in ("chunk", *PAIR, "elsewhere")))):
            if at != chunk:
                chunk, taken, waiting = at, (set(), set()), (set(), set())
            if elsewhere:
                waiting[1].add(bank)
            elif ledger in taken[0] or bank in taken[1]:
                continue
            elif ledger in waiting[0] or bank in waiting[1]:
                waiting[0].add(ledger)
                waiting[1].add(bank)
            else:
                taken[0].add(ledger)
                taken[1].add(bank)
                settled.append(i)
        yield batch.take(pa.array(settled, pa.int64())).select([*PAIR, "less"])


def _chunked(pairs: DataFrame, chunks: int) -> DataFrame:
    """Pairs with their chunk, and for each bank row of several chunks its best pair elsewhere."""
    if chunks == 1:
        return pairs.withColumns({"chunk": F.lit(0), "elsewhere": F.lit(False)})
    pairs = pairs.repartitionByRange(chunks, "row_id_ledger").withColumn("chunk", F.spark_partition_id()).checkpoint()
    best = pairs.groupBy("row_id_bank", "chunk").agg(F.min(F.struct("less", "row_id_ledger")).alias("best"))
    by_bank = Window.partitionBy("row_id_bank").orderBy("best").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first, second = F.first("best").over(by_bank), F.nth_value("best", 2).over(by_bank)
    marks = best.withColumn("other", F.when(F.col("best") == first, second).otherwise(first)).where("other IS NOT NULL")
    return pairs.withColumn("elsewhere", F.lit(False)).unionByName(
        marks.select("other.less", "other.row_id_ledger", "row_id_bank", "chunk", F.lit(True).alias("elsewhere"))
    )


def settle_by_score(candidates: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """The pairs (row_id_ledger, row_id_bank, score) that remain if the best one is taken and all others of its
    rows are struck out, again and again. Ties go to the lowest ledger, then the lowest bank row_id."""
    ship_code(candidates.sparkSession)
    shared_folder(candidates.sparkSession)
    pairs = candidates.select(*PAIR, (-F.col("score")).alias("less")).checkpoint()
    rounds = []
    while True:
        chunks = max(1, math.ceil(pairs.count() / pairs_per_task))
        ordered = _chunked(pairs, chunks).repartition(chunks, "chunk").sortWithinPartitions("chunk", "less", *PAIR)
        settled = ordered.mapInArrow(_settle_chunks, "row_id_ledger long, row_id_bank long, less int").checkpoint()
        rounds.append(settled)
        if chunks == 1:
            break
        for row in PAIR:
            pairs = pairs.join(settled.select(row), row, "left_anti")
        pairs = pairs.checkpoint()
    return reduce(DataFrame.unionByName, rounds).select(*PAIR, (-F.col("less")).alias("score"))


def settle_one_to_one(ledger: DataFrame, bank: DataFrame, candidates: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """row_id_ledger, row_id_bank, matched_by ('id' or 'description') and score of every settled pair, and every
    row left over on either side with nulls for the rest.

    ``candidates`` are the similar pairs of ID-less rows, as ``fuzzy_candidates`` gives them. Amounts
    play no part, nor do dates in pairs by ID.
    """
    by_id = _numbered(ledger, "ledger").join(_numbered(bank, "bank"), [TRANSACTION_ID, "place"], "full_outer")
    both = F.col("row_id_ledger").isNotNull() & F.col("row_id_bank").isNotNull()
    none = F.lit(None).cast("int").alias("score")
    by_text = settle_by_score(candidates, pairs_per_task)
    over = [
        idless(df).select(F.col(ROW_ID).alias(row)).join(by_text.select(row), row, "left_anti") for df, row in zip((ledger, bank), PAIR)
    ]
    return (
        by_id.select(*PAIR, F.when(both, "id").alias("matched_by"), none)
        .unionByName(by_text.select(*PAIR, F.lit("description").alias("matched_by"), "score"))
        .unionByName(over[0].unionByName(over[1], allowMissingColumns=True).select(*PAIR, F.lit(None).cast("string").alias("matched_by"), none))
    )
