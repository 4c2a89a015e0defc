"""Scoring by cell table equals walking every tree for every row, on the odd tables."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerscope.operators import forest
from ledgerscope.sources.tables import read_ledger


def test_cell_scores_equal_tree_walks(spark, odd):
    ledger = read_ledger(spark, odd)
    nodes, m = forest.fit_forest(ledger)
    model = forest.collect_forest(nodes, m)
    got = {r["row_id"]: r["score"] for r in forest.score_rows(ledger, model).collect()}
    rows = (
        ledger.filter(forest.eligible(F.col("Amount"), F.col("Date")))
        .select("row_id", "Amount", F.hour("Date").alias("hour"))
        .toPandas()
    )
    walked = forest.path_scores(model, rows["Amount"].to_numpy(), rows["hour"].to_numpy())
    expected = {
        rid: float(Decimal(repr(float(s))).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP))
        for rid, s in zip(rows["row_id"], walked)
    }
    assert got == expected


def test_rows_on_a_threshold_go_left(spark):
    """A row whose amount equals a split threshold scores like the cell below the split."""
    nodes = spark.createDataFrame(
        [(0, 0, 0, 10.0, float("nan")), (0, 1, -1, float("nan"), 1.0), (0, 2, -1, float("nan"), 3.0)],
        forest.NODE_SCHEMA,
    )
    model = forest.collect_forest(nodes, 4)
    ledger = spark.createDataFrame(
        [(1, 9.5), (2, 10.0), (3, 10.000000001), (4, -3.0)], "row_id bigint, Amount double"
    ).withColumn("Date", F.lit("2024-01-01 05:00:00").cast("timestamp_ntz"))
    got = {r["row_id"]: r["score"] for r in forest.score_rows(ledger, model).collect()}
    assert got[1] == got[2] == got[4] > got[3]
