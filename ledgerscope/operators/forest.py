"""Isolation-forest outlier scoring of ledger rows over amount and hour of day.

Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008). Each of ``trees`` trees is grown on
m = min(sample, n) eligible rows, to depth ceil(log2(max(m, 2))). A node splits on a feature
that is not constant among its rows, at a threshold drawn uniformly between the feature's
minimum and maximum there; rows at or below the threshold go left. A leaf's path length is
its depth plus c(size), the expected depth of an unbuilt subtree. The score of a row is
2 ** (-mean path length / c(m)), in (0, 1); higher is more isolated.

Distributed plan:
  * sampling: one pass ranks eligible rows by an MD5 draw on row_id and keeps the
    trees * sample smallest (a bounded top-k, checkpointed; its size gives m, so the table
    is never counted); tree t takes ranks (t * m + j) mod pool for j < m, so results
    depend only on the seed and the row ids, never on partitioning or order;
  * fitting: ``groupBy("tree").applyInPandas`` grows the trees in parallel, one task per tree,
    each on at most ``sample`` rows; every split draw is an MD5 draw on (tree, node);
  * scoring: the model has at most trees * (2 ** (depth + 1) - 1) nodes, so it is collected
    once; the score is constant on cells of (hour, amount between consecutive thresholds),
    so the driver scores each cell once with vectorised numpy, and rows are scored in the
    JVM by bucketing the amount and joining the broadcast cell table; no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.hashing import uniform01, uniform01_py
from ledgerscope.session import ship_code
from ledgerscope.schema import AMOUNT, DATE, HIGH_RISK, ROW_ID, as_findings

DEFAULT_TREES = 100
DEFAULT_SAMPLE = 256
DEFAULT_SEED = 42
DEFAULT_CONTAMINATION = 0.05
SCORE_DIGITS = 9
EULER_GAMMA = 0.5772156649

NODE_SCHEMA = "tree int, node int, feature int, threshold double, value double"


def average_path_length(k: float) -> float:
    """c(k): c(0) = c(1) = 0, c(2) = 1, else 2 (ln(k - 1) + gamma) - 2 (k - 1) / k."""
    if k <= 1:
        return 0.0
    if k == 2:
        return 1.0
    return 2.0 * (math.log(k - 1.0) + EULER_GAMMA) - 2.0 * (k - 1.0) / k


def eligible(amount: Column, date: Column) -> Column:
    return (
        date.isNotNull()
        & amount.isNotNull()
        & ~F.isnan(amount)
        & ~amount.isin(float("inf"), float("-inf"))
    )


def risk_features(ledger: DataFrame) -> DataFrame:
    """Every ledger row with its unscaled features and whether the model scores it."""
    return ledger.select(
        ROW_ID,
        AMOUNT,
        F.hour(F.col(DATE)).cast("int").alias("Date_Hour"),
        F.coalesce(eligible(F.col(AMOUNT), F.col(DATE)), F.lit(False)).alias("eligible"),
    )


def _eligible_features(ledger: DataFrame) -> DataFrame:
    return (
        risk_features(ledger)
        .filter("eligible")
        .select(ROW_ID, F.col(AMOUNT).alias("x0"), F.col("Date_Hour").cast("double").alias("x1"))
    )


@dataclass(frozen=True)
class Forest:
    """A fitted forest: node arrays per tree and the constants needed to score."""

    feature: np.ndarray  # (trees, nodes) int: 0 amount, 1 hour, -1 leaf or unused
    threshold: np.ndarray  # (trees, nodes) float
    value: np.ndarray  # (trees, nodes) float: depth + c(size) at leaves
    depth: int
    sample_size: int

    @property
    def normaliser(self) -> float:
        return average_path_length(self.sample_size)

    @cached_property
    def cells(self) -> tuple[list[float], pa.Table]:
        """Bucket splits and cell scores, computed once per fitted forest (see ``score_cells``)."""
        return score_cells(self)


def _grow_tree(pdf: pd.DataFrame, seed: int, max_depth: int) -> pd.DataFrame:
    tree = int(pdf["tree"].iloc[0])
    x = pdf[["x0", "x1"]].to_numpy(dtype=float)
    out: list[tuple[int, int, int, float, float]] = []

    def grow(rows: np.ndarray, node: int, depth: int) -> None:
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = [f for f in range(2) if len(rows) > 1 and hi[f] > lo[f]]
        if depth >= max_depth or not varying:
            out.append((tree, node, -1, float("nan"), depth + average_path_length(len(rows))))
            return
        f = varying[min(int(uniform01_py(seed, f"feature:{tree}", node) * len(varying)), len(varying) - 1)]
        thr = lo[f] + uniform01_py(seed, f"threshold:{tree}", node) * (hi[f] - lo[f])
        if not thr < hi[f]:
            thr = lo[f]
        out.append((tree, node, f, float(thr), float("nan")))
        go_left = sub[:, f] <= thr
        grow(rows[go_left], 2 * node + 1, depth + 1)
        grow(rows[~go_left], 2 * node + 2, depth + 1)

    grow(np.arange(len(x)), 0, 0)
    return pd.DataFrame(out, columns=["tree", "node", "feature", "threshold", "value"])


def _smallest_draws(features: DataFrame, wanted: int) -> DataFrame:
    return features.orderBy("_u", ROW_ID).limit(wanted).checkpoint(eager=True)


def fit_forest(
    ledger: DataFrame,
    trees: int = DEFAULT_TREES,
    sample: int = DEFAULT_SAMPLE,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, int]:
    """Grow the forest; returns the node table and m, the per-tree sample size.

    The pool is the trees * sample eligible rows with the smallest draws, or every eligible
    row when there are fewer; either way it is the bounded top-k of one scan. It is
    checkpointed once and counted, which sizes m = min(sample, pool) without counting the
    table. The node table has at most trees * (2 ** (depth + 1) - 1) rows.
    """
    spark = ledger.sparkSession
    ship_code(spark)
    features = _eligible_features(ledger)
    features = features.withColumn("_u", uniform01(seed, "sample", F.col(ROW_ID)))
    wanted = trees * sample
    below = 2.0 * wanted / max(1, ledger.count())  # about twice as many rows as wanted, however many tasks
    drawn = _smallest_draws(features.filter(F.col("_u") < F.lit(below)), wanted)
    pool_size = drawn.count()
    if pool_size < wanted and below < 1:
        drawn = _smallest_draws(features, wanted)
        pool_size = drawn.count()
    m = min(sample, pool_size)
    if m == 0:
        return spark.createDataFrame([], NODE_SCHEMA), 0
    pool = drawn.withColumn("_rank", F.row_number().over(_rank_window()) - 1)
    slots = spark.range(trees * m).select(
        (F.col("id") / F.lit(m)).cast("int").alias("tree"), F.pmod(F.col("id"), F.lit(pool_size)).alias("_rank")
    )
    samples = slots.join(pool, "_rank").select("tree", "x0", "x1")
    max_depth = int(math.ceil(math.log2(max(m, 2))))
    nodes = samples.groupBy("tree").applyInPandas(
        lambda pdf: _grow_tree(pdf, seed, max_depth), schema=NODE_SCHEMA
    )
    return nodes, m


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy("_u", ROW_ID)


def collect_forest(nodes: DataFrame, sample_size: int) -> Forest:
    """Bring the bounded node table to the driver as dense per-tree arrays."""
    pdf = nodes.toPandas()
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))
    width = 2 ** (max_depth + 1) - 1
    n_trees = int(pdf["tree"].max()) + 1 if len(pdf) else 0
    feature = np.full((n_trees, width), -1, dtype=np.int64)
    threshold = np.zeros((n_trees, width))
    value = np.zeros((n_trees, width))
    if len(pdf):
        t = pdf["tree"].to_numpy()
        k = pdf["node"].to_numpy()
        feature[t, k] = pdf["feature"].to_numpy()
        threshold[t, k] = np.nan_to_num(pdf["threshold"].to_numpy())
        value[t, k] = np.nan_to_num(pdf["value"].to_numpy())
    return Forest(feature, threshold, value, max_depth, sample_size)


def _path_lengths(forest: Forest, amount: np.ndarray, hour: np.ndarray) -> np.ndarray:
    total = np.zeros(len(amount))
    for t in range(forest.feature.shape[0]):
        feat, thr, val = forest.feature[t], forest.threshold[t], forest.value[t]
        idx = np.zeros(len(amount), dtype=np.int64)
        for _ in range(forest.depth):
            f = feat[idx]
            x = np.where(f == 0, amount, hour)
            step = np.where(x <= thr[idx], 2 * idx + 1, 2 * idx + 2)
            idx = np.where(f >= 0, step, idx)
        total += val[idx]
    return total / max(forest.feature.shape[0], 1)


def path_scores(forest: Forest, amount: np.ndarray, hour: np.ndarray) -> np.ndarray:
    """Unrounded scores of feature points, walking every tree with vectorised numpy steps."""
    paths = _path_lengths(forest, amount.astype(float), hour.astype(float))
    norm = forest.normaliser
    return np.power(2.0, -paths / norm) if norm > 0 else np.full(len(paths), 0.5)


def _cell_path_lengths(forest: Forest, reps: np.ndarray, hours: np.ndarray) -> np.ndarray:
    """Mean path length of every (hour, amount cell) pair, shape (hours, cells).

    Each tree is walked only on its own cells (at most 2 ** depth amount intervals times the
    hours), and every global cell picks up its tree cell with a binary search, so the cost
    grows with trees * cells, not with trees * cells * depth. Trees are summed in order,
    exactly as ``_path_lengths`` sums them.
    """
    total = np.zeros((len(hours), len(reps)))
    for t in range(forest.feature.shape[0]):
        own = np.unique(forest.threshold[t][forest.feature[t] == 0])
        own_reps = np.concatenate([own, np.nextafter(own[-1:], np.inf)]) if len(own) else np.array([0.0])
        amount = np.tile(own_reps, len(hours))
        hour = np.repeat(hours, len(own_reps))
        single = Forest(forest.feature[t : t + 1], forest.threshold[t : t + 1], forest.value[t : t + 1], forest.depth, forest.sample_size)
        values = _path_lengths(single, amount, hour).reshape(len(hours), len(own_reps))
        total += values[:, np.searchsorted(own, reps, side="left")]
    return total / max(forest.feature.shape[0], 1)


def score_cells(forest: Forest) -> tuple[list[float], pa.Table]:
    """Amount bucket splits and the score of every (hour, amount bucket) cell.

    A row's path in every tree depends only on which side of each amount threshold its
    amount lies and on its hour, so the score is constant on the cells cut by the distinct
    amount thresholds, hour by hour. Bucket k holds amounts in (t[k-1], t[k]]: the splits sit
    just above each threshold, because rows equal to a threshold go left. The table has at
    most 24 * (trees * (2 ** depth - 1) + 1) rows, whatever the size of the data.
    """
    t = np.unique(forest.threshold[forest.feature == 0])
    above = np.nextafter(t, np.inf)
    splits = [float("-inf"), *above.tolist(), float("inf")]
    reps = np.concatenate([t, above[-1:]]) if len(t) else np.array([0.0])
    hours = np.arange(24, dtype=float)
    paths = _cell_path_lengths(forest, reps, hours).ravel()
    norm = forest.normaliser
    scores = np.power(2.0, -paths / norm) if norm > 0 else np.full(len(paths), 0.5)
    cells = pa.table(
        {
            "_hour": pa.array(np.repeat(hours, len(reps)).astype(np.int32)),
            "_bucket": pa.array(np.tile(np.arange(len(reps), dtype=float), len(hours))),
            "_score": pa.array(scores),
        }
    )
    return splits, cells


def score_rows(ledger: DataFrame, forest: Forest, keep: tuple[str, ...] = ()) -> DataFrame:
    """row_id, score (and ``keep`` columns) for every eligible ledger row, in the JVM.

    The amount is bucketed by binary search over the forest's amount thresholds, and the
    score is looked up in the cell table of ``score_cells``, broadcast: its size is bounded by
    the forest, not by the data. No row goes through Python and no shuffle is needed.
    """
    spark = ledger.sparkSession
    splits, cells = forest.cells
    rows = ledger.filter(eligible(F.col(AMOUNT), F.col(DATE))).select(
        ROW_ID,
        *keep,
        F.col(AMOUNT).alias("_amount"),
        F.hour(F.col(DATE)).cast("int").alias("_hour"),
    )
    if len(splits) > 2:
        rows = Bucketizer(splits=splits, inputCol="_amount", outputCol="_bucket").transform(rows)
    else:
        rows = rows.withColumn("_bucket", F.lit(0.0))
    table = spark.createDataFrame(cells)
    scored = rows.join(F.broadcast(table), ["_hour", "_bucket"], "inner")
    return scored.select(ROW_ID, *keep, F.round(F.col("_score"), SCORE_DIGITS).alias("score"))


def risk_scores(
    ledger: DataFrame,
    trees: int = DEFAULT_TREES,
    sample: int = DEFAULT_SAMPLE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    nodes, m = fit_forest(ledger, trees, sample, seed)
    if m == 0:
        return ledger.sparkSession.createDataFrame([], "row_id bigint, score double")
    return score_rows(ledger, collect_forest(nodes, m))


def score_cut(scores: DataFrame, contamination: float = DEFAULT_CONTAMINATION, approximate: bool = False) -> float | None:
    """The (1 - contamination) quantile of the scores with linear interpolation.

    The exact percentile keeps one counter per distinct score, which the forest bounds:
    scores are constant on the cells cut by at most trees * 255 thresholds per feature.
    With ``approximate`` a quantile sketch is used, with rank error at most n / 10000.
    """
    q = 1.0 - contamination
    if approximate:
        counted = scores.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("score", q, 10000).alias("cut"))
    else:
        per_score = scores.groupBy("score").agg(F.count(F.lit(1)).alias("rows"))
        counted = per_score.agg(F.sum("rows").alias("n"), F.percentile("score", q, F.col("rows")).alias("cut"))
    row = counted.first()
    if row is None or (row["n"] or 0) < 2:
        return None
    return float(row["cut"])


def high_risk_transactions(
    ledger: DataFrame,
    contamination: float = DEFAULT_CONTAMINATION,
    trees: int = DEFAULT_TREES,
    sample: int = DEFAULT_SAMPLE,
    seed: int = DEFAULT_SEED,
    approximate: bool = False,
) -> DataFrame:
    """'High Risk Transaction' findings: rows scoring strictly above the cut.

    Scores are computed twice, once to find the cut and once to flag rows; this avoids both a
    persisted copy and a shuffle of the ledger, and the score is deterministic.
    """
    nodes, m = fit_forest(ledger, trees, sample, seed)
    spark = ledger.sparkSession
    if m == 0:
        from ledgerscope.schema import empty_findings

        return empty_findings(spark)
    forest = collect_forest(nodes, m)
    cut = score_cut(score_rows(ledger, forest), contamination, approximate)
    if cut is None:
        from ledgerscope.schema import empty_findings

        return empty_findings(spark)
    keep = ("Transaction_ID", DATE, AMOUNT, "Description")
    flagged = score_rows(ledger, forest, keep).filter(F.col("score") > F.lit(cut))
    return as_findings(flagged, HIGH_RISK)


def save_forest(nodes: DataFrame, sample_size: int, cut: float | None, path: str) -> None:
    """Write the node table with its constants so a later job can score with the same trees."""
    (
        nodes.withColumn("sample_size", F.lit(sample_size))
        .withColumn("cut", F.lit(cut).cast("double"))
        .repartition(1)
        .write.mode("overwrite")
        .parquet(path)
    )


def load_forest(spark: SparkSession, path: str) -> tuple[Forest, float | None]:
    stored = spark.read.parquet(path)
    meta = stored.select("sample_size", "cut").first()
    if meta is None:
        raise ValueError(f"no fitted forest at {path}")
    forest = collect_forest(stored.select("tree", "node", "feature", "threshold", "value"), int(meta["sample_size"]))
    return forest, (None if meta["cut"] is None else float(meta["cut"]))


def fit_and_save(
    ledger: DataFrame,
    path: str,
    contamination: float = DEFAULT_CONTAMINATION,
    trees: int = DEFAULT_TREES,
    sample: int = DEFAULT_SAMPLE,
    seed: int = DEFAULT_SEED,
) -> None:
    """Fit once, compute the training score cut, and store both for later scoring jobs."""
    nodes, m = fit_forest(ledger, trees, sample, seed)
    cut = None
    if m > 0:
        cut = score_cut(score_rows(ledger, collect_forest(nodes, m)), contamination)
    save_forest(nodes, m, cut, path)
