"""Time-window (band) join of two tables, planned as a salted equi-join on day keys.

A bare range condition such as ``l.t >= r.t - 2 days AND l.t < r.t + 3 days`` has no equality
key, so Spark can only plan it as a nested loop. Here each left row is given the calendar days
its window can touch, the join runs on (day, salt) equality, and the exact interval test is
applied to the candidate pairs. Each pair is produced once, because a right row has one day.

Hot days are split on both sides, so that no two slices form more than about the square of
``rows_per_split`` pairs, 9 million by default. The rows of a day are cut into slices by a
hash of the row key; a left row is copied to every right slice of its day and a right row to every
left slice, so every (left slice, right slice) combination meets in exactly one task. A side with
few rows stays whole and only the other is cut. Ordinary days are not copied. The
per-day slice counts come from a small aggregate of the two pools; adaptive execution
broadcasts it when its measured size allows and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SPLIT = 3_000


def _day(ts_col: str) -> F.Column:
    return F.unix_date(F.to_date(F.col(ts_col)))


def _slice_rows(rows_per_split: int, others: str, most: int | None) -> F.Column:
    """Rows in a slice that meets one of the other side: more where that side has only few rows."""
    rows = F.floor(F.lit(rows_per_split * rows_per_split) / F.least(F.col(others), F.lit(rows_per_split)))
    return F.least(rows, F.lit(most)) if most else rows


SLICE = ["_probe_day", "_l_slice", "_r_slice"]


def band_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    before_days: int,
    after_days: int,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    equal: tuple[str, str] | None = None,
) -> DataFrame:
    """Pairs with ``right_time - before_days <= left_time < right_time + after_days``.

    Rows with a null time never pair. Columns of both inputs are kept; their names must not
    collide. The day probes of a left row cover the right days from day(left) - after_days to
    day(left) + before_days, which contain every right time the interval admits. With
    ``equal=(left_col, right_col)`` only pairs with equal, non-null values in those columns
    are produced, and hot groups are counted and sliced per (value, day).
    """
    l_sliced, r_sliced = band_slices(
        left, right, left_key=left_key, right_key=right_key, left_time=left_time, right_time=right_time,
        before_days=before_days, after_days=after_days, rows_per_split=rows_per_split, equal=equal,
    )
    eq = ["_eq"] if equal is not None else []
    # The window's bounds are computed once a row; adding an interval to a time takes longer than all else a pair needs.
    bounds = {
        "_from": F.col(right_time) - F.make_dt_interval(F.lit(before_days)),
        "_until": F.col(right_time) + F.make_dt_interval(F.lit(after_days)),
    }
    pairs = l_sliced.join(r_sliced.withColumns(bounds), [*eq, *SLICE], "inner")
    in_window = (F.col(left_time) >= F.col("_from")) & (F.col(left_time) < F.col("_until"))
    return pairs.filter(in_window).drop(*eq, *SLICE, *bounds)


def band_slices(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    before_days: int,
    after_days: int,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    equal: tuple[str, str] | None = None,
    most_rows: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both sides dealt into slices (the columns ``SLICE``), in which every pair of near days meets once.

    Each slice has one day of the right side, and rows of all days near it of the left. With ``most_rows``
    no slice holds many more rows than that of either side, for callers that keep slices in memory.
    """
    if rows_per_split < 1:
        raise ValueError("rows_per_split must be at least 1")
    eq: list[str] = []
    if equal is not None:
        left = left.filter(F.col(equal[0]).isNotNull()).withColumn("_eq", F.col(equal[0]))
        right = right.filter(F.col(equal[1]).isNotNull()).withColumn("_eq", F.col(equal[1]))
        eq = ["_eq"]
    l_rows = left.filter(F.col(left_time).isNotNull()).withColumn(
        "_probe_day",
        F.explode(
            F.sequence(_day(left_time) - F.lit(after_days), _day(left_time) + F.lit(before_days))
        ),
    )
    r_rows = right.filter(F.col(right_time).isNotNull()).withColumn("_probe_day", _day(right_time))

    l_stats = l_rows.groupBy(*eq, "_probe_day").agg(F.count(F.lit(1)).alias("_l_rows"))
    r_stats = r_rows.groupBy(*eq, "_probe_day").agg(F.count(F.lit(1)).alias("_r_rows"))
    slices = (
        l_stats.join(r_stats, [*eq, "_probe_day"], "inner")
        .select(
            *eq,
            "_probe_day",
            F.ceil(F.col("_l_rows") / _slice_rows(rows_per_split, "_r_rows", most_rows)).cast("int").alias("_l_slices"),
            F.ceil(F.col("_r_rows") / _slice_rows(rows_per_split, "_l_rows", most_rows)).cast("int").alias("_r_slices"),
        )
    )

    l_salted = (
        l_rows.join(slices, [*eq, "_probe_day"], "inner")
        .withColumn("_l_slice", F.pmod(F.xxhash64(F.col(left_key), F.col("_probe_day")), F.col("_l_slices")).cast("int"))
        .withColumn("_r_slice", F.explode(F.sequence(F.lit(0), F.col("_r_slices") - 1)))
        .drop("_l_slices", "_r_slices")
    )
    r_salted = (
        r_rows.join(slices, [*eq, "_probe_day"], "inner")
        .withColumn("_r_slice", F.pmod(F.xxhash64(F.col(right_key)), F.col("_r_slices")).cast("int"))
        .withColumn("_l_slice", F.explode(F.sequence(F.lit(0), F.col("_l_slices") - 1)))
        .drop("_l_slices", "_r_slices")
    )
    return l_salted, r_salted
