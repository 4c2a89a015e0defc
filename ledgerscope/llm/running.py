"""Running sums over groups of any size."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, keys: list[str], part: str, order: list[Column | str], amounts: dict[str, Column]) -> DataFrame:
    """Add a column for each of amounts: its sum over all rows of the same keys up to each row.

    Rows stand by part, then by order. A window holds one part of one group, so part has to cut
    large groups into stretches that fit a task. Only their totals are summed by group. Keys and
    part must not be null. rows are read twice.
    """
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = {name: F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in amounts}
    offsets = (
        rows.groupBy(*keys, part).agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(*keys, part, *before.values())
        .where(reduce(or_, [F.col(f"_{name}") != 0 for name in amounts]))
    )
    summed = rows.withColumns({name: F.sum(amount).over(within) for name, amount in amounts.items()})
    total = [(F.col(name) + F.coalesce(F.col(f"_{name}"), F.lit(0))).alias(name) for name in amounts]
    return summed.join(offsets, [*keys, part], "left").select(*[c for c in rows.columns if c not in amounts], *total)
