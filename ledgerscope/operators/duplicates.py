"""Potential duplicate transactions: rows of one table equal in Date, Amount and Description.

The ID is not part of the key. Equality is exact (Date to the microsecond, Description as
stored); nulls equal nulls, NaN equals NaN and 0.0 equals -0.0, which is how Spark compares
grouping and join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.schema import (
    AMOUNT,
    DATE,
    DESCRIPTION,
    DUPLICATE_IN_BANK,
    DUPLICATE_IN_LEDGER,
    DUPLICATE_KEY,
    ROW_ID,
    TRANSACTION_ID,
    as_findings,
)


def group_sizes(df: DataFrame) -> DataFrame:
    """Every (Date, Amount, Description) group with its size and the values of its lowest row_id.

    Count and min(struct) both aggregate partially before the shuffle, so even a key holding a
    large share of the table sends one row per map task. Both are also mergeable: sizes add
    and minimums take the minimum, so groups of separate batches fold into the groups of
    their union (see ``merge_group_sizes``).
    """
    first = F.struct(
        F.col(ROW_ID), F.col(TRANSACTION_ID), F.col(DATE), F.col(AMOUNT), F.col(DESCRIPTION)
    )
    return df.groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("group_size"), F.min(first).alias("_first")
    )


def merge_group_sizes(groups: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Fold group rows of several batches (``by`` names extra key columns such as a source)."""
    return groups.groupBy(*by, *DUPLICATE_KEY).agg(
        F.sum("group_size").cast("long").alias("group_size"), F.min("_first").alias("_first")
    )


def group_findings(groups: DataFrame, kind: tuple[str, str, str]) -> DataFrame:
    """One finding per group of two or more rows, with the values of its lowest row_id."""
    firsts = groups.filter(F.col("group_size") > 1).select(
        F.col("_first.Transaction_ID").alias(TRANSACTION_ID),
        F.col("_first.Date").alias(DATE),
        F.col("_first.Amount").alias(AMOUNT),
        F.col("_first.Description").alias(DESCRIPTION),
    )
    return as_findings(firsts, kind)


def _duplicate_groups(df: DataFrame) -> DataFrame:
    """Groups of two or more rows, with their size."""
    return df.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)


def duplicate_rows(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Every row of a duplicate group, per source, with its group size.

    The group sizes are joined back on the null-safe key. A very common key meets one group row
    on the other side, which adaptive skew handling splits across tasks.
    """

    def rows_of(df: DataFrame, source: str) -> DataFrame:
        groups = _duplicate_groups(df).select(*[F.col(c).alias(f"_g_{c}") for c in DUPLICATE_KEY], "group_size")
        cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in DUPLICATE_KEY]
        joined = df.select(ROW_ID, *DUPLICATE_KEY).join(groups, cond, "inner")
        return joined.select(F.lit(source).alias("source"), ROW_ID, F.col("group_size").cast("long"))

    return rows_of(ledger, "ledger").unionByName(rows_of(bank, "bank"))


def _first_rows(df: DataFrame) -> DataFrame:
    """The row of lowest row_id of every duplicate group.

    Counts and lowest row_ids are aggregated by hash. Only the groups found are joined back for
    the row's own values, where keeping those in the aggregate would sort the whole table.
    """
    groups = df.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("_rows"), F.min(ROW_ID).alias(ROW_ID))
    return df.join(groups.filter(F.col("_rows") > 1).select(ROW_ID), ROW_ID, "left_semi")


def duplicate_findings(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """One finding per duplicate group, carrying the values of the group's lowest row_id."""
    return as_findings(_first_rows(ledger), DUPLICATE_IN_LEDGER).unionByName(as_findings(_first_rows(bank), DUPLICATE_IN_BANK))
