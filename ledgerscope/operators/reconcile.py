"""Reconciliation by transaction ID.

IDs compare exactly: case, spaces and Unicode as stored. By default a null ID never matches;
null-ID rows are left to the description match (see ``ledgerscope.operators.fuzzy``).
The ``*_as_written`` variants treat all null IDs as one equal value, the way a plain
table merge on the ID column does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.schema import (
    AMOUNT,
    BANK_ONLY,
    DATE,
    DESCRIPTION,
    LEDGER_ONLY,
    ROW_ID,
    TRANSACTION_ID,
    as_findings,
)

MATCH_STATUSES = ("both", "left_only", "right_only")


def _with_id(df: DataFrame) -> DataFrame:
    return df.filter(F.col(TRANSACTION_ID).isNotNull())


_SIDE_TYPES = {ROW_ID: "bigint", DATE: "timestamp_ntz", AMOUNT: "double", DESCRIPTION: "string"}


def _absent_side(suffix: str) -> list:
    """Null columns standing for the side a one-sided row does not have."""
    return [F.lit(None).cast(t).alias(f"{c}_{suffix}") for c, t in _SIDE_TYPES.items()]


def _ids(df: DataFrame) -> DataFrame:
    """Non-null IDs of one side, repeats kept.

    Anti joins need no distinct IDs. Without that aggregation both sides are plain shuffles, which
    adaptive execution can split where one ID holds many rows.
    """
    return _with_id(df).select(TRANSACTION_ID)


def match_by_id(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Full outer match on the ID with both sides' columns and a match status.

    An ID on m ledger and n bank rows gives m * n 'both' rows; one-sided rows carry nulls for
    the other side. Only rows with a non-null ID take part. The full outer join is planned as
    an inner join plus two anti joins against the other side's IDs: adaptive execution can split a
    skewed key in inner and anti joins but not in a full outer join, so an ID holding a large
    share of the rows is spread over several tasks.
    """
    side_cols = tuple(_SIDE_TYPES)
    left = _with_id(ledger).select(
        TRANSACTION_ID, *[F.col(c).alias(f"{c}_ledger") for c in side_cols]
    )
    right = _with_id(bank).select(
        TRANSACTION_ID, *[F.col(c).alias(f"{c}_bank") for c in side_cols]
    )
    out = (TRANSACTION_ID, *[f"{c}_ledger" for c in side_cols], *[f"{c}_bank" for c in side_cols])
    both = left.join(right, TRANSACTION_ID, "inner").select(*out, F.lit("both").alias("match_status"))
    left_only = left.join(_ids(bank), TRANSACTION_ID, "left_anti").select(
        TRANSACTION_ID, *[f"{c}_ledger" for c in side_cols], *_absent_side("bank"), F.lit("left_only").alias("match_status")
    )
    right_only = right.join(_ids(ledger), TRANSACTION_ID, "left_anti").select(
        TRANSACTION_ID, *_absent_side("ledger"), *[f"{c}_bank" for c in side_cols], F.lit("right_only").alias("match_status")
    )
    return both.unionByName(left_only).unionByName(right_only)


def id_side_counts(ledger: DataFrame, bank: DataFrame, include_null: bool) -> DataFrame:
    """Rows per ID on each side, from one union and one partially aggregated shuffle.

    Only the ID column is shuffled, and each map task sends at most one row per ID, so a hot
    ID (or the null ID in the as-written mode) costs one row per task, not one per record.
    """
    l_ids = ledger.select(TRANSACTION_ID, F.lit(1).alias("_l"), F.lit(0).alias("_b"))
    b_ids = bank.select(TRANSACTION_ID, F.lit(0).alias("_l"), F.lit(1).alias("_b"))
    ids = l_ids.unionByName(b_ids)
    if not include_null:
        ids = ids.filter(F.col(TRANSACTION_ID).isNotNull())
    return ids.groupBy(TRANSACTION_ID).agg(
        F.sum("_l").cast("long").alias("n_ledger"), F.sum("_b").cast("long").alias("n_bank")
    )


def counts_to_statuses(per_id: DataFrame) -> DataFrame:
    totals = per_id.agg(
        F.coalesce(F.sum(F.col("n_ledger") * F.col("n_bank")), F.lit(0)).cast("long").alias("both"),
        F.coalesce(F.sum(F.when(F.col("n_bank") == 0, F.col("n_ledger"))), F.lit(0))
        .cast("long")
        .alias("left_only"),
        F.coalesce(F.sum(F.when(F.col("n_ledger") == 0, F.col("n_bank"))), F.lit(0))
        .cast("long")
        .alias("right_only"),
    )
    return totals.unpivot([], list(MATCH_STATUSES), "match_status", "rows")


def match_counts(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Matched pairs ('both', m * n per ID) and one-sided rows; null IDs are not counted."""
    return counts_to_statuses(id_side_counts(ledger, bank, include_null=False))


def match_counts_as_written(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """As ``match_counts``, with every null ID equal to every other null ID."""
    return counts_to_statuses(id_side_counts(ledger, bank, include_null=True))


def ledger_only(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """'Ledger Only' findings: ledger rows whose non-null ID is on no bank row."""
    rows = _with_id(ledger).join(_ids(bank), TRANSACTION_ID, "left_anti")
    return as_findings(rows, LEDGER_ONLY)


def bank_only(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """'Bank Only' findings: bank rows whose non-null ID is on no ledger row."""
    rows = _with_id(bank).join(_ids(ledger), TRANSACTION_ID, "left_anti")
    return as_findings(rows, BANK_ONLY)


def _null_id_rows_unmatched(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Null-ID rows of one side survive only when the other side has no null ID at all.

    Rather than shuffling every null-ID row to one join partition, the other side is reduced
    to at most one marker row, which is broadcast into an anti join without a condition.
    """
    marker = other.filter(F.col(TRANSACTION_ID).isNull()).select(F.lit(1).alias("_any")).limit(1)
    return rows.filter(F.col(TRANSACTION_ID).isNull()).join(F.broadcast(marker), how="left_anti")


def reconcile_as_written(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """One-sided findings with null IDs equal to each other and no description match."""
    ledger_rows = _with_id(ledger).join(_ids(bank), TRANSACTION_ID, "left_anti").unionByName(
        _null_id_rows_unmatched(ledger, bank)
    )
    bank_rows = _with_id(bank).join(_ids(ledger), TRANSACTION_ID, "left_anti").unionByName(
        _null_id_rows_unmatched(bank, ledger)
    )
    return as_findings(ledger_rows, LEDGER_ONLY).unionByName(as_findings(bank_rows, BANK_ONLY))
