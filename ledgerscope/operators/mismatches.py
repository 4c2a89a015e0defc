"""Transactions that both sides know by ID, but with different amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.schema import AMOUNT, TRANSACTION_ID

HALF_A_CENT = 0.005


def _totals(rows: DataFrame, side: str) -> DataFrame:
    """Rows and absolute total per ID; missing amounts add nothing. One row per ID and task is shuffled."""
    amount = F.col(AMOUNT)
    return (
        rows.filter(F.col(TRANSACTION_ID).isNotNull())
        .groupBy(TRANSACTION_ID)
        .agg(
            F.count(F.lit(1)).alias(f"{side}_rows"),
            F.coalesce(F.sum(F.when(~F.isnan(amount), F.abs(amount))), F.lit(0.0)).alias(f"{side}_total"),
        )
    )


def amount_mismatches(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """IDs on both sides whose absolute totals differ by more than half a cent.

    Signs do not matter, nor how a total is split over rows. Two infinite totals agree.
    """
    both = _totals(ledger, "ledger").join(_totals(bank, "bank"), TRANSACTION_ID)
    differ = (F.col("ledger_total") != F.col("bank_total")) & (F.abs(F.col("ledger_total") - F.col("bank_total")) > F.lit(HALF_A_CENT))
    return both.filter(differ).select(TRANSACTION_ID, "ledger_rows", "bank_rows", "ledger_total", "bank_total")
