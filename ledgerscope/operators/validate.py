"""Validation rules for ledger and bank rows.

Rules, per row:
  null_value           Date, Amount or Description null (a NaN amount counts as null)
  future_date          Date later than the audit cut-off ``as_of``
  non_positive_amount  ledger only: Amount zero or below (-0.0 and -inf included)
  infinite_amount      Amount plus or minus infinity
  malformed_id         Transaction_ID present but not TX and ten ASCII digits
Every rule but malformed_id blocks a load; malformed_id blocks only with ``strict_ids``.
Counting all rules is one aggregate per source, a single scan with no shuffle of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.text import is_infinite, is_missing_amount, is_wellformed_id
from ledgerscope.schema import AMOUNT, DATE, DEFAULT_AS_OF, DESCRIPTION, ROW_ID, TRANSACTION_ID

RULES = ("null_value", "future_date", "non_positive_amount", "infinite_amount", "malformed_id")
LEDGER_RULES = RULES
BANK_RULES = ("null_value", "future_date", "infinite_amount", "malformed_id")


class AuditGateError(ValueError):
    """Raised when a blocking validation rule has violations; lists every violated rule."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        listing = ", ".join(f"{source}.{rule}={count}" for source, rule, count in violations)
        super().__init__(f"blocking validation rules violated: {listing}")


def rules_for(source: str) -> tuple[str, ...]:
    return LEDGER_RULES if source == "ledger" else BANK_RULES


def is_blocking(rule: str, strict_ids: bool = False) -> bool:
    return rule != "malformed_id" or strict_ids


def cut_off(as_of: dt.datetime) -> Column:
    """``as_of`` as a timestamp without zone, whatever the time zone of the session."""
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def rule_predicates(source: str, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, Column]:
    """Boolean column per rule applicable to ``source`` ('ledger' or 'bank'); never null."""
    amount = F.col(AMOUNT)
    preds = {
        "null_value": F.col(DATE).isNull() | is_missing_amount(amount) | F.col(DESCRIPTION).isNull(),
        "future_date": F.coalesce(F.col(DATE) > cut_off(as_of), F.lit(False)),
        "non_positive_amount": F.coalesce(
            ~is_missing_amount(amount) & (amount <= F.lit(0.0)), F.lit(False)
        ),
        "infinite_amount": F.coalesce(is_infinite(amount), F.lit(False)),
        "malformed_id": F.coalesce(
            F.col(TRANSACTION_ID).isNotNull() & ~is_wellformed_id(F.col(TRANSACTION_ID)), F.lit(False)
        ),
    }
    return {rule: preds[rule] for rule in rules_for(source)}


def null_violations(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """One row per row and column among Date, Amount, Description whose value is missing."""

    def of(df: DataFrame, source: str) -> DataFrame:
        missing = F.array_compact(
            F.array(
                F.when(F.col(DATE).isNull(), F.lit(DATE)),
                F.when(is_missing_amount(F.col(AMOUNT)), F.lit(AMOUNT)),
                F.when(F.col(DESCRIPTION).isNull(), F.lit(DESCRIPTION)),
            )
        )
        return df.select(F.lit(source).alias("source"), ROW_ID, F.explode(missing).alias("column_name"))

    return of(ledger, "ledger").unionByName(of(bank, "bank"))


def future_dates(ledger: DataFrame, bank: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows dated after ``as_of``; a Date equal to it passes and a null Date is not reported."""
    cut = cut_off(as_of)

    def of(df: DataFrame, source: str) -> DataFrame:
        return df.filter(F.col(DATE) > cut).select(F.lit(source).alias("source"), ROW_ID, DATE)

    return of(ledger, "ledger").unionByName(of(bank, "bank"))


def non_positive_amounts(ledger: DataFrame) -> DataFrame:
    """Ledger rows with Amount zero or below; null and NaN are missing values, not reported here."""
    amount = F.col(AMOUNT)
    return ledger.filter(~is_missing_amount(amount) & (amount <= F.lit(0.0))).select(ROW_ID, AMOUNT)


def malformed_ids(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """Rows whose ID is present but not exactly TX and ten ASCII digits (no trimming)."""

    def of(df: DataFrame, source: str) -> DataFrame:
        tid = F.col(TRANSACTION_ID)
        return df.filter(tid.isNotNull() & ~is_wellformed_id(tid)).select(
            F.lit(source).alias("source"), ROW_ID, TRANSACTION_ID
        )

    return of(ledger, "ledger").unionByName(of(bank, "bank"))


def _counts_of(df: DataFrame, source: str, as_of: dt.datetime, strict_ids: bool) -> DataFrame:
    preds = rule_predicates(source, as_of)
    counts = df.agg(*[F.count_if(p).alias(rule) for rule, p in preds.items()])
    long = counts.unpivot([], list(preds), "rule", "violations")
    blocking = F.col("rule") != F.lit("malformed_id") if not strict_ids else F.lit(True)
    return long.select(
        F.lit(source).alias("source"),
        "rule",
        F.col("violations").cast("long").alias("violations"),
        blocking.alias("blocking"),
    )


def validation_counts(
    ledger: DataFrame,
    bank: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    strict_ids: bool = False,
) -> DataFrame:
    """Rows breaking each rule per source (nine rows, zeros included) and whether it blocks."""
    return _counts_of(ledger, "ledger", as_of, strict_ids).unionByName(
        _counts_of(bank, "bank", as_of, strict_ids)
    )


def raise_on_blocking(counts: DataFrame) -> None:
    """Fail with every violated blocking rule and its count per source; counts are tiny."""
    violated = counts.filter(F.col("blocking") & (F.col("violations") > 0)).orderBy("source", "rule")
    rows = [(r["source"], r["rule"], int(r["violations"])) for r in violated.collect()]
    if rows:
        raise AuditGateError(rows)


def flag_rules(df: DataFrame, source: str, as_of: dt.datetime = DEFAULT_AS_OF, strict_ids: bool = False) -> DataFrame:
    """Add ``rules`` (sorted names of broken rules) and ``quarantined`` (a blocking one broken)."""
    preds = rule_predicates(source, as_of)
    broken = F.array_compact(F.array(*[F.when(p, F.lit(rule)) for rule, p in preds.items()]))
    blocking_rules = [r for r in preds if is_blocking(r, strict_ids)]
    quarantined = F.lit(False)
    for r in blocking_rules:
        quarantined = quarantined | preds[r]
    return df.withColumn("rules", F.array_sort(broken)).withColumn("quarantined", quarantined)


def quarantine_invalid_rows(
    ledger: DataFrame,
    bank: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    strict_ids: bool = False,
) -> DataFrame:
    """Rows breaking at least one rule, with the sorted rules and whether they are withheld."""

    def of(df: DataFrame, source: str) -> DataFrame:
        flagged = flag_rules(df, source, as_of, strict_ids)
        return flagged.filter(F.size("rules") > 0).select(
            F.lit(source).alias("source"), ROW_ID, "rules", "quarantined"
        )

    return of(ledger, "ledger").unionByName(of(bank, "bank"))


def clean_rows(df: DataFrame, source: str, as_of: dt.datetime = DEFAULT_AS_OF, strict_ids: bool = False) -> DataFrame:
    """Rows that break no blocking rule; the original columns only."""
    cols = df.columns
    return flag_rules(df, source, as_of, strict_ids).filter(~F.col("quarantined")).select(*cols)
