"""Benford's-law test of ledger amounts.

A row's digit is the first non-zero digit of |Amount| in its shortest decimal form; null,
NaN, infinite and zero amounts are not counted. All nine digit counts come from one global
aggregate of ``count_if`` columns, so the table is scanned once and only nine numbers per
task cross the network. The chi-square statistic is computed on counts; the share-based
statistic, which is the count statistic divided by n, is reported beside it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.digits import leading_digit
from ledgerscope.functions.stats import chi2_8df_upper_tail
from ledgerscope.schema import AMOUNT, BENFORD_ANOMALY, BENFORD_DESCRIPTION

DIGITS = tuple(range(1, 10))
DEFAULT_MIN_ROWS = 30
DEFAULT_ALPHA = 0.05


def expected_share(d: int) -> float:
    return math.log10(1.0 + 1.0 / d)


def digit_counts(ledger: DataFrame) -> DataFrame:
    """One row: n and c1 .. c9, the number of counted rows with each leading digit."""
    digit = leading_digit(F.col(AMOUNT))
    return ledger.select(digit.alias("digit")).agg(
        F.count("digit").alias("n"),
        *[F.count_if(F.col("digit") == F.lit(d)).alias(f"c{d}") for d in DIGITS],
    )


def first_digit_distribution(ledger: DataFrame) -> DataFrame:
    """Nine rows, digits 1 to 9: count, observed share (null if nothing counted), expected share."""
    counts = digit_counts(ledger)
    long = counts.unpivot(["n"], [f"c{d}" for d in DIGITS], "_digit_col", "count")
    digit = F.substring(F.col("_digit_col"), 2, 1).cast("int")
    return long.select(
        digit.alias("digit"),
        F.col("count").cast("long").alias("count"),
        F.when(F.col("n") > 0, F.col("count") / F.col("n")).alias("observed_share"),
        F.log10(F.lit(1.0) + F.lit(1.0) / digit).alias("expected_share"),
    )


def chi2_from_counts(counts: DataFrame) -> Column:
    n = F.col("n").cast("double")
    terms = [
        (F.col(f"c{d}") - n * F.lit(expected_share(d))) ** 2 / (n * F.lit(expected_share(d)))
        for d in DIGITS
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def benford_test_from_counts(counts: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    chi2 = chi2_from_counts(counts)
    return (
        counts.filter(F.col("n") >= F.lit(min_rows))
        .select(F.col("n").cast("long").alias("n"), chi2.alias("chi2_counts"))
        .withColumn("p_counts", chi2_8df_upper_tail(F.col("chi2_counts")))
        .withColumn("chi2_proportions", F.col("chi2_counts") / F.col("n"))
        .withColumn("p_proportions", chi2_8df_upper_tail(F.col("chi2_proportions")))
    )


def benford_test(ledger: DataFrame, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """Chi-square goodness of fit with 8 degrees of freedom; no row below ``min_rows``."""
    return benford_test_from_counts(digit_counts(ledger), min_rows)


def benford_finding_from_test(test: DataFrame, alpha: float = DEFAULT_ALPHA, basis: str = "counts") -> DataFrame:
    if basis not in ("counts", "proportions"):
        raise ValueError("basis must be 'counts' or 'proportions'")
    p = F.col(f"p_{basis}")
    type_, severity, note = BENFORD_ANOMALY
    return test.filter(p < F.lit(alpha)).select(
        F.lit(type_).alias("Type"),
        F.lit("N/A").alias("Transaction_ID"),
        F.lit(None).cast("timestamp_ntz").alias("Date"),
        F.lit(None).cast("double").alias("Amount"),
        F.lit(BENFORD_DESCRIPTION).alias("Description"),
        F.lit(severity).alias("Severity"),
        F.format_string(f"{note} (p=%.4f)", p).alias("Notes"),
    )


def benford_finding(
    ledger: DataFrame,
    alpha: float = DEFAULT_ALPHA,
    basis: str = "counts",
    min_rows: int = DEFAULT_MIN_ROWS,
) -> DataFrame:
    """One whole-ledger 'Benford Anomaly' finding when p on ``basis`` is below ``alpha``.

    ``basis='proportions'`` reproduces the original audit, which tested shares instead of
    counts and therefore almost never fires.
    """
    return benford_finding_from_test(benford_test(ledger, min_rows), alpha, basis)
