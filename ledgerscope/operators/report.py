"""Findings report: union, deduplication, summary, hierarchy and counters.

Amounts are totalled as absolute values over rows whose amount is neither null nor NaN. All
terms have one sign, so totals agree to far more than 9 digits in whichever order partitions are
combined; an infinite amount makes the total infinite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.schema import (
    BANK_ONLY,
    BENFORD_ANOMALY,
    DUPLICATE_IN_BANK,
    DUPLICATE_IN_LEDGER,
    FINDINGS_COLUMNS,
    HIGH_RISK,
    LEDGER_ONLY,
    LEDGER_UNMATCHED,
    REPORT_KEY,
    ZERO_BANK_AMOUNT,
)

CHECKS = ("matched_pairs", "reconciliation", "duplicates", "zero_amounts", "benford", "high_risk")
CHECK_OF_TYPE = {
    LEDGER_ONLY[0]: "reconciliation",
    BANK_ONLY[0]: "reconciliation",
    LEDGER_UNMATCHED[0]: "reconciliation",
    DUPLICATE_IN_LEDGER[0]: "duplicates",
    DUPLICATE_IN_BANK[0]: "duplicates",
    ZERO_BANK_AMOUNT[0]: "zero_amounts",
    BENFORD_ANOMALY[0]: "benford",
    HIGH_RISK[0]: "high_risk",
}


def all_findings(*frames: DataFrame) -> DataFrame:
    """Multiset union of findings frames, repeats kept, in report column order."""
    return reduce(lambda a, b: a.unionByName(b), [f.select(*FINDINGS_COLUMNS) for f in frames])


def audit_report(findings: DataFrame) -> DataFrame:
    """One row per distinct (Type, Transaction_ID, Date, Amount, Description).

    Spark's grouping compares nulls as equal, NaN as equal and 0.0 as equal to -0.0. Severity
    and Notes follow from the key within a run, so whole rows can be compared, which hashes
    where comparing by key would sort.
    """
    return findings.select(*FINDINGS_COLUMNS).distinct()


def report_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Findings of either report with a status: new, open (in both) or resolved (only in the previous).

    Findings are the same if all columns of REPORT_KEY are equal, nulls included. Severity and
    Notes are those of the current report where it has the finding. Both reports are read twice.
    """
    def keys(report: DataFrame) -> DataFrame:
        return report.select(*[F.col(c).alias(f"_{c}") for c in REPORT_KEY], F.lit(True).alias("_known"))

    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REPORT_KEY]
    status = F.when(F.col("_known"), "open").otherwise("new").alias("status")
    now = current.join(keys(previous), same, "left").select(*FINDINGS_COLUMNS, status)
    gone = previous.join(keys(current), same, "left_anti").select(*FINDINGS_COLUMNS, F.lit("resolved").alias("status"))
    return now.unionByName(gone)


def _abs_total(amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(~F.isnan(amount), F.abs(amount))), F.lit(0.0))


def findings_summary(report: DataFrame) -> DataFrame:
    """Count and absolute amount total, rounded half to even to cents, per (Type, Severity)."""
    total = _abs_total(F.col("Amount"))
    rounded = F.when(total < F.lit(1e15), F.bround(total, 2)).otherwise(total)  # no cents beyond
    return report.groupBy("Type", "Severity").agg(F.count(F.lit(1)).alias("Count"), rounded.alias("Total_Amount"))


def findings_hierarchy(report: DataFrame) -> DataFrame:
    """Subtotals at four levels: (Type, Severity, Description), (Type, Severity), Type, total.

    One rollup gives all levels. A row that counts as none joins the report first, so that an
    empty report has its grand total too. Totals are unrounded.
    """
    keys = ("Type", "Severity", "Description")
    nothing = report.sparkSession.range(1).select(
        *[F.lit(None).cast("string").alias(k) for k in keys], F.lit(None).cast("double").alias("Amount"), F.lit(0).alias("_n")
    )
    levels = (
        report.select(*keys, "Amount", F.lit(1).alias("_n")).unionByName(nothing)
        .rollup(*keys)
        .agg(F.grouping_id().alias("_gid"), F.sum("_n").cast("long").alias("Count"), _abs_total(F.col("Amount")).alias("Total_Amount"))
        .withColumn("level", F.bit_count(F.col("_gid")).cast("int"))
    )
    return levels.filter((F.col("Count") > 0) | (F.col("level") == 3)).select(*keys, "level", "Count", "Total_Amount")


def check_counts(spark: SparkSession, findings: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Six counters: matched ID pairs and each check's findings before deduplication."""
    mapping = F.create_map(*[x for t, c in CHECK_OF_TYPE.items() for x in (F.lit(t), F.lit(c))])
    per_check = findings.select(mapping[F.col("Type")].alias("check")).groupBy("check").agg(
        F.count(F.lit(1)).alias("count")
    )
    pairs = match_counts.filter(F.col("match_status") == "both").select(
        F.lit("matched_pairs").alias("check"), F.col("rows").alias("count")
    )
    names = spark.createDataFrame([(c,) for c in CHECKS], "check string")
    return names.join(F.broadcast(per_check.unionByName(pairs)), "check", "left").select(
        "check", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def multi_type_transactions(findings: DataFrame) -> DataFrame:
    """IDs reported under two or more finding types, after report deduplication.

    The per-ID set of types holds at most the eight finding types, however hot the ID.
    """
    report = audit_report(findings).filter(F.col("Transaction_ID").isNotNull())
    per_id = report.groupBy("Transaction_ID").agg(
        F.array_sort(F.collect_set("Type")).alias("types"), F.count(F.lit(1)).alias("findings")
    )
    return per_id.select(
        "Transaction_ID", "types", F.size("types").cast("int").alias("n_types"), F.col("findings").cast("long")
    ).filter(F.col("n_types") >= 2)


def unreconciled_exposure(spark: SparkSession, one_sided: DataFrame) -> DataFrame:
    """Distinct one-sided ID findings and their absolute total, for both sides, always two rows."""
    summary = findings_summary(audit_report(one_sided))
    sides = spark.createDataFrame([(LEDGER_ONLY[0], "High"), (BANK_ONLY[0], "High")], "Type string, Severity string")
    return sides.join(F.broadcast(summary), ["Type", "Severity"], "left").select(
        "Type",
        "Severity",
        F.coalesce(F.col("Count"), F.lit(0)).cast("long").alias("Count"),
        F.coalesce(F.col("Total_Amount"), F.lit(0.0)).alias("Total_Amount"),
    )
