"""The audit: validation gate, the five checks, the deduplicated report and its outputs.

The checks read the same two inputs and none reads another's output, so in Spark they are
branches of one union. Only the validation gate, the forest fit and the written outputs run
actions; the rows matched by description, used by two branches, are checkpointed
to the shared folder once so that both branches reuse them and a lost executor does not
recompute the match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators import amounts, benford, duplicates, forest, fuzzy, reconcile as by_id
from ledgerscope.operators import report as rep
from ledgerscope.operators import validate
from ledgerscope.operators.window_join import DEFAULT_ROWS_PER_SPLIT
from ledgerscope.plans.outputs import shared_folder
from ledgerscope.schema import DEFAULT_AS_OF, transactions
from ledgerscope.sources import report_csv

#: When the audit that ``audit_changes`` compares with was run, unless the caller says otherwise.
PREVIOUS_RUN = dt.datetime(2024, 7, 1)


def reconcile(
    ledger: DataFrame,
    bank: DataFrame,
    candidates: DataFrame | None = None,
    threshold: int = fuzzy.DEFAULT_THRESHOLD,
    days: int = fuzzy.DEFAULT_DAYS,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """All reconciliation findings: one-sided IDs and ID-less rows left unmatched."""
    if candidates is None:
        candidates = fuzzy.rows_with_candidates(ledger, bank, threshold, days, rows_per_split)
    return rep.all_findings(
        by_id.ledger_only(ledger, bank),
        by_id.bank_only(ledger, bank),
        fuzzy.ledger_unmatched(ledger, candidates),
        fuzzy.bank_unmatched_idless(bank, candidates),
    )


def deterministic_findings(
    ledger: DataFrame,
    bank: DataFrame,
    candidates: DataFrame | None = None,
    alpha: float = benford.DEFAULT_ALPHA,
    basis: str = "counts",
    include_benford: bool = True,
) -> DataFrame:
    """Findings of the rule-based checks: reconciliation, duplicates, zero amounts, Benford."""
    parts = [
        reconcile(ledger, bank, candidates),
        duplicates.duplicate_findings(ledger, bank),
        amounts.zero_bank_amounts(bank),
    ]
    if include_benford:
        parts.append(benford.benford_finding(ledger, alpha, basis))
    return rep.all_findings(*parts)


def five_checks(
    ledger: DataFrame,
    bank: DataFrame,
    candidates: DataFrame | None = None,
    alpha: float = benford.DEFAULT_ALPHA,
    basis: str = "counts",
    contamination: float = forest.DEFAULT_CONTAMINATION,
    seed: int = forest.DEFAULT_SEED,
) -> DataFrame:
    """Every check's findings, repeats kept: the input of the report."""
    return rep.all_findings(
        deterministic_findings(ledger, bank, candidates, alpha, basis),
        forest.high_risk_transactions(ledger, contamination, seed=seed),
    )


def shared_candidates(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    """IDs of rows with a candidate, written once to the checkpoint folder for several branches."""
    shared_folder(ledger.sparkSession)
    return fuzzy.rows_with_candidates(ledger, bank).checkpoint(eager=True)


def audit_changes(ledger: DataFrame, bank: DataFrame, previous_run: dt.datetime = PREVIOUS_RUN) -> DataFrame:
    """What changed since the audit of previous_run: new, open and resolved findings.

    The previous report is that of all rows with ``loaded_at`` before previous_run, computed anew, so
    no earlier output has to be kept. Both reports are written once to the checkpoint folder.
    """

    def report(*tables: DataFrame) -> DataFrame:
        return rep.audit_report(five_checks(*tables, shared_candidates(*tables))).checkpoint()

    earlier = [rows.filter(F.col("loaded_at") < F.lit(previous_run).cast("timestamp_ntz")) for rows in (ledger, bank)]
    return rep.report_changes(*[report(*[transactions(rows) for rows in tables]) for tables in (earlier, (ledger, bank))])


def write_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write the report CSV and the summary CSV beside it; return the report as read back."""
    report_path = f"{out_dir}/audit_report.csv"
    report_csv.write_csv(report, report_path)
    written = report_csv.read_report_csv(report.sparkSession, report_path)
    report_csv.write_csv(rep.findings_summary(written), f"{out_dir}/audit_summary.csv")
    return written


def generate_report(findings: DataFrame, out_dir: str) -> DataFrame:
    """Deduplicate findings into the report; write report, summary and hierarchy."""
    written = write_report(rep.audit_report(findings), out_dir)
    rep.findings_hierarchy(written).write.mode("overwrite").parquet(f"{out_dir}/audit_hierarchy")
    return written


def run_audit(
    ledger: DataFrame,
    bank: DataFrame,
    out_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    strict_ids: bool = False,
) -> DataFrame:
    """Validate both inputs, fail on blocking violations, else audit and write the report."""
    validate.raise_on_blocking(validate.validation_counts(ledger, bank, as_of, strict_ids))
    candidates = shared_candidates(ledger, bank)
    return generate_report(five_checks(ledger, bank, candidates), out_dir)


def audit_valid_rows(
    ledger: DataFrame,
    bank: DataFrame,
    out_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    strict_ids: bool = False,
) -> DataFrame:
    """Quarantine rows breaking a blocking rule, then audit only the clean rows.

    The clean tables and the quarantine table are written first and the checks read the
    written clean tables, so no check can see a quarantined row and lineage is cut.
    """
    spark = ledger.sparkSession
    validate.quarantine_invalid_rows(ledger, bank, as_of, strict_ids).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    validate.clean_rows(ledger, "ledger", as_of, strict_ids).write.mode("overwrite").parquet(f"{out_dir}/clean_ledger")
    validate.clean_rows(bank, "bank", as_of, strict_ids).write.mode("overwrite").parquet(f"{out_dir}/clean_bank")
    clean_ledger = spark.read.parquet(f"{out_dir}/clean_ledger")
    clean_bank = spark.read.parquet(f"{out_dir}/clean_bank")
    candidates = shared_candidates(clean_ledger, clean_bank)
    return generate_report(five_checks(clean_ledger, clean_bank, candidates), out_dir)


def check_counts(ledger: DataFrame, bank: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    findings = five_checks(ledger, bank, candidates)
    return rep.check_counts(ledger.sparkSession, findings, by_id.match_counts(ledger, bank))


def one_sided(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    return by_id.ledger_only(ledger, bank).unionByName(by_id.bank_only(ledger, bank))
