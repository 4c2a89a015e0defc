"""Runnable jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each reads ``ledger_entries``,
``bank_lines`` or ``upload_lines`` from ``tables_dir`` and runs one operator or plan over the
whole tables with its default parameters. Jobs that write outputs put them in a stable folder
under the shared checkpoint location (see ``ledgerscope.plans.outputs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import amounts, benford, duplicates, forest, fuzzy, mismatches, rebooked, reconcile as by_id, rollforward, settle
from ledgerscope.operators import report as rep
from ledgerscope.operators import validate
from ledgerscope.plans import audit, ingest, loading
from ledgerscope.plans.outputs import job_folder
from ledgerscope.sources import uploads
from ledgerscope.sources.tables import BANK_TABLE, LEDGER_TABLE, read_bank, read_ledger, read_table, read_uploads


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_ledger(spark, tables_dir), read_bank(spark, tables_dir)


# Validation


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.null_violations(*_inputs(spark, tables_dir))


def future_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.future_dates(*_inputs(spark, tables_dir))


def non_positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.non_positive_amounts(read_ledger(spark, tables_dir))


def malformed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.malformed_ids(*_inputs(spark, tables_dir))


def validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate.validation_counts(*_inputs(spark, tables_dir))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean ledger and bank tables and the quarantine table; return the quarantine."""
    ledger, bank = _inputs(spark, tables_dir)
    out = job_folder(spark, "quarantine_invalid_rows", tables_dir)
    validate.clean_rows(ledger, "ledger").write.mode("overwrite").parquet(f"{out}/clean_ledger")
    validate.clean_rows(bank, "bank").write.mode("overwrite").parquet(f"{out}/clean_bank")
    validate.quarantine_invalid_rows(ledger, bank).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# Reconciliation by ID


def match_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_id.match_by_id(*_inputs(spark, tables_dir))


def amount_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mismatches.amount_mismatches(*_inputs(spark, tables_dir))


def match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_id.match_counts(*_inputs(spark, tables_dir))


def match_counts_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_id.match_counts_as_written(*_inputs(spark, tables_dir))


def ledger_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_id.ledger_only(*_inputs(spark, tables_dir))


def bank_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_id.bank_only(*_inputs(spark, tables_dir))


def reconcile_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_id.reconcile_as_written(*_inputs(spark, tables_dir))


def unreconciled_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.unreconciled_exposure(spark, audit.one_sided(*_inputs(spark, tables_dir)))


# Description match


def date_window_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy.date_window_pairs(*_inputs(spark, tables_dir))


def fuzzy_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy.fuzzy_candidates(*_inputs(spark, tables_dir))


def approx_fuzzy_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy.approx_fuzzy_candidates(*_inputs(spark, tables_dir))


def fuzzy_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy.best_matches(*_inputs(spark, tables_dir))


def settle_one_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger line settled by at most one bank line, and what is left over on either side."""
    ledger, bank = _inputs(spark, tables_dir)
    return settle.settle_one_to_one(ledger, bank, fuzzy.fuzzy_candidates(ledger, bank))


def open_items_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreconciled items of each side month by month, from the tables with their load times."""
    return rollforward.open_items_rollforward(read_table(spark, tables_dir, LEDGER_TABLE), read_table(spark, tables_dir, BANK_TABLE))


def ledger_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank = _inputs(spark, tables_dir)
    return fuzzy.ledger_unmatched(ledger, fuzzy.rows_with_candidates(ledger, bank))


def bank_unmatched_idless(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank = _inputs(spark, tables_dir)
    return fuzzy.bank_unmatched_idless(bank, fuzzy.rows_with_candidates(ledger, bank))


def ledger_match_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank = _inputs(spark, tables_dir)
    return fuzzy.ledger_match_status(ledger, bank, fuzzy.rows_with_candidates(ledger, bank))


def bank_match_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank = _inputs(spark, tables_dir)
    return fuzzy.bank_match_status(ledger, bank, fuzzy.rows_with_candidates(ledger, bank))


def _with_candidates(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Inputs plus the description-match candidates, checkpointed once for the branches using them."""
    ledger, bank = _inputs(spark, tables_dir)
    return ledger, bank, audit.shared_candidates(ledger, bank)


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.reconcile(*_with_candidates(spark, tables_dir))


# Duplicates and amounts


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_rows(*_inputs(spark, tables_dir))


def duplicate_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicates.duplicate_findings(*_inputs(spark, tables_dir))


def double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebooked.double_bookings(*_inputs(spark, tables_dir))


def zero_bank_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amounts.zero_bank_amounts(read_bank(spark, tables_dir))


# Benford


def first_digit_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benford.first_digit_distribution(read_ledger(spark, tables_dir))


def benford_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benford.benford_test(read_ledger(spark, tables_dir))


def benford_finding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benford.benford_finding(read_ledger(spark, tables_dir))


def benford_finding_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return benford.benford_finding(read_ledger(spark, tables_dir), basis="proportions")


# Outlier scoring


def risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.risk_features(read_ledger(spark, tables_dir))


def risk_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest, store it with its score cut, and return the stored node table."""
    ledger = read_ledger(spark, tables_dir)
    path = job_folder(spark, "risk_model", tables_dir)
    forest.fit_and_save(ledger, path)
    return spark.read.parquet(path)


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.risk_scores(read_ledger(spark, tables_dir))


def high_risk_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.high_risk_transactions(read_ledger(spark, tables_dir))


def approx_high_risk_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forest.high_risk_transactions(read_ledger(spark, tables_dir), approximate=True)


# Report


def all_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.five_checks(*_with_candidates(spark, tables_dir))


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.audit_report(audit.five_checks(*_with_candidates(spark, tables_dir)))


def audit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings that are new, still open or resolved since the previous audit."""
    return audit.audit_changes(read_table(spark, tables_dir, LEDGER_TABLE), read_table(spark, tables_dir, BANK_TABLE))


def findings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.findings_summary(rep.audit_report(audit.five_checks(*_with_candidates(spark, tables_dir))))


def findings_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.findings_hierarchy(rep.audit_report(audit.five_checks(*_with_candidates(spark, tables_dir))))


def check_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_counts(*_with_candidates(spark, tables_dir))


def multi_type_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank, candidates = _with_candidates(spark, tables_dir)
    return rep.multi_type_transactions(
        audit.deterministic_findings(ledger, bank, candidates, include_benford=False)
    )


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank = _inputs(spark, tables_dir)
    report = rep.audit_report(audit.five_checks(ledger, bank, audit.shared_candidates(ledger, bank)))
    return audit.write_report(report, job_folder(spark, "write_report", tables_dir))


def generate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank = _inputs(spark, tables_dir)
    findings = audit.five_checks(ledger, bank, audit.shared_candidates(ledger, bank))
    return audit.generate_report(findings, job_folder(spark, "generate_report", tables_dir))


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank = _inputs(spark, tables_dir)
    return audit.run_audit(ledger, bank, job_folder(spark, "run_audit", tables_dir))


def audit_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, bank = _inputs(spark, tables_dir)
    return audit.audit_valid_rows(ledger, bank, job_folder(spark, "audit_valid_rows", tables_dir))


# Uploaded files


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.read_transactions(read_uploads(spark, tables_dir))


def schema_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.schema_violations(read_uploads(spark, tables_dir))


def load_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.load_data(read_uploads(spark, tables_dir))


def run_audit_from_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_folder(spark, "run_audit_from_uploads", tables_dir)
    return loading.run_audit_from_uploads(read_uploads(spark, tables_dir), out)


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = job_folder(spark, "ingest_uploads", tables_dir)
    return ingest.ingest_uploads(read_uploads(spark, tables_dir), state)
