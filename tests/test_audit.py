"""Golden demo, forest properties, report shape, CSV round trip and the validation gate."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import benford, duplicates, forest, reconcile, report, validate
from ledgerscope.plans import audit, jobs
from ledgerscope.sources.tables import read_bank, read_ledger

TX_SCHEMA = "row_id bigint, Date timestamp_ntz, Amount double, Description string, Transaction_ID string"


def d(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture
def demo(spark):
    ledger = spark.createDataFrame(
        [
            (0, d("2023-01-01"), 100.0, "Sale", "TX1234567890"),
            (1, d("2023-01-02"), 200.0, "Refund", "TX1234567891"),
            (2, d("2023-01-03"), 300.0, "Sale", "TX1234567892"),
            (3, d("2023-01-03"), 300.0, "Sale", "TX1234567892"),
        ],
        TX_SCHEMA,
    )
    bank = spark.createDataFrame(
        [
            (10, d("2023-01-01"), 100.0, "Deposit", "TX1234567890"),
            (11, d("2023-01-02"), 200.0, "Withdrawal", "TX1234567891"),
            (12, d("2023-01-04"), -50.0, "Bank Fee", "TX1234567893"),
        ],
        TX_SCHEMA,
    )
    return ledger, bank


def out_folder():
    return tempfile.mkdtemp(prefix="ledgerscope-out-")


def test_null_ids_as_written(spark):
    ledger = spark.createDataFrame([(0, d("2023-01-01"), 1.0, "a", None), (1, d("2023-01-01"), 2.0, "b", None)], TX_SCHEMA)
    bank = spark.createDataFrame([(5, d("2023-01-01"), 1.0, "a", None)] * 1 + [(6, d("2023-01-01"), 1.0, "x", None), (7, d("2023-01-01"), 1.0, "y", None)], TX_SCHEMA)
    counts = {r["match_status"]: r["rows"] for r in reconcile.match_counts_as_written(ledger, bank).collect()}
    assert counts == {"both": 6, "left_only": 0, "right_only": 0}
    assert reconcile.reconcile_as_written(ledger, bank).count() == 0
    empty_bank = bank.filter("false")
    assert reconcile.reconcile_as_written(ledger, empty_bank).count() == 2
    counts = {r["match_status"]: r["rows"] for r in reconcile.match_counts(ledger, bank).collect()}
    assert counts == {"both": 0, "left_only": 0, "right_only": 0}


def test_repeated_ids_multiply(spark):
    ledger = spark.createDataFrame([(i, d("2023-01-01"), 1.0, "a", "TX0000000001") for i in range(2)], TX_SCHEMA)
    bank = spark.createDataFrame([(10 + i, d("2023-01-01"), 999.0, "b", "TX0000000001") for i in range(3)], TX_SCHEMA)
    assert reconcile.match_by_id(ledger, bank).count() == 6
    counts = {r["match_status"]: r["rows"] for r in reconcile.match_counts(ledger, bank).collect()}
    assert counts["both"] == 6


def test_benford_statistics(spark):
    def ledger_of(digits):
        return spark.createDataFrame(
            [(i, d("2023-01-01"), float(dg) * 10 ** (i % 3), "x", None) for i, dg in enumerate(digits)], TX_SCHEMA
        )

    uniform = [dg for dg in range(1, 10) for _ in range(10)]
    row = benford.benford_test(ledger_of(uniform)).first()
    assert row["n"] == 90
    assert abs(row["chi2_counts"] - 36.1528) < 1e-3 and abs(row["chi2_proportions"] - 0.4017) < 1e-3
    assert benford.benford_finding(ledger_of(uniform)).count() == 1
    assert benford.benford_finding(ledger_of(uniform), basis="proportions").count() == 0
    nines = ledger_of([9] * 30)
    assert abs(benford.benford_test(nines).first()["chi2_proportions"] - 20.854) < 1e-2
    assert benford.benford_finding(nines, basis="proportions").count() == 1
    assert benford.benford_test(ledger_of([9] * 29)).count() == 0
    note = benford.benford_finding(ledger_of(uniform)).first()["Notes"]
    assert note.endswith("(p=0.0000)")


def test_leading_digit_uses_shortest_form(spark):
    from ledgerscope.functions.digits import leading_digit

    values = [0.3, 0.05, 9.99, 12345678.9, 1e23, 4.9e-324, float("nan"), float("inf"), 0.0, -0.0, None, -7.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(leading_digit(F.col("x"))).collect()]
    assert got == [3, 5, 9, 1, 1, 5, None, None, None, None, None, 7]


def test_forest_flags_planted_outliers_and_ignores_partitioning(spark):
    rows = [(i, d("2023-03-01T10:00:00"), 100.0 + (i % 50), "normal", None) for i in range(2000)]
    rows += [(5000 + i, d("2023-03-01T03:00:00"), 1_000_000.0 * (i + 1), "outlier", None) for i in range(5)]
    ledger = spark.createDataFrame(rows, TX_SCHEMA)
    scores = {r["row_id"]: r["score"] for r in forest.risk_scores(ledger).collect()}
    assert all(0 < s < 1 for s in scores.values())
    top = sorted(scores, key=scores.get, reverse=True)[:5]
    assert set(top) == {5000 + i for i in range(5)}
    again = {r["row_id"]: r["score"] for r in forest.risk_scores(ledger.repartition(7).orderBy(F.rand(3))).collect()}
    assert again == scores
    flagged = forest.high_risk_transactions(ledger)
    n = flagged.count()
    assert 0 < n <= math.ceil(0.05 * len(rows))
    assert {r["Description"] for r in flagged.collect()} >= {"outlier"}


def test_forest_with_fewer_than_two_rows_flags_nothing(spark):
    one = spark.createDataFrame([(1, d("2023-01-01"), 5.0, "x", None)], TX_SCHEMA)
    assert forest.high_risk_transactions(one).count() == 0


def test_report_dedup_is_idempotent_and_summary_totals(spark, demo):
    ledger, bank = demo
    findings = audit.deterministic_findings(ledger, bank)
    rep1 = report.audit_report(findings)
    assert report.audit_report(rep1).count() == rep1.count()
    hier = report.findings_hierarchy(rep1.filter("false")).collect()
    assert len(hier) == 1 and hier[0]["level"] == 3 and hier[0]["Count"] == 0 and hier[0]["Total_Amount"] == 0.0


def test_gate_lists_every_blocking_rule(spark):
    ledger = spark.createDataFrame(
        [(1, d("2030-01-01"), -1.0, None, "tx1"), (2, d("2023-01-01"), float("inf"), "ok", "TX0000000001")], TX_SCHEMA
    )
    bank = spark.createDataFrame([(3, d("2023-01-01"), -5.0, "fee", None)], TX_SCHEMA)
    with pytest.raises(validate.AuditGateError) as err:
        audit.run_audit(ledger, bank, out_folder())
    listed = {(s, r) for s, r, _ in err.value.violations}
    assert listed == {("ledger", "future_date"), ("ledger", "non_positive_amount"), ("ledger", "null_value"), ("ledger", "infinite_amount")}
    counts = {(r["source"], r["rule"]): r["violations"] for r in validate.validation_counts(ledger, bank).collect()}
    assert len(counts) == 9 and counts[("ledger", "malformed_id")] == 1 and counts[("bank", "null_value")] == 0


def test_hot_id_match_is_exact_and_plans_no_full_outer_join(spark):
    """One ID on a third of both sides: m * n pairs, and only joins that skew handling can split."""
    hot = "TX9999999999"
    ledger = spark.createDataFrame(
        [(i, d("2024-01-01"), 1.0, "x", hot if i % 3 == 0 else f"TX{i:010d}") for i in range(1, 301)], TX_SCHEMA
    )
    bank = spark.createDataFrame(
        [(1000 + i, d("2024-01-01"), 1.0, "x", hot if i % 3 == 0 else f"TX{i + 500:010d}") for i in range(1, 301)],
        TX_SCHEMA,
    )
    matched = reconcile.match_by_id(ledger, bank)
    counts = {r["match_status"]: r["n"] for r in matched.groupBy("match_status").agg(F.count("*").alias("n")).collect()}
    assert counts == {"both": 100 * 100, "left_only": 200, "right_only": 200}
    assert {r["match_status"]: r["rows"] for r in reconcile.match_counts(ledger, bank).collect()} == counts
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan


def test_hot_ids_are_split_between_tasks(spark):
    """An ID on half of all ledger rows and many bank rows; the final plan deals it to several tasks."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    row = "id AS row_id", "timestamp_ntz'2023-01-01 00:00:00' AS Date", "CAST(id AS double) AS Amount", "sha2(string(id), 256) AS Description"
    ledger = spark.range(0, 40_000, 1, 8).selectExpr(*row, "IF(id % 2 = 0, 'hot', string(id)) AS Transaction_ID")
    bank = spark.range(0, 9_000, 1, 8).selectExpr(*row, "IF(id % 3 = 0, 'warm', string(id)) AS Transaction_ID")
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        found = reconcile.ledger_only(ledger, bank)
        assert len(found.collect()) == 40_000 - sum(1 for i in range(9_000) if i % 2 and i % 3)
        assert "skewed" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_duplicates_are_counted_without_sorting(spark, sf001):
    plan = duplicates.duplicate_findings(read_ledger(spark, sf001), read_bank(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_changes_between_two_audits(spark):
    """One finding is resolved by a late bank line, one stays open with null, NaN and -0.0, one is new."""
    schema = TX_SCHEMA + ", loaded_at timestamp_ntz"
    early, late = d("2024-01-05"), d("2024-08-01")
    ledger = spark.createDataFrame([
        (1, d("2024-01-01"), 10.0, "resolved", "TX1", early), (2, None, float("nan"), None, "TX2", early),
        (3, d("2024-07-01"), 30.0, "new", "TX3", late), (4, None, float("nan"), None, "TX2", late), (5, None, 0.0, "zero", "TX5", late), (6, None, -0.0, "zero", "TX5", early),
    ], schema)
    bank = spark.createDataFrame([(11, d("2024-01-01"), 10.0, "x", "TX1", late)], schema)
    changes = audit.audit_changes(ledger, bank, d("2024-07-01")).where("Type = 'Ledger Only'").collect()
    assert sorted((r["Transaction_ID"], r["status"]) for r in changes) == [("TX1", "resolved"), ("TX2", "open"), ("TX3", "new"), ("TX5", "open")]
    assert all(r["Severity"] == "High" and r["Notes"] for r in changes)


def test_changes_add_up_to_both_reports(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    status = {r["status"]: r["count"] for r in jobs.audit_changes(spark, tables).groupBy("status").count().collect()}
    assert status["new"] + status["open"] == jobs.audit_report(spark, tables).count()
