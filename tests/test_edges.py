"""Edge values of validation, totals and the load gate."""

import datetime as dt

import pytest

from ledgerscope.operators import report, validate
from ledgerscope.operators.validate import AuditGateError
from ledgerscope.plans.outputs import job_folder
from ledgerscope.schema import FINDINGS_SCHEMA

ROWS = "row_id long, Date timestamp_ntz, Amount double, Description string, Transaction_ID string"
LINES = "file_name string, kind string, uploaded_at timestamp_ntz, line_no int, line string"


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_cut_off_is_the_same_in_every_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(i, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=s), 1.0, "d", None) for i, s in enumerate((-3600, 0, 1))]
        ledger = spark.createDataFrame(rows, ROWS)
        assert [r["row_id"] for r in validate.future_dates(ledger, ledger.limit(0)).collect()] == [2]
        counts = validate.validation_counts(ledger, ledger.limit(0)).where("rule = 'future_date'").collect()
        assert {r["source"]: r["violations"] for r in counts} == {"ledger": 1, "bank": 0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def findings(spark, amounts):
    return spark.createDataFrame([("T", str(i), None, a, "d", "High", "n") for i, a in enumerate(amounts)], FINDINGS_SCHEMA)


def test_totals_of_very_small_and_very_large_amounts(spark):
    levels = {r["level"]: r for r in report.findings_hierarchy(findings(spark, [1e-7, -1e-7, None, float("nan")])).collect()}
    assert levels[3]["Count"] == 4 and levels[3]["Total_Amount"] == pytest.approx(2e-7)
    large = findings(spark, [1e33, 1.0]).repartition(2)
    assert [r["Total_Amount"] for r in report.findings_summary(large).collect()] == [pytest.approx(1e33)]


def test_hierarchy_of_an_empty_report_is_its_grand_total(spark):
    assert [tuple(r) for r in report.findings_hierarchy(findings(spark, [1.0]).limit(0)).collect()] == [(None, None, None, 3, 0, 0.0)]


# The upload lines below are made up for these tests.
GOOD = ["Amount,Date,Transaction_ID,Description", '1234.50,2024-03-04 10:00:59,TX0000000001,"Rent, March"', "5,04/05/2024,,Fee"]


def upload(name, kind, lines):
    return [(name, kind, dt.datetime(2024, 6, 1), i + 1, line) for i, line in enumerate(lines)]


def test_job_folder_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    here = job_folder(spark, "job", "file:///data/tables")
    monkeypatch.chdir(tmp_path)
    assert job_folder(spark, "job", "file:///data/tables") == here


def test_transactions_of_several_finding_types(spark):
    row = lambda kind, id, text="x": (kind, id, None, 1.0, text, "High", "n")
    findings = spark.createDataFrame([row("Ledger Only", "TX1"), row("Ledger Only", "TX1"), row("Duplicate in Ledger", "TX1"), row("Bank Only", "TX2"), row("Bank Only", "TX2", "y"), row("Bank Only", None), row("Ledger Unmatched", None)], FINDINGS_SCHEMA)
    assert [tuple(r) for r in report.multi_type_transactions(findings).collect()] == [("TX1", ["Duplicate in Ledger", "Ledger Only"], 2, 2)]
