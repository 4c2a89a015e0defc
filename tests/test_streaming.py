"""Streaming jobs fed in loaded_at order, in pieces and across restarts, equal the batch jobs.

The odd tables (nulls, repeated rows, repeated keys) are cut into pieces by loaded_at. Each
piece is appended to a table folder and the stream is started again from its checkpoint, so
every piece is a restart; rows whose counterpart arrives in a later piece exercise findings
that later rows contradict. The end state is compared with the batch job over whole tables.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerscope.operators import amounts, benford, duplicates, forest, fuzzy
from ledgerscope.operators import reconcile as by_id
from ledgerscope.operators import report as rep
from ledgerscope.operators import validate
from ledgerscope.plans import audit, ingest
from ledgerscope.sources.tables import read_bank, read_ledger, read_uploads, table_path
from ledgerscope.streaming import jobs as streams
from ledgerscope.streaming.runner import run_components, stream_table, transaction_stream
from ledgerscope.streaming.storage import MergeableTable, sum_by

PIECES = 3


def rows_key(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def pieces_of(df, order_col, pieces):
    """Split ``df`` into ``pieces`` frames along ``order_col`` (ties stay together)."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    cut = ranked.groupBy(order_col).agg(F.min("_piece").alias("_p"))
    tagged = df.join(cut, order_col)
    return [tagged.filter(F.col("_p") == i + 1).drop("_p") for i in range(pieces)]


@pytest.fixture(scope="module")
def fed(spark, odd):
    """A table folder that grows piece by piece, with the full stream state after each piece."""
    tables = tempfile.mkdtemp(prefix="ledgerscope-stream-tables-")
    ledger_pieces = pieces_of(spark.read.parquet(table_path(odd, "ledger_entries")), "loaded_at", PIECES)
    bank_pieces = pieces_of(spark.read.parquet(table_path(odd, "bank_lines")), "loaded_at", PIECES)
    state = streams.AuditState(tempfile.mkdtemp(prefix="ledgerscope-stream-state-"))
    checkpoint = tempfile.mkdtemp(prefix="ledgerscope-stream-ckpt-")
    parts = [state.validation, state.ids, state.one_sided, state.duplicates, state.digits, state.zeros, state.best_matches, state.matched_rows]
    for lp, bp in zip(ledger_pieces, bank_pieces):
        lp.write.mode("append").parquet(table_path(tables, "ledger_entries"))
        bp.write.mode("append").parquet(table_path(tables, "bank_lines"))
        run_components(transaction_stream(spark, tables, max_files_per_trigger=4), parts, checkpoint)
    # A run with nothing new must change nothing.
    run_components(transaction_stream(spark, tables), parts, checkpoint)
    return state, read_ledger(spark, odd), read_bank(spark, odd)


def test_validation_counts(spark, fed):
    state, ledger, bank = fed
    assert rows_key(state.validation.counts(spark)) == rows_key(validate.validation_counts(ledger, bank))


def test_match_counts(spark, fed):
    state, ledger, bank = fed
    assert rows_key(state.ids.match_counts(spark)) == rows_key(by_id.match_counts(ledger, bank))


def test_reconcile_by_id(spark, fed):
    state, ledger, bank = fed
    expected = by_id.ledger_only(ledger, bank).unionByName(by_id.bank_only(ledger, bank))
    assert rows_key(state.one_sided.findings(spark)) == rows_key(expected)


def test_duplicate_findings(spark, fed):
    state, ledger, bank = fed
    assert rows_key(state.duplicates.findings(spark)) == rows_key(duplicates.duplicate_findings(ledger, bank))


def test_zero_bank_amounts(spark, fed):
    state, _ledger, bank = fed
    assert rows_key(state.zeros.findings(spark)) == rows_key(amounts.zero_bank_amounts(bank))


def test_benford_test(spark, fed):
    state, ledger, _bank = fed
    got, expected = state.digits.test(spark).collect(), benford.benford_test(ledger).collect()
    assert len(got) == len(expected) == 1
    assert got[0]["n"] == expected[0]["n"]
    for c in ("chi2_counts", "p_counts", "chi2_proportions", "p_proportions"):
        assert got[0][c] == pytest.approx(expected[0][c], rel=1e-9, abs=1e-12)


def test_fuzzy_best_match(spark, fed):
    state, ledger, bank = fed
    expected = fuzzy.fuzzy_best_match(fuzzy.fuzzy_candidates(ledger, bank))
    assert rows_key(state.best_matches.current(spark)) == rows_key(expected)


def test_ledger_match_status(spark, fed):
    state, ledger, bank = fed
    expected = fuzzy.ledger_match_status(ledger, bank, fuzzy.fuzzy_candidates(ledger, bank))
    assert rows_key(state.ledger_match_status(spark)) == rows_key(expected)


def test_statuses_change_when_counterparts_arrive(spark, tmp_path):
    """Many equal rows a side form no pairs, and a late bank line settles rows of an earlier batch."""
    state = streams.AuditState(str(tmp_path / "state"))
    parts = [state.ids, state.one_sided, state.matched_rows, state.best_matches, state.status_table]
    rows = lambda first, n, id="NULL": spark.range(first, first + n).selectExpr(
        "id AS row_id", "timestamp_ntz'2023-05-10 10:00:00' AS Date", "9.5D AS Amount", "'Card settlement batch' AS Description", f"CAST({id} AS string) AS Transaction_ID"
    )
    ledger = rows(0, 30_000).union(rows(30_000, 1, "'TX0000000001'"))
    batches = [(ledger, rows(0, 0)), (rows(0, 0), rows(50_000, 30_000)), (rows(0, 0), rows(90_000, 1, "'TX0000000001'"))]
    expected = [{"unmatched": 30_000, "ledger_only": 1}, {"fuzzy_matched": 30_000, "ledger_only": 1}, {"fuzzy_matched": 30_000, "id_matched": 1}]
    for number, (batch, want) in enumerate(zip(batches, expected)):
        for part in parts:
            part.update(*batch, number)
        assert {r["status"]: r["count"] for r in state.status_table.current(spark).groupBy("status").count().collect()} == want
    assert state.best_matches.current(spark).where("row_id_bank = 50000 AND score = 100").count() == 30_000


def test_audit_findings(spark, fed):
    state, ledger, bank = fed
    expected = rep.audit_report(audit.deterministic_findings(ledger, bank))
    assert rows_key(state.findings(spark)) == rows_key(expected)


def test_replayed_batch_is_not_repeated(spark, sf0001):
    """A micro-batch run twice with the same id, as after a stop, counts its rows once."""
    ledger, bank = read_ledger(spark, sf0001), read_bank(spark, sf0001)
    state = streams.AuditState(tempfile.mkdtemp(prefix="ledgerscope-replay-"))
    for _ in range(2):
        for part in (state.ids, state.duplicates, state.zeros, state.digits):
            part.update(ledger, bank, 0)
    assert rows_key(state.ids.match_counts(spark)) == rows_key(by_id.match_counts(ledger, bank))
    assert rows_key(state.zeros.findings(spark)) == rows_key(amounts.zero_bank_amounts(bank))
    assert rows_key(state.duplicates.findings(spark)) == rows_key(duplicates.duplicate_findings(ledger, bank))


def test_one_sided_rows_pruned_at_snapshots(spark, odd):
    """Snapshots drop rows of matched IDs without changing the one-sided findings."""
    ledger, bank = read_ledger(spark, odd), read_bank(spark, odd)
    folder = tempfile.mkdtemp(prefix="ledgerscope-one-sided-")
    tally = streams.IdTally(f"{folder}/ids")
    one_sided = streams.OneSidedIds(f"{folder}/rows", tally, compact_every=2)
    for batch, (lp, bp) in enumerate(zip(pieces_of(ledger, "row_id", 5), pieces_of(bank, "row_id", 5))):
        one_sided.update(lp, bp, batch)  # before the tally: rows of uncounted IDs must survive
        tally.update(lp, bp, batch)
    assert os.path.isdir(os.path.join(folder, "rows", "snapshots", "3"))
    expected = by_id.ledger_only(ledger, bank).unionByName(by_id.bank_only(ledger, bank))
    assert rows_key(one_sided.findings(spark)) == rows_key(expected)


def test_mergeable_table_snapshots(spark):
    """Folding from a snapshot plus later partials equals folding every partial."""
    folder = tempfile.mkdtemp(prefix="ledgerscope-merge-")
    table = MergeableTable(folder, "k string, v bigint", sum_by(("k",), ("v",)), compact_every=2)
    expected = {}
    for batch in range(5):
        rows = [("a", batch), ("b", 1), (None, 2)] if batch % 2 else [("a", 10), ("c", batch)]
        for k, v in rows:
            expected[k] = expected.get(k, 0) + v
        table.add(spark.createDataFrame(rows, "k string, v bigint"), batch)
    assert os.path.isdir(os.path.join(folder, "snapshots", "3"))
    got = {r["k"]: r["v"] for r in table.current(spark).collect()}
    assert got == expected
    upto2 = {r["k"]: r["v"] for r in table.current(spark, upto=2).collect()}
    assert upto2 == {"a": 10 + 1 + 10, "b": 1, None: 2, "c": 0 + 2}


def test_ingest_stream_matches_batch(spark, odd):
    """Uploads arriving in pieces, each piece a restart, end like the one-off ingestion."""
    lines = read_uploads(spark, odd)
    tables = tempfile.mkdtemp(prefix="ledgerscope-upload-tables-")
    state_dir = tempfile.mkdtemp(prefix="ledgerscope-upload-state-")
    checkpoint = tempfile.mkdtemp(prefix="ledgerscope-upload-ckpt-")
    for piece in pieces_of(lines, "uploaded_at", PIECES):
        piece.write.mode("append").parquet(table_path(tables, "upload_lines"))
        stream = stream_table(spark, tables, "upload_lines").select("file_name", "uploaded_at", "line_no", "kind", "line")
        streams.ingest_stream(stream, state_dir, checkpoint)
    got = ingest.line_status(spark, state_dir)
    expected = ingest.ingest_uploads(lines, tempfile.mkdtemp(prefix="ledgerscope-upload-once-"))
    assert rows_key(got) == rows_key(expected)


def test_risk_stream_scores_like_batch(spark, sf0001):
    """Rows scored as they arrive get the scores of the batch scorer under the same forest."""
    ledger = read_ledger(spark, sf0001)
    model = tempfile.mkdtemp(prefix="ledgerscope-model-") + "/forest"
    forest.fit_and_save(ledger, model)
    trees, cut = forest.load_forest(spark, model)
    tables = tempfile.mkdtemp(prefix="ledgerscope-score-tables-")
    out = tempfile.mkdtemp(prefix="ledgerscope-scores-") + "/scores"
    checkpoint = tempfile.mkdtemp(prefix="ledgerscope-score-ckpt-")
    raw = spark.read.parquet(table_path(sf0001, "ledger_entries"))
    for piece in pieces_of(raw, "loaded_at", 2):
        piece.write.mode("append").parquet(table_path(tables, "ledger_entries"))
        stream = stream_table(spark, tables, "ledger_entries").select("row_id", "Date", "Amount", "Description", "Transaction_ID")
        streams.score_stream(stream, model, out, checkpoint)
    got = {r["row_id"]: (r["score"], r["high_risk"]) for r in spark.read.parquet(out).collect()}
    expected = {r["row_id"]: r["score"] for r in forest.score_rows(ledger, trees).collect()}
    assert set(got) == set(expected)
    assert all(got[k][0] == expected[k] and got[k][1] == (expected[k] > cut) for k in expected)


def test_findings_are_current_between_batches(spark, tmp_path):
    """A bank line withdraws a finding, a copy adds one, and only the last versions are kept."""
    schema = "row_id bigint, Date timestamp_ntz, Amount double, Description string, Transaction_ID string"
    day = dt.datetime(2024, 5, 1)
    state = streams.AuditState(str(tmp_path / "state"))
    parts = [*state.rule_checks, state.findings_table, state.summary_table]
    row = lambda i, amount, id: (i, day + dt.timedelta(days=i), amount, f"sale {i}", id)
    batches = [
        ([row(1, 10.0, "TX1"), row(2, 20.25, "TX2")], []),
        ([], [(11, day, 10.0, "sale", "TX1")]),
        ([(3, *row(2, 20.25, "TX2")[1:])], [(12, day, 0.0, "fee", "TX3")]),
    ]
    expected = [
        {("Ledger Only", "High", 2, 30.25)},
        {("Ledger Only", "High", 1, 20.25)},
        {("Ledger Only", "High", 1, 20.25), ("Duplicate in Ledger", "Medium", 1, 20.25), ("Bank Only", "High", 1, 0.0), ("Zero Bank Amount", "Low", 1, 0.0)},
    ]
    for number, (ledger, bank) in enumerate(batches):
        for part in parts:
            part.update(spark.createDataFrame(ledger, schema), spark.createDataFrame(bank, schema), number)
        assert {tuple(r) for r in state.summary_table.current(spark).collect()} == expected[number]
        assert state.findings_table.current(spark).count() == sum(n for _, _, n, _ in expected[number])
    assert sorted(p.name for p in (tmp_path / "state" / "findings").iterdir()) == ["1", "2"]
