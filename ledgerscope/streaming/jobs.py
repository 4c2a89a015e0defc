"""Streaming audit jobs: each keeps its tables current as ledger, bank or upload rows arrive.

Every job has two layers. The ``*_stream`` functions take a streaming DataFrame, a state
folder and a checkpoint and run the query; they are what a deployment schedules, with
``processing_time`` for an always-on query or without it to catch up and stop. The
``stream_*`` functions take (spark, tables_dir), stream the tables of that folder into a
stable folder under the shared checkpoint location, and return the job's current table; run
again, they resume from the checkpoint and process only files that are new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import forest, fuzzy
from ledgerscope.operators import report as rep
from ledgerscope.plans import ingest
from ledgerscope.plans.outputs import job_folder
from ledgerscope.schema import DEFAULT_AS_OF, ROW_ID, TRANSACTION_COLUMNS, TRANSACTION_ID
from ledgerscope.sources.files import exists
from ledgerscope.sources.tables import LEDGER_TABLE, UPLOAD_TABLE, read_ledger
from ledgerscope.streaming.runner import Component, run_components, run_stream, stream_table, transaction_stream
from ledgerscope.streaming.state import (
    BestMatches,
    DigitTally,
    DuplicateGroups,
    IdTally,
    MatchedRows,
    OneSidedIds,
    ValidationTally,
    ZeroAmounts,
)
from ledgerscope.streaming.storage import PublishedTable


class AuditState:
    """The state of the rule-based checks under one folder; jobs use the parts they need."""

    def __init__(self, folder: str):
        self.folder = folder
        self.validation = ValidationTally(f"{folder}/validation")
        self.ids = IdTally(f"{folder}/ids")
        self.one_sided = OneSidedIds(f"{folder}/one_sided", self.ids)
        self.duplicates = DuplicateGroups(f"{folder}/duplicates")
        self.digits = DigitTally(f"{folder}/digits")
        self.zeros = ZeroAmounts(f"{folder}/zeros")
        self.best_matches = BestMatches(f"{folder}/best_matches")
        self.matched_rows = MatchedRows(f"{folder}/matched_rows")
        self.duplicate_table = PublishedTable(f"{folder}/duplicate_findings", self.duplicates.findings)
        self.findings_table = PublishedTable(f"{folder}/findings", self.findings)
        self.status_table = PublishedTable(f"{folder}/ledger_status", self.ledger_match_status)
        self.summary_table = PublishedTable(f"{folder}/summary", lambda spark: rep.findings_summary(self.findings_table.current(spark)))

    @property
    def rule_checks(self) -> list[Component]:
        """What the findings of all rule-based checks are read off."""
        return [self.ids, self.one_sided, self.duplicates, self.digits, self.zeros, self.matched_rows]

    def reconcile_findings(self, spark: SparkSession) -> DataFrame:
        return self.one_sided.findings(spark).unionByName(self.matched_rows.unmatched_findings(spark))

    def ledger_match_status(self, spark: SparkSession) -> DataFrame:
        """How every ledger row seen so far reconciles: by ID, by description or not at all."""
        with_id = self.one_sided.rows.read(spark).filter("source = 'ledger'").select(ROW_ID, TRANSACTION_ID)
        rows = with_id.unionByName(self.matched_rows.rows(spark, "ledger").select(ROW_ID, TRANSACTION_ID))
        return fuzzy.ledger_match_status(rows, self.ids.per_id(spark).filter("n_bank > 0"), self.matched_rows.matched.current(spark).filter("row_id_ledger IS NOT NULL"))

    def findings(self, spark: SparkSession) -> DataFrame:
        """Deduplicated findings of reconciliation, duplicates, zero amounts and Benford."""
        return rep.audit_report(
            rep.all_findings(
                self.reconcile_findings(spark),
                self.duplicates.findings(spark),
                self.zeros.findings(spark),
                self.digits.findings(spark),
            )
        )


# Layout version of the state and checkpoint folders; a change of layout takes a new number,
# so a job never resumes from state written in another layout.
STATE_LAYOUT = "v3"

#: New files of each table that one micro-batch takes, so that the first doesn't hold a whole table.
FILES_PER_BATCH = 200


def _base(spark: SparkSession, job: str, tables_dir: str) -> str:
    return f"{job_folder(spark, job, tables_dir)}/{STATE_LAYOUT}"


def _folders(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    base = _base(spark, job, tables_dir)
    return f"{base}/state", f"{base}/checkpoint"


def _run(
    spark: SparkSession,
    tables_dir: str,
    job: str,
    pick,
    sources=("ledger", "bank"),
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> AuditState:
    state_dir, checkpoint = _folders(spark, job, tables_dir)
    state = AuditState(state_dir)
    stream = transaction_stream(spark, tables_dir, sources, max_files_per_trigger)
    run_components(stream, pick(state), checkpoint)
    return state


# Rule-based checks


def stream_validation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each validation rule per source, updated as rows arrive."""
    state = _run(spark, tables_dir, "stream_validation_counts", lambda s: [s.validation])
    return state.validation.counts(spark)


def stream_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID-matched pairs and one-sided rows, from per-ID row counts updated as rows arrive."""
    state = _run(spark, tables_dir, "stream_match_counts", lambda s: [s.ids])
    return state.ids.match_counts(spark)


def stream_reconcile_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Ledger Only' and 'Bank Only' findings of IDs still without a counterpart."""
    state = _run(spark, tables_dir, "stream_reconcile_by_id", lambda s: [s.ids, s.one_sided])
    return state.one_sided.findings(spark)


def stream_duplicate_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate findings per source, written anew after every batch as groups grow."""
    state = _run(spark, tables_dir, "stream_duplicate_findings", lambda s: [s.duplicates, s.duplicate_table])
    return state.duplicate_table.current(spark)


def stream_zero_bank_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-amount findings appended as bank lines arrive."""
    state = _run(spark, tables_dir, "stream_zero_bank_amounts", lambda s: [s.zeros], sources=("bank",))
    return state.zeros.findings(spark)


def stream_benford_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Benford test over the leading-digit counts of every ledger row seen so far."""
    state = _run(spark, tables_dir, "stream_benford_test", lambda s: [s.digits], sources=("ledger",))
    return state.digits.test(spark)


def stream_fuzzy_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best similar bank row per ID-less ledger row, revised when a better one arrives."""
    state = _run(spark, tables_dir, "stream_fuzzy_best_match", lambda s: [s.best_matches])
    return state.best_matches.current(spark)


def stream_ledger_match_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reconciliation status of every ledger row, written anew after every batch.

    A status changes when a counterpart arrives, from ledger_only to id_matched or from unmatched to fuzzy_matched.
    """
    state = _run(spark, tables_dir, "stream_ledger_match_status", lambda s: [s.ids, s.one_sided, s.matched_rows, s.status_table])
    return state.status_table.current(spark)


def stream_audit_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated findings of the rule-based checks, kept current as rows arrive.

    The table is written anew after every batch. Findings that later rows contradict are gone from it.
    """
    state = _run(spark, tables_dir, "stream_audit_findings", lambda s: [*s.rule_checks, s.findings_table])
    return state.findings_table.current(spark)


def stream_findings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and absolute totals of the streamed findings per type and severity.

    Both the findings and their summary are written anew after every batch, so withdrawn findings
    no longer count, and a type without findings disappears.
    """
    state = _run(spark, tables_dir, "stream_findings_summary", lambda s: [*s.rule_checks, s.findings_table, s.summary_table])
    return state.summary_table.current(spark)


# Uploads


def ingest_stream(
    lines: DataFrame,
    state_dir: str,
    checkpoint: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    processing_time: str | None = None,
):
    """Run the upload ingestion on every micro-batch of ``lines``, the batch id as batch number.

    The batch writer replaces its own partitions before committing its manifest entry, so a
    replayed micro-batch overwrites the stopped attempt and a re-sent file supersedes the rows
    of its earlier upload when read.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest.write_batch(batch, state_dir, batch_id, as_of)

    return run_stream(lines, process, checkpoint, processing_time)


def stream_ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every data line of the latest uploads, ingested as upload lines arrive."""
    state_dir, checkpoint = _folders(spark, "stream_ingest_uploads", tables_dir)
    lines = stream_table(spark, tables_dir, UPLOAD_TABLE).select(
        "file_name", "uploaded_at", "line_no", "kind", "line"
    )
    ingest_stream(lines, state_dir, checkpoint)
    return ingest.line_status(spark, state_dir)


# Outlier scoring


def score_stream(
    ledger: DataFrame,
    model_path: str,
    out_dir: str,
    checkpoint: str,
    processing_time: str | None = None,
):
    """Score arriving ledger rows with the forest stored at ``model_path`` into ``out_dir``.

    Scoring is a per-row map in the JVM: the amount is bucketed between the stored trees'
    thresholds and the score read from the broadcast cell table (bounded by the model).
    Rows are written by the file sink, whose log makes each row appear once even across
    restarts. ``high_risk`` compares the score with the cut stored with the model.
    """
    spark = ledger.sparkSession
    model, cut = forest.load_forest(spark, model_path)
    scored = forest.score_rows(ledger, model, keep=TRANSACTION_COLUMNS)
    flagged = scored.withColumn(
        "high_risk", F.coalesce(F.col("score") > F.lit(cut), F.lit(False)) if cut is not None else F.lit(False)
    )
    writer = (
        flagged.select(ROW_ID, *TRANSACTION_COLUMNS, "score", "high_risk")
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def stream_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and high-risk flags of arriving ledger rows under a previously fitted forest.

    The forest is the one ``risk_model_fit`` stores for the same tables; it is fitted and
    stored first when no model exists yet.
    """
    model_path = job_folder(spark, "risk_model", tables_dir)
    if not exists(spark, f"{model_path}/_SUCCESS"):
        forest.fit_and_save(read_ledger(spark, tables_dir), model_path)
    base = _base(spark, "stream_risk_scores", tables_dir)
    ledger = stream_table(spark, tables_dir, LEDGER_TABLE).select(ROW_ID, *TRANSACTION_COLUMNS)
    score_stream(ledger, model_path, f"{base}/scores", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/scores")
