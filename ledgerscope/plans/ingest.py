"""Incremental, restart-safe ingestion of uploaded files into typed tables with a quarantine.

State folder layout (all Parquet):
  lines/table=<ledger|bank|quarantine>/batch=<n>/   typed lines with their broken rules
  manifest/batch=<n>/                                uploads committed by batch n

A batch writes its lines first, replacing its own partitions (dynamic partition overwrite,
so a retried batch replaces what a stopped attempt left), and then its manifest partition.
Readers see only batches present in the manifest, and of each file only its latest committed
upload, so a re-sent file replaces the rows of its earlier upload and a stop at any point
neither loses nor repeats rows. Batch numbers advance only after a commit. The same batch
writer serves the one-off job and the streaming job, where the batch is the micro-batch id.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.plans.loading import checked_lines
from ledgerscope.schema import DEFAULT_AS_OF, TRANSACTION_COLUMNS
from ledgerscope.sources.files import exists
from ledgerscope.sources.uploads import UPLOAD_KEY

LINES_SCHEMA = (
    "file_name string, uploaded_at timestamp_ntz, line_no int, kind string, Date timestamp_ntz, "
    "Amount double, Description string, Transaction_ID string, reasons array<string>, "
    "table string, batch bigint"
)
MANIFEST_SCHEMA = "file_name string, uploaded_at timestamp_ntz, batch bigint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def manifest(spark: SparkSession, state_dir: str) -> DataFrame:
    return _read(spark, os.path.join(state_dir, "manifest"), MANIFEST_SCHEMA)


def write_batch(lines: DataFrame, state_dir: str, batch: int, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Parse, check and write the lines of whole uploads as batch ``batch``, then commit it."""
    checked = checked_lines(lines, as_of)
    table = F.when(F.col("quarantined"), F.lit("quarantine")).otherwise(F.col("kind"))
    out = checked.select(
        *UPLOAD_KEY, "line_no", "kind", *TRANSACTION_COLUMNS, "reasons", table.alias("table"),
        F.lit(batch).cast("long").alias("batch"),
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table", "batch")
        .parquet(os.path.join(state_dir, "lines"))
    )
    committed = lines.select(*UPLOAD_KEY).distinct().withColumn("batch", F.lit(batch).cast("long"))
    (
        committed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(os.path.join(state_dir, "manifest"))
    )


def current_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Committed lines of the latest committed upload of each file."""
    done = manifest(spark, state_dir)
    latest = done.groupBy("file_name").agg(F.max("uploaded_at").alias("uploaded_at"))
    lines = _read(spark, os.path.join(state_dir, "lines"), LINES_SCHEMA)
    return (
        lines.join(done.select("batch").distinct(), "batch", "left_semi")
        .join(latest, list(UPLOAD_KEY), "left_semi")
    )


def current_table(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    """The typed ledger or bank table, or the quarantine, as of the last commit."""
    return current_lines(spark, state_dir).filter(F.col("table") == table)


def line_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per data line of the latest uploads: kind, loaded or quarantined, and reasons."""
    return current_lines(spark, state_dir).select(
        "file_name",
        "line_no",
        "kind",
        F.when(F.col("table") == "quarantine", "quarantined").otherwise("loaded").alias("status"),
        "reasons",
    )


def new_uploads(lines: DataFrame, done: DataFrame) -> DataFrame:
    """Lines of each file's latest upload in ``lines`` not yet committed in ``done``."""
    latest = lines.groupBy("file_name").agg(F.max("uploaded_at").alias("uploaded_at"))
    pending = latest.join(done.select(*UPLOAD_KEY), list(UPLOAD_KEY), "left_anti")
    return lines.join(pending, list(UPLOAD_KEY), "left_semi")


def ingest_uploads(lines: DataFrame, state_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load uploads not yet ingested as one new batch; return the status of all current lines."""
    spark = lines.sparkSession
    done = manifest(spark, state_dir)
    last = done.agg(F.max("batch")).first()[0]
    batch = 0 if last is None else int(last) + 1
    pending = new_uploads(lines, done)
    if pending.limit(1).count() > 0:
        write_batch(pending, state_dir, batch, as_of)
    return line_status(spark, state_dir)
