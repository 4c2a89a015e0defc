"""Stream sources over the table folder and the runner that drives micro-batches.

A table is streamed with Spark's file source: every Parquet file that appears under the
table's path becomes input exactly once, tracked in the query's checkpoint. A table stored
as a single file is addressed by a one-name glob, because the file source needs a folder or a
glob. The runner unions the ledger and bank streams into one query, so one checkpoint covers
both and a stop can never leave them out of step, and hands each micro-batch to the state
components of the job.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.schema import ROW_ID, TRANSACTION_COLUMNS
from ledgerscope.sources.files import is_folder
from ledgerscope.sources.tables import BANK_TABLE, LEDGER_TABLE, table_path

SOURCE = "source"


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table ``name`` of ``tables_dir`` as a streaming DataFrame with the table's schema."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    source = path if is_folder(spark, path) else os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def transaction_stream(
    spark: SparkSession,
    tables_dir: str,
    sources: Sequence[str] = ("ledger", "bank"),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ledger and/or bank rows as one stream, tagged with their source, audit columns only."""
    names = {"ledger": LEDGER_TABLE, "bank": BANK_TABLE}
    parts = [
        stream_table(spark, tables_dir, names[s], max_files_per_trigger).select(
            F.lit(s).alias(SOURCE), ROW_ID, *TRANSACTION_COLUMNS
        )
        for s in sources
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


class Component(Protocol):
    """A piece of streaming state updated from each micro-batch of ledger and bank rows."""

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None: ...


def run_stream(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
):
    """Run ``process`` on every micro-batch of ``stream``.

    Without ``processing_time`` the query processes everything available and stops
    (``availableNow``), which is how a scheduled job catches up; with it the query keeps
    running and its handle is returned. Either way a restart resumes from ``checkpoint``.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_components(
    stream: DataFrame,
    components: Sequence[Component],
    checkpoint: str,
    processing_time: str | None = None,
):
    """Feed each micro-batch, split into its ledger and bank rows, to every component.

    The batch is persisted while the components read it, so its files are decoded once
    however many components there are; its size is bounded by the trigger's file limit.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ledger = batch.filter(F.col(SOURCE) == "ledger").drop(SOURCE)
            bank = batch.filter(F.col(SOURCE) == "bank").drop(SOURCE)
            for c in components:
                c.update(ledger, bank, batch_id)
        finally:
            batch.unpersist()

    return run_stream(stream, process, checkpoint, processing_time)
