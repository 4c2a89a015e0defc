"""Readers for the audit's input tables.

A folder of tables holds ``ledger_entries``, ``bank_lines`` and ``upload_lines`` as Parquet.
Readers select only the columns the checks use, so the scan reads no more than it needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.schema import ROW_ID, TRANSACTION_COLUMNS

LEDGER_TABLE = "ledger_entries"
BANK_TABLE = "bank_lines"
UPLOAD_TABLE = "upload_lines"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEDGER_TABLE).select(ROW_ID, *TRANSACTION_COLUMNS)


def read_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BANK_TABLE).select(ROW_ID, *TRANSACTION_COLUMNS)


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, UPLOAD_TABLE)
