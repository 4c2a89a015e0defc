"""Column names, the findings schema and the fixed texts of every finding type.

Every check returns findings with the same seven columns, in the same order, so that
the checks can be united with ``unionByName`` and deduplicated into one report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE = "Date"
AMOUNT = "Amount"
DESCRIPTION = "Description"
TRANSACTION_ID = "Transaction_ID"
ROW_ID = "row_id"

TRANSACTION_COLUMNS = (DATE, AMOUNT, DESCRIPTION, TRANSACTION_ID)
DUPLICATE_KEY = (DATE, AMOUNT, DESCRIPTION)

# Default audit cut-off: rows dated later than this are "in the future".
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)

FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("Type", T.StringType()),
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Date", T.TimestampNTZType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Severity", T.StringType()),
        T.StructField("Notes", T.StringType()),
    ]
)
FINDINGS_COLUMNS = tuple(f.name for f in FINDINGS_SCHEMA.fields)
REPORT_KEY = ("Type", "Transaction_ID", "Date", "Amount", "Description")

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("Type", T.StringType()),
        T.StructField("Severity", T.StringType()),
        T.StructField("Count", T.LongType()),
        T.StructField("Total_Amount", T.DoubleType()),
    ]
)

# Finding types with their severity and note, as the audit report spells them.
LEDGER_ONLY = ("Ledger Only", "High", "Transaction in ledger but not in bank statement")
BANK_ONLY = ("Bank Only", "High", "Transaction in bank but not in ledger")
LEDGER_UNMATCHED = (
    "Ledger Unmatched",
    "Medium",
    "No matching bank transaction found within date window",
)
DUPLICATE_IN_LEDGER = ("Duplicate in Ledger", "Medium", "Potential duplicate transaction in ledger")
DUPLICATE_IN_BANK = ("Duplicate in Bank", "Medium", "Potential duplicate transaction in bank")
ZERO_BANK_AMOUNT = ("Zero Bank Amount", "Low", "Bank transaction with zero amount")
BENFORD_ANOMALY = ("Benford Anomaly", "High", "Possible data manipulation or error in ledger amounts")
HIGH_RISK = ("High Risk Transaction", "High", "Transaction flagged as anomalous by Isolation Forest")
BENFORD_DESCRIPTION = "First-digit distribution deviates"


def as_findings(df: DataFrame, kind: tuple[str, str, str], notes: Column | None = None) -> DataFrame:
    """Project rows carrying the transaction columns to the findings schema."""
    type_, severity, note = kind
    return df.select(
        F.lit(type_).alias("Type"),
        F.col(TRANSACTION_ID).cast("string").alias("Transaction_ID"),
        F.col(DATE).cast("timestamp_ntz").alias("Date"),
        F.col(AMOUNT).cast("double").alias("Amount"),
        F.col(DESCRIPTION).cast("string").alias("Description"),
        F.lit(severity).alias("Severity"),
        (notes if notes is not None else F.lit(note)).alias("Notes"),
    )


def empty_findings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FINDINGS_SCHEMA)


def transactions(df: DataFrame) -> DataFrame:
    """Keep the columns every check needs: row_id and the four transaction columns."""
    return df.select(ROW_ID, *TRANSACTION_COLUMNS)
