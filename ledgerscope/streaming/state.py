"""State of the streaming audit checks, one component per check.

Each component takes the ledger and bank rows of a micro-batch and updates tables in its own
folder; ``current``-style methods read what the rows seen so far give. Everything a component
keeps is either an append-only ``BatchTable`` or a ``MergeableTable`` of per-key partial
aggregates, so state is split across partitions by key, never gathered in one task, and a
late row simply adds to its key however old its Date is.

Findings that later rows contradict (a one-sided ID whose counterpart arrives, an ID-less row
that gains a similar partner, a Benford finding that stops holding) are never stored as
findings: the components store counts and matches, and findings are read off them, so a read
after any batch reflects every row that batch has seen.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import amounts, benford, duplicates, fuzzy
from ledgerscope.operators import reconcile as by_id
from ledgerscope.operators import validate
from ledgerscope.schema import (
    AMOUNT,
    BANK_ONLY,
    DATE,
    DESCRIPTION,
    DUPLICATE_IN_BANK,
    DUPLICATE_IN_LEDGER,
    FINDINGS_SCHEMA,
    LEDGER_ONLY,
    DEFAULT_AS_OF,
    ROW_ID,
    TRANSACTION_ID,
    as_findings,
)
from ledgerscope.streaming.storage import (
    BATCH,
    DEFAULT_COMPACT_EVERY,
    BatchTable,
    MergeableTable,
    latest_snapshot,
    min_by_key,
    sum_by,
)

ROWS_SCHEMA = "source string, row_id bigint, Date timestamp_ntz, Amount double, Description string, Transaction_ID string"
SOURCES = ("ledger", "bank")


def _tagged(ledger: DataFrame, bank: DataFrame) -> DataFrame:
    cols = (ROW_ID, DATE, AMOUNT, DESCRIPTION, TRANSACTION_ID)
    return ledger.select(F.lit("ledger").alias("source"), *cols).unionByName(
        bank.select(F.lit("bank").alias("source"), *cols)
    )


def _side(rows: DataFrame, source: str) -> DataFrame:
    return rows.filter(F.col("source") == source).drop("source", BATCH)


class ValidationTally:
    """Rows breaking each validation rule, per source and rule."""

    SCHEMA = "source string, rule string, violations bigint"

    def __init__(self, folder: str, as_of: dt.datetime = DEFAULT_AS_OF, strict_ids: bool = False):
        self.as_of = as_of
        self.strict_ids = strict_ids
        self.table = MergeableTable(folder, self.SCHEMA, sum_by(("source", "rule"), ("violations",)))

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        counts = validate.validation_counts(ledger, bank, self.as_of, self.strict_ids)
        self.table.add(counts.drop("blocking"), batch_id)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Nine rows, one per source and rule, zeros included, with whether the rule blocks."""
        rules = spark.createDataFrame(
            [(s, r, validate.is_blocking(r, self.strict_ids)) for s in SOURCES for r in validate.rules_for(s)],
            "source string, rule string, blocking boolean",
        )
        return rules.join(self.table.current(spark), ["source", "rule"], "left").select(
            "source",
            "rule",
            F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
            "blocking",
        )


class IdTally:
    """Rows per non-null transaction ID on each side."""

    SCHEMA = "Transaction_ID string, n_ledger bigint, n_bank bigint"

    def __init__(self, folder: str):
        self.table = MergeableTable(folder, self.SCHEMA, sum_by((TRANSACTION_ID,), ("n_ledger", "n_bank")))

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        self.table.add(by_id.id_side_counts(ledger, bank, include_null=False), batch_id)

    def per_id(self, spark: SparkSession) -> DataFrame:
        return self.table.current(spark)

    def match_counts(self, spark: SparkSession) -> DataFrame:
        return by_id.counts_to_statuses(self.per_id(spark))


class OneSidedIds:
    """ID-bearing rows kept until read against the ID tally: which IDs have no counterpart.

    Row counts per ID only grow, so a row whose ID has been seen on both sides can never be a
    finding again. Every ``compact_every`` batches the rows still one-sided are written as a
    snapshot and later reads start from it, so the kept rows shrink to the unmatched ones
    plus the recent batches instead of growing with the whole history.
    """

    def __init__(self, folder: str, tally: IdTally, compact_every: int = DEFAULT_COMPACT_EVERY):
        self.rows = BatchTable(f"{folder}/rows", ROWS_SCHEMA, partition_by=("source",))
        self.snapshots = f"{folder}/snapshots"
        self.tally = tally
        self.compact_every = compact_every

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        self.rows.write(_tagged(ledger, bank).filter(F.col(TRANSACTION_ID).isNotNull()), batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = ledger.sparkSession
            self._one_sided(spark, batch_id).drop("n_ledger", "n_bank").write.mode("overwrite").parquet(
                f"{self.snapshots}/{batch_id}"
            )

    def _one_sided(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Stored rows whose ID has no row on the other side, as of batch ``upto``.

        One left join of the kept rows with the per-ID tally; a very common ID meets a single
        tally row, and adaptive execution splits the skewed side across tasks.
        """
        snap = latest_snapshot(spark, self.snapshots, upto)
        rows = self.rows.read(spark, after=snap, upto=upto).drop(BATCH)
        if snap is not None:
            rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{self.snapshots}/{snap}").unionByName(rows)
        per_id = self.tally.table.current(spark, upto=upto)
        joined = rows.join(per_id, TRANSACTION_ID, "left")
        # An ID the tally has not counted yet has no known counterpart, so its rows are kept.
        n_bank, n_ledger = F.coalesce(F.col("n_bank"), F.lit(0)), F.coalesce(F.col("n_ledger"), F.lit(0))
        return joined.filter(
            ((F.col("source") == "ledger") & (n_bank == 0)) | ((F.col("source") == "bank") & (n_ledger == 0))
        )

    def findings(self, spark: SparkSession) -> DataFrame:
        """'Ledger Only' and 'Bank Only' findings over every row seen so far."""
        rows = self._one_sided(spark)
        return as_findings(rows.filter(F.col("source") == "ledger"), LEDGER_ONLY).unionByName(
            as_findings(rows.filter(F.col("source") == "bank"), BANK_ONLY)
        )


class DuplicateGroups:
    """Size and lowest row of every (Date, Amount, Description) group, per source."""

    SCHEMA = (
        "source string, Date timestamp_ntz, Amount double, Description string, group_size bigint, "
        "_first struct<row_id:bigint,Transaction_ID:string,Date:timestamp_ntz,Amount:double,Description:string>"
    )

    def __init__(self, folder: str):
        self.table = MergeableTable(
            folder, self.SCHEMA, lambda df: duplicates.merge_group_sizes(df, by=("source",))
        )

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        parts = duplicates.group_sizes(ledger).withColumn("source", F.lit("ledger")).unionByName(
            duplicates.group_sizes(bank).withColumn("source", F.lit("bank"))
        )
        self.table.add(parts, batch_id)

    def findings(self, spark: SparkSession) -> DataFrame:
        groups = self.table.current(spark)
        return duplicates.group_findings(
            groups.filter(F.col("source") == "ledger"), DUPLICATE_IN_LEDGER
        ).unionByName(duplicates.group_findings(groups.filter(F.col("source") == "bank"), DUPLICATE_IN_BANK))


class DigitTally:
    """Counts of ledger amounts by leading digit, for the Benford test."""

    COLUMNS = ("n", *[f"c{d}" for d in benford.DIGITS])
    SCHEMA = ", ".join(f"{c} bigint" for c in COLUMNS)

    def __init__(self, folder: str, min_rows: int = benford.DEFAULT_MIN_ROWS):
        self.min_rows = min_rows
        self.table = MergeableTable(folder, self.SCHEMA, sum_by((), self.COLUMNS))

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        self.table.add(benford.digit_counts(ledger), batch_id)

    def test(self, spark: SparkSession) -> DataFrame:
        return benford.benford_test_from_counts(self.table.current(spark), self.min_rows)

    def findings(self, spark: SparkSession, alpha: float = benford.DEFAULT_ALPHA) -> DataFrame:
        return benford.benford_finding_from_test(self.test(spark), alpha)


class ZeroAmounts:
    """'Zero Bank Amount' findings, appended once per arriving bank row."""

    def __init__(self, folder: str):
        self.table = BatchTable(folder, FINDINGS_SCHEMA)

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        self.table.write(amounts.zero_bank_amounts(bank), batch_id)

    def findings(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).drop(BATCH)


def _month(date: F.Column) -> F.Column:
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


class _IdlessRows:
    """ID-less ledger and bank rows, whose counterparts are found by description as both sides arrive.

    Each batch looks up its new ledger rows among all ID-less bank rows seen so far, and the
    earlier ledger rows among its new bank rows. So a match is found in the batch where its later row
    arrives, however many months late. Earlier rows are stored by calendar month of Date, and only
    the months a new row's window can reach are read back. No row pairs are formed or stored, so a
    description that very many rows share costs no more than those rows.
    """

    POOL_SCHEMA = ROWS_SCHEMA + ", month int"

    def __init__(self, folder: str, threshold: int = fuzzy.DEFAULT_THRESHOLD, days: int = fuzzy.DEFAULT_DAYS):
        self.threshold = threshold
        self.days = days
        self.pool = BatchTable(f"{folder}/idless", self.POOL_SCHEMA, partition_by=("source", "month"))

    def _reach(self, rows: DataFrame) -> list[int]:
        """Months that the date windows of ``rows`` can touch.

        The list has one entry per calendar month spanned by the batch, so it stays small
        whatever the row count; it is used as a static partition filter on the stored rows.
        """
        found = rows.filter(F.col(DATE).isNotNull()).select(_month(F.col(DATE)).alias("m")).distinct()
        months = {int(r["m"]) for r in found.collect()}
        return sorted({m + k for m in months for k in (-1, 0, 1)})

    def _earlier(self, source: str, batch_id: int, near: DataFrame) -> DataFrame:
        """Rows of earlier batches in the months that the windows of ``near`` reach."""
        rows = self.pool.read(near.sparkSession, upto=batch_id - 1)
        return _side(rows.filter(F.col("month").isin(self._reach(near))), source).drop("month")

    def _meetings(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> list[tuple[DataFrame, DataFrame]]:
        """Store the batch; return the ledger and bank rows that first meet in it, each pair of rows once."""
        new = _tagged(fuzzy.idless(ledger), fuzzy.idless(bank)).withColumn("month", _month(F.col(DATE)))
        self.pool.write(new, batch_id)
        stored = self.pool.read(ledger.sparkSession, after=batch_id - 1, upto=batch_id)
        new_ledger, new_bank = (_side(stored, source).drop("month") for source in SOURCES)
        old_ledger = self._earlier("ledger", batch_id, new_bank)
        meetings = [(new_ledger, self._earlier("bank", batch_id, new_ledger).unionByName(new_bank))]
        return meetings if old_ledger.isEmpty() else [*meetings, (old_ledger, new_bank)]


class BestMatches(_IdlessRows):
    """The best similar bank row of every ledger row, revised when a better one arrives."""

    def __init__(self, folder: str, **options):
        super().__init__(folder, **options)
        schema = "row_id_ledger bigint, best struct<neg_score:int,bank:bigint>"
        self.best = MergeableTable(f"{folder}/best", schema, min_by_key(("row_id_ledger",), "best"))

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        found = [fuzzy.best_matches(*sides, self.threshold, self.days) for sides in self._meetings(ledger, bank, batch_id)]
        best = F.struct((-F.col("score")).cast("int").alias("neg_score"), F.col("row_id_bank").alias("bank")).alias("best")
        self.best.add(reduce(DataFrame.unionByName, found).select("row_id_ledger", best), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """row_id_ledger, row_id_bank and score: the highest score, then the lowest bank row_id."""
        return self.best.current(spark).select(
            "row_id_ledger",
            F.col("best.bank").alias("row_id_bank"),
            (-F.col("best.neg_score")).cast("int").alias("score"),
        )


class MatchedRows(_IdlessRows):
    """Which rows of either side have any similar row on the other."""

    def __init__(self, folder: str, **options):
        super().__init__(folder, **options)
        self.matched = MergeableTable(f"{folder}/matched", "row_id_ledger bigint, row_id_bank bigint", lambda df: df.distinct())

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        found = [fuzzy.rows_with_candidates(*sides, self.threshold, self.days) for sides in self._meetings(ledger, bank, batch_id)]
        self.matched.add(reduce(DataFrame.unionByName, found), batch_id)

    def rows(self, spark: SparkSession, source: str) -> DataFrame:
        """All ID-less rows of one side seen so far."""
        return _side(self.pool.read(spark), source).drop("month")

    def unmatched_findings(self, spark: SparkSession) -> DataFrame:
        """'Ledger Unmatched' and ID-less 'Bank Only' findings: rows that nothing resembles."""
        matched = self.matched.current(spark)
        return fuzzy.ledger_unmatched(self.rows(spark, "ledger"), matched).unionByName(fuzzy.bank_unmatched_idless(self.rows(spark, "bank"), matched))
