"""Tables that a streaming job grows one micro-batch at a time, safely across restarts.

``BatchTable``: the rows of micro-batch n go to partition ``batch=n`` with dynamic partition
overwrite. Structured Streaming replays an unfinished micro-batch with the same id and the
same input after a restart, so a replay replaces whatever the stopped attempt wrote and no
row is lost or written twice.

``MergeableTable``: a keyed table kept as per-batch partial aggregates (counts, sums,
minimums). Each micro-batch aggregates only its own rows (one shuffle of the batch) and
appends the result as a ``BatchTable`` partition; the current table folds all partials with
the same merge. Every ``compact_every`` batches the fold up to that batch is written as a
snapshot, and reads start from the newest complete snapshot, so a read costs the size of the
state plus the recent partials, not the whole history of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscope.sources.files import exists, remove_folder, subfolders

BATCH = "batch"
DEFAULT_COMPACT_EVERY = 16


def _struct(schema: str | T.StructType) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


class BatchTable:
    """Rows appended per micro-batch, replaced as a whole when a batch is replayed."""

    def __init__(self, path: str, schema: str | T.StructType, partition_by: tuple[str, ...] = ()):
        self.path = path
        self.schema = _struct(schema)
        self.partition_by = partition_by
        self.columns = [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.select(*self.columns)
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *self.partition_by)
            .parquet(self.path)
        )

    def read(self, spark: SparkSession, after: int | None = None, upto: int | None = None) -> DataFrame:
        """Rows of batches in (after, upto]; filters on ``batch`` prune whole partitions."""
        if not exists(spark, self.path):
            return spark.createDataFrame([], self.stored_schema)
        df = spark.read.schema(self.stored_schema).parquet(self.path)
        if after is not None:
            df = df.filter(F.col(BATCH) > F.lit(after))
        if upto is not None:
            df = df.filter(F.col(BATCH) <= F.lit(upto))
        return df


class MergeableTable:
    """A keyed table folded from per-batch partial aggregates, with periodic snapshots.

    ``merge`` takes rows of the table's schema, possibly several per key, and returns one row
    per key with the same columns; it must be associative, as sums and minimums are.
    """

    def __init__(
        self,
        path: str,
        schema: str | T.StructType,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = DEFAULT_COMPACT_EVERY,
    ):
        self.path = path
        self.schema = _struct(schema)
        self.merge = merge
        self.compact_every = compact_every
        self.partials = BatchTable(f"{path}/partials", self.schema)
        self.snapshots = f"{path}/snapshots"

    def add(self, partial: DataFrame, batch_id: int) -> None:
        self.partials.write(partial, batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = partial.sparkSession
            folded = self.current(spark, upto=batch_id)
            folded.write.mode("overwrite").parquet(f"{self.snapshots}/{batch_id}")

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The folded table as of batch ``upto`` (default: every batch written so far)."""
        snap = latest_snapshot(spark, self.snapshots, upto)
        recent = self.partials.read(spark, after=snap, upto=upto).drop(BATCH)
        if snap is not None:
            base = spark.read.schema(self.schema).parquet(f"{self.snapshots}/{snap}")
            recent = base.unionByName(recent)
        return self.merge(recent).select(*[f.name for f in self.schema.fields])


class PublishedTable:
    """A result read off the state, written whole after every micro-batch.

    Readers get the newest complete version, also while the stream runs. The one before stays for
    those still reading it; older versions of the same run are removed. A replayed batch replaces
    its own version.
    """

    def __init__(self, folder: str, result: Callable[[SparkSession], DataFrame]):
        self.folder = folder
        self.result = result
        self._made: list[str] = []

    def update(self, ledger: DataFrame, bank: DataFrame, batch_id: int) -> None:
        spark = ledger.sparkSession
        path = f"{self.folder}/{batch_id}"
        self.result(spark).write.mode("overwrite").parquet(path)
        self._made.append(path)
        while len(self._made) > 2:
            remove_folder(spark, self._made.pop(0))

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest version; before the first batch, the result of the empty state."""
        newest = latest_snapshot(spark, self.folder)
        return self.result(spark) if newest is None else spark.read.parquet(f"{self.folder}/{newest}")


def latest_snapshot(spark: SparkSession, folder: str, upto: int | None = None) -> int | None:
    """Newest complete snapshot in ``folder`` (sub-folders named by batch) at or before ``upto``."""
    done = [
        int(name)
        for name in subfolders(spark, folder)
        if name.isdigit() and exists(spark, f"{folder}/{name}/_SUCCESS")
    ]
    done = [b for b in done if upto is None or b <= upto]
    return max(done) if done else None


def sum_by(keys: tuple[str, ...], values: tuple[str, ...]) -> Callable[[DataFrame], DataFrame]:
    """Merge that adds ``values`` per ``keys`` (a global sum when ``keys`` is empty)."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [F.sum(v).cast("long").alias(v) for v in values]
        return df.groupBy(*keys).agg(*sums) if keys else df.agg(*sums)

    return merge


def min_by_key(keys: tuple[str, ...], value: str) -> Callable[[DataFrame], DataFrame]:
    """Merge that keeps the smallest ``value`` per ``keys``."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.min(value).alias(value))

    return merge
