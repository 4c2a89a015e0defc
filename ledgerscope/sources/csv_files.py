"""Transactions from CSV files as exported: one file or a folder of them.

Every file's first row names its columns, in any order, and values are bound by that name.
Quoted fields may hold commas, doubled quotes and line feeds, and white space is kept. Texts
are typed by the same rules as uploaded lines (see ``ledgerscope.sources.uploads``).

Large files are read by many tasks, each a block of lines. A block may begin inside a quoted field,
which only the lines before it can tell. So every line is judged for both cases, and what a whole
block makes of either is passed on from block to block, one row each. Lines that are whole records
are then split where they are, and only those of longer records are brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerscope.schema import ROW_ID, TRANSACTION_COLUMNS
from ledgerscope.sources.uploads import null_if_missing, parse_amount, parse_date

_INNER = r'(?:[^"]++|"")*+'
#: A quoted field, with anything up to the comma after its closing quote, or one that starts otherwise.
_FIELD = rf'(?:"{_INNER}"[^,]*+|(?!")[^,]*+)'
#: Lines that end inside a quoted field if they begin outside one, and if they begin inside one.
_OPENS = rf'\A(?:{_FIELD},)*+"{_INNER}\z'
_STAYS_OPEN = rf'\A{_INNER}(?:"[^,]*+,(?:{_FIELD},)*+"{_INNER})?+\z'


def _with_beginnings(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Add whether each row begins inside a quoted field, if the first of its window begins outside
    one (``out_begins``) or inside one (``in_begins``).

    ``out_ends`` and ``in_ends`` tell how a row itself ends in either case. Rows that end alike in both
    settle it for those after them; all others keep the state or turn it.
    """
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    turns = F.when(F.col("out_ends") & ~F.col("in_ends"), 1).otherwise(0)
    settled = F.when(F.col("out_ends") == F.col("in_ends"), F.struct(F.col("out_ends").alias("inside"), "_turned"))
    turned = F.col("_turned") - turns
    known = F.col("_last.inside") != ((turned - F.col("_last._turned")) % 2 == 1)
    return (
        rows.withColumn("_turned", F.sum(turns).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_last", F.last(settled, ignorenulls=True).over(earlier))
        .withColumn("out_begins", F.coalesce(known, turned % 2 == 1))
        .withColumn("in_begins", F.coalesce(known, turned % 2 == 0))
        .drop("_turned", "_last")
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the block it is read in, and a number that grows within the block."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
        "value", F.col("value").isin("", "\r").alias("blank"),
    )


def _records(spark: SparkSession, path: str) -> DataFrame:
    """file, place (grows in reading order) and fields of every record, the header included.

    A closing quote that is missing makes one record of the rest of the file.
    """
    text, quotes = F.col("value"), F.col("value").contains('"')
    lines = _lines(spark, path).withColumns({"out_ends": quotes & text.rlike(_OPENS), "in_ends": ~quotes | text.rlike(_STAYS_OPEN)})
    order = Window.partitionBy("file", "block").orderBy("line")
    lines = _with_beginnings(lines, order)
    cases = ("out", "in")
    starts = {c: (~F.col(f"{c}_begins") & ~F.col("blank")).cast("long") for c in cases}
    ends = {c: F.when(F.col(f"{c}_begins"), F.col("in_ends")).otherwise(F.col("out_ends")) for c in cases}
    blocks = lines.groupBy("file", "block").agg(
        *[F.max_by(ends[c], "line").alias(f"{c}_ends") for c in cases], *[F.sum(starts[c]).alias(f"{c}_records") for c in cases]
    )
    blocks = _with_beginnings(blocks, Window.partitionBy("file").orderBy("block"))
    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each block of all files
    records = F.when(F.col("out_begins"), F.col("in_records")).otherwise(F.col("out_records"))
    blocks = blocks.select("file", "block", F.col("out_begins").alias("inside"), F.coalesce(F.sum(records).over(before), F.lit(0)).alias("offset"))

    pick = lambda of: F.when(F.col("inside"), of["in"]).otherwise(of["out"])
    so_far = {c: F.col(f"{c}_so_far") for c in cases}
    placed = (
        lines.withColumns({f"{c}_so_far": F.sum(starts[c]).over(order.rowsBetween(Window.unboundedPreceding, 0)) for c in cases})
        .join(blocks, ["file", "block"])
        .select(
            "file", "block", "line", "value", (F.col("offset") + pick(so_far)).alias("place"),
            pick({c: F.col(f"{c}_begins") for c in cases}).alias("begins"), pick(ends).alias("ends"), "blank",
        )
        .where("begins OR NOT blank")
    )
    whole = placed.where("NOT begins AND NOT ends").select("file", "place", "value")
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = placed.where("begins OR ends").groupBy("file", "place").agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value"))
    return whole.union(joined).select("file", "place", _fields(F.col("value")).alias("fields"))


def _fields(record: Column) -> Column:
    """The record's fields without the quotes around them."""
    record = F.left(record, F.length(record) - record.endswith("\r").cast("int"))
    found = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    unquoted = F.transform(found, lambda f: F.when(f.startswith('"') & f.endswith('"'), inner(f)).otherwise(f))
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ",", -1))


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """file and header, the fields of each file's first record.

    That is its first line with text, for which no other record has to be split. Only if such a
    line ends inside a quoted field are the files' records needed.
    """
    lines = _lines(spark, path).where(~F.col("blank"))
    first_of_block = lines.groupBy("file", "block").agg(F.min("line").alias("line"))
    first = first_of_block.groupBy("file").agg(F.min(F.struct("block", "line")).alias("first")).select("file", "first.*")
    first = lines.join(first, ["file", "block", "line"])
    if first.where(F.col("value").rlike(_OPENS)).isEmpty():
        return first.select("file", _fields(F.col("value")).alias("header"))
    return _records(spark, path).groupBy("file").agg(F.min_by("fields", "place").alias("header"))


def missing_columns(spark: SparkSession, path: str) -> DataFrame:
    """file and column_name of every required column that a file's header lacks."""
    required = F.array(*[F.lit(c) for c in TRANSACTION_COLUMNS])
    return _headers(spark, path).select("file", F.explode(F.array_except(required, "header")).alias("column_name"))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """row_id and the transaction columns of every row of the file or folder at ``path``.

    Values that are missing or do not parse are null. Files without a row_id column number
    their rows in reading order. A header line repeated among the rows is no row.
    """
    columns = (ROW_ID, *TRANSACTION_COLUMNS)
    places = [F.nullif(F.array_position("header", F.lit(c)), F.lit(0)).cast("int").alias(f"_{c}") for c in columns]
    rows = _records(spark, path).join(_headers(spark, path).select("file", "header", *places), "file")
    # Texts are looked up in a step of their own, since parsing refers to each of them many times.
    texts = rows.where(~F.col("fields").eqNullSafe(F.col("header"))).select("place", *[F.try_element_at("fields", f"_{c}").alias(c) for c in columns])
    texts = texts.select("place", *[null_if_missing(F.col(c)).alias(c) for c in columns])
    return texts.select(
        F.coalesce(F.col(ROW_ID).try_cast("long"), F.col("place")).alias(ROW_ID),
        parse_date(F.col("Date")).alias("Date"),
        parse_amount(F.col("Amount")).alias("Amount"),
        "Description",
        "Transaction_ID",
    )
