"""Roll-forward of open items: what is unreconciled at each month's end, and how it came about.

A row is open from the month in which it is loaded until the first month in which a counterpart
is there, a row of the other side with its ID or, where both have none, a similar description. So all
that counts is the first month of any counterpart. It is found without pairing rows: rows are
added up by ID or by description and time before anything is looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.similarity import token_sort_key
from ledgerscope.operators.fuzzy import DEFAULT_DAYS, DEFAULT_THRESHOLD, lowest_in_window
from ledgerscope.operators.similar_names import deciding_names
from ledgerscope.operators.window_join import DEFAULT_ROWS_PER_SPLIT
from ledgerscope.plans.outputs import shared_folder
from ledgerscope.schema import AMOUNT, DATE, DESCRIPTION, TRANSACTION_ID
from ledgerscope.session import ship_code


def _sums() -> list[Column]:
    return [F.count("*").alias("n"), F.sum("value").alias("total")]


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def _cleared_by_id(rows: DataFrame) -> DataFrame:
    """in_ledger, opened, cleared, n and total of the rows with an ID. One ID has two groups a month at most."""
    groups = rows.where(F.col(TRANSACTION_ID).isNotNull()).groupBy(TRANSACTION_ID, "in_ledger", "opened").agg(*_sums())
    of_id = Window.partitionBy(TRANSACTION_ID)
    in_ledger = F.col("in_ledger")
    first_bank, first_ledger = (F.min(F.when(side, F.col("opened"))).over(of_id) for side in (~in_ledger, in_ledger))
    return groups.select("in_ledger", "opened", F.when(in_ledger, first_bank).otherwise(first_ledger).alias("cleared"), "n", "total")


def _cleared_by_text(rows: DataFrame, threshold: int, days: int) -> DataFrame:
    """The same for rows without an ID, whose counterparts have a similar description in the date window."""
    key = F.coalesce(token_sort_key(F.col(DESCRIPTION)), F.lit(""))
    groups = (
        rows.where(F.col(TRANSACTION_ID).isNull()).withColumn("key", key)
        .groupBy("in_ledger", "key", F.col(DATE).alias("time"), "opened").agg(*_sums()).checkpoint()
    )
    usable = groups.where("key <> '' AND time IS NOT NULL")
    moments = usable.select("in_ledger", "key", "time").distinct().withColumn("day", F.to_date("time"))
    first = usable.groupBy("in_ledger", F.col("key").alias("other"), F.to_date("time").alias("other_day")).agg(F.min("opened").cast("long").alias("row"))
    links = [
        deciding_names(
            moments.where(F.col("in_ledger") == here).select(F.col("key").alias("name"), "day").distinct(), first.where(F.col("in_ledger") != here),
            back, ahead, threshold, False, DEFAULT_ROWS_PER_SPLIT,
        ).select(F.lit(here).alias("in_ledger"), F.col("name").alias("key"), "day", "other")
        for here, back, ahead in ((True, days + 1, days), (False, days, days + 1))
    ]
    probes = moments.join(links[0].union(links[1]), ["in_ledger", "key", "day"])

    in_ledger, time = F.col("in_ledger"), F.col("time")
    tick = F.expr("INTERVAL '0.000001' SECOND")  # the window is open at one end, at which end depends on the side
    reach, more = F.make_dt_interval(F.lit(days)), F.make_dt_interval(F.lit(days + 1))
    asks = probes.select(
        F.struct(~in_ledger, "other").alias("other"), F.struct("in_ledger", "key", "time").alias("ask"),
        F.when(in_ledger, time - more).otherwise(time - reach - tick).alias("start"), F.when(in_ledger, time + reach).otherwise(time + more - tick).alias("end"),
    ).checkpoint()
    loaded = usable.select("in_ledger", F.col("key").alias("name"), "time", "opened")
    found = lowest_in_window(asks, loaded.select(F.struct("in_ledger", "name").alias("other"), F.col("time").alias("at"), F.col("opened").cast("long").alias("row")))
    cleared = found.groupBy("ask").agg(F.min("row").cast("int").alias("cleared")).select("ask.*", "cleared")
    return groups.join(cleared, ["in_ledger", "key", "time"], "left").select("in_ledger", "opened", "cleared", "n", "total")


def open_items_rollforward(ledger: DataFrame, bank: DataFrame, threshold: int = DEFAULT_THRESHOLD, days: int = DEFAULT_DAYS) -> DataFrame:
    """source, month, opening, added, cleared, closing and closing_total, a row for each side and month.

    Both tables have loaded_at. Months run without gaps from the first to the last of it; rows
    without one never arrive. Totals leave out null, NaN and infinite amounts. Empty tables give no rows.
    """
    spark = ledger.sparkSession
    ship_code(spark)
    shared_folder(spark)
    value = F.when(F.abs(AMOUNT) < float("inf"), F.abs(AMOUNT)).alias("value")  # NaN is above infinity
    columns = (TRANSACTION_ID, DATE, DESCRIPTION, value, _month(F.col("loaded_at")).alias("opened"))
    rows = ledger.select(F.lit(True).alias("in_ledger"), *columns).union(bank.select(F.lit(False), *columns)).where("opened IS NOT NULL")
    # From here on there is a row for each side and two months at most, whatever the input.
    spans = _cleared_by_id(rows).union(_cleared_by_text(rows, threshold, days)).groupBy("in_ledger", "opened", "cleared").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).checkpoint()
    first, last = spans.agg(F.min("opened"), F.max("opened")).first()
    months = spark.range(first or 0, last + 1 if last is not None else 0).select(F.col("id").cast("int").alias("at"), F.explode(F.array(F.lit(True), F.lit(False))).alias("in_ledger"))

    items = spans.where("cleared IS NULL OR cleared > opened")
    changes = items.select("in_ledger", F.inline(F.array(
        F.struct(F.col("opened").alias("at"), F.col("n").alias("added"), F.lit(0).cast("long").alias("cleared")),
        F.struct(F.col("cleared").alias("at"), F.lit(0).cast("long").alias("added"), F.col("n").alias("cleared")),
    ))).groupBy("in_ledger", "at").agg(F.sum("added").alias("added"), F.sum("cleared").alias("cleared"))
    open_in = F.explode(F.sequence("opened", F.coalesce(F.col("cleared") - 1, F.lit(last)))).alias("at")
    closing = items.select("in_ledger", open_in, "n", "total").groupBy("in_ledger", "at").agg(F.sum("n").alias("closing"), F.sum("total").alias("closing_total"))
    table = months.join(changes, ["in_ledger", "at"], "left").join(closing, ["in_ledger", "at"], "left").na.fill(0)
    return table.select(
        F.when(F.col("in_ledger"), "ledger").otherwise("bank").alias("source"),
        F.make_date(F.floor(F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
        (F.col("closing") - F.col("added") + F.col("cleared")).alias("opening"), "added", "cleared", "closing", "closing_total",
    )
