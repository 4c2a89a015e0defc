"""Description match of ID-less rows within a date window.

Rows without a transaction ID cannot be reconciled by ID. A ledger row and a bank row, both
ID-less, are a candidate pair when ledger Date minus bank Date lies in [-days, days + 1) and
their word-order-insensitive description score is above the threshold. Amounts play no part.

Tasks compare the descriptions of near days slice by slice (see ``ledgerscope.operators.similar_names``).
Whether a row has any candidate is answered through stems first, the keys without their digits. The
stems of two descriptions bound their score from both sides whatever the digits are. So invoices that
differ only in their numbers are compared once a name, and their own texts only if the stems leave the
answer open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.similarity import lcs_length, may_exceed, similarity_score, stem_bounds, token_sort_key
from ledgerscope.operators.similar_names import deciding_names, similar_rows, times_with_similar
from ledgerscope.operators.window_join import DEFAULT_ROWS_PER_SPLIT, band_pairs
from ledgerscope.plans.outputs import shared_folder
from ledgerscope.session import ship_code
from ledgerscope.schema import (
    BANK_ONLY,
    DATE,
    DESCRIPTION,
    LEDGER_UNMATCHED,
    ROW_ID,
    TRANSACTION_ID,
    as_findings,
)

DEFAULT_THRESHOLD = 80
DEFAULT_DAYS = 2


def idless(df: DataFrame) -> DataFrame:
    return df.filter(F.col(TRANSACTION_ID).isNull())


def _window_pairs(
    ledger_pool: DataFrame, bank_pool: DataFrame, days: int, rows_per_split: int
) -> DataFrame:
    return band_pairs(
        ledger_pool,
        bank_pool,
        left_key="row_id_ledger",
        right_key="row_id_bank",
        left_time="Date_ledger",
        right_time="Date_bank",
        before_days=days,
        after_days=days + 1,
        rows_per_split=rows_per_split,
    )


def date_window_pairs(
    ledger: DataFrame,
    bank: DataFrame,
    days: int = DEFAULT_DAYS,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Every ID-less ledger and bank pair with ledger minus bank Date in [-days, days + 1)."""
    lp = idless(ledger).select(F.col(ROW_ID).alias("row_id_ledger"), F.col(DATE).alias("Date_ledger"))
    bp = idless(bank).select(F.col(ROW_ID).alias("row_id_bank"), F.col(DATE).alias("Date_bank"))
    return _window_pairs(lp, bp, days, rows_per_split).select(
        "row_id_ledger", "row_id_bank", "Date_ledger", "Date_bank"
    )


def _keyed_pool(df: DataFrame, side: str) -> DataFrame:
    """ID-less rows with a usable date and a non-empty description key, computed once per row."""
    key = token_sort_key(F.col(DESCRIPTION))
    return (
        idless(df)
        .filter(F.col(DATE).isNotNull() & F.col(DESCRIPTION).isNotNull())
        .select(
            F.col(ROW_ID).alias(f"row_id_{side}"),
            F.col(DATE).alias(f"Date_{side}"),
            key.alias(f"key_{side}"),
        )
        .withColumn(f"len_{side}", F.length(F.col(f"key_{side}")))
        .filter(F.col(f"len_{side}") > 0)
    )


def fuzzy_candidates(
    ledger: DataFrame,
    bank: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    days: int = DEFAULT_DAYS,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    by_key: bool = False,
) -> DataFrame:
    """Window pairs whose description score is strictly above ``threshold``.

    Columns: row_id_ledger, row_id_bank, score. The default plan pairs rows of the same days
    and scores the pairs. With ``by_key`` the same result is computed by comparing distinct
    keys per day and pairing rows only for similar keys, which does less work when
    descriptions repeat on many rows of a day (see ``_key_level_candidates``).
    """
    ship_code(ledger.sparkSession)
    if by_key:
        return _key_level_candidates(ledger, bank, threshold, days, rows_per_split)
    pools = (_keyed_pool(df, side).drop(f"len_{side}") for df, side in ((ledger, "ledger"), (bank, "bank")))
    return similar_rows(*pools, threshold, days, rows_per_split)


def fuzzy_best_match(candidates: DataFrame) -> DataFrame:
    """Best candidate per ledger row: highest score, then lowest bank row_id.

    A grouped min over (-score, row_id_bank) aggregates partially before the shuffle, so a
    ledger row with very many candidates costs one row per map task.
    """
    best = candidates.groupBy("row_id_ledger").agg(
        F.min(F.struct((-F.col("score")).alias("neg_score"), F.col("row_id_bank").alias("bank"))).alias("_best")
    )
    return best.select(
        "row_id_ledger",
        F.col("_best.bank").alias("row_id_bank"),
        (-F.col("_best.neg_score")).cast("int").alias("score"),
    )


def ledger_unmatched(ledger: DataFrame, candidates: DataFrame) -> DataFrame:
    """'Ledger Unmatched' findings: ID-less ledger rows that no bank row resembles in the window.

    Of candidates (pairs, or the result of ``rows_with_candidates``) only the IDs count.
    """
    matched = candidates.select(F.col("row_id_ledger").alias(ROW_ID)).distinct()
    return as_findings(idless(ledger).join(matched, ROW_ID, "left_anti"), LEDGER_UNMATCHED)


def bank_unmatched_idless(bank: DataFrame, candidates: DataFrame) -> DataFrame:
    """'Bank Only' findings for ID-less bank rows that are no ledger row's candidate."""
    matched = candidates.select(F.col("row_id_bank").alias(ROW_ID)).distinct()
    return as_findings(idless(bank).join(matched, ROW_ID, "left_anti"), BANK_ONLY)


def _status(
    rows: DataFrame, other_ids: DataFrame, candidate_ids: DataFrame, one_sided: str
) -> DataFrame:
    ids = other_ids.filter(F.col(TRANSACTION_ID).isNotNull()).select(TRANSACTION_ID).distinct()
    by_id = (
        rows.filter(F.col(TRANSACTION_ID).isNotNull())
        .select(ROW_ID, TRANSACTION_ID)
        .join(ids.withColumn("_hit", F.lit(True)), TRANSACTION_ID, "left")
        .select(ROW_ID, F.when(F.col("_hit"), "id_matched").otherwise(one_sided).alias("status"))
    )
    hits = candidate_ids.distinct().withColumn("_hit", F.lit(True))
    by_text = (
        idless(rows)
        .select(ROW_ID)
        .join(hits, ROW_ID, "left")
        .select(ROW_ID, F.when(F.col("_hit"), "fuzzy_matched").otherwise("unmatched").alias("status"))
    )
    return by_id.unionByName(by_text)


def ledger_match_status(ledger: DataFrame, bank: DataFrame, candidates: DataFrame) -> DataFrame:
    """One status per ledger row: id_matched, ledger_only, fuzzy_matched or unmatched."""
    return _status(ledger, bank, candidates.select(F.col("row_id_ledger").alias(ROW_ID)), "ledger_only")


def bank_match_status(ledger: DataFrame, bank: DataFrame, candidates: DataFrame) -> DataFrame:
    """One status per bank row: id_matched, bank_only, fuzzy_matched or unmatched."""
    return _status(bank, ledger, candidates.select(F.col("row_id_bank").alias(ROW_ID)), "bank_only")


def stem_of(key: Column) -> Column:
    """A key without its digits, after their number and a colon."""
    letters = F.regexp_replace(key, "[0-9]", "")
    return F.concat((F.length(key) - F.length(letters)).cast("string"), F.lit(":"), letters)


def _days_of(pool: DataFrame, side: str, *names: str) -> DataFrame:
    """Distinct values of a pool's columns with their days, each as the timestamp of its midnight."""
    day = F.to_date(F.col(f"Date_{side}")).cast("timestamp_ntz")
    return pool.select(*[F.col(n).alias(f"{n}_{side}") for n in names], day.alias(f"day_{side}")).distinct()


def _near_days(l_days: DataFrame, b_days: DataFrame, name: str, days: int, rows_per_split: int, equal: tuple[str, str] | None = None) -> DataFrame:
    """Pairs of rows whose days the window can join.

    Whole days: rows dated d_l and d_b can be in the window only if d_l - d_b lies in
    [-days, days + 1], which a join from ``days`` before to ``days + 2`` after admits.
    """
    return band_pairs(
        l_days, b_days, left_key=f"{name}_ledger", right_key=f"{name}_bank", left_time="day_ledger", right_time="day_bank",
        before_days=days, after_days=days + 2, rows_per_split=rows_per_split, equal=equal,
    )


def similar_stems(lp: DataFrame, bp: DataFrame, threshold: int, days: int, rows_per_split: int) -> DataFrame:
    """stem_ledger and stem_bank of the pools whose keys may score above threshold, and whether
    they all ``must``. Only stems that occur on days the window can join are compared, each pair once."""
    text = [F.regexp_replace(c, "^[0-9]+:", "") for c in ("stem_ledger", "stem_bank")]
    digits = [F.substring_index(c, ":", 1).cast("int") for c in ("stem_ledger", "stem_bank")]
    may, must = stem_bounds(*text, *digits, threshold)
    shared = F.least(*digits)
    return (
        _near_days(_days_of(lp, "ledger", "stem"), _days_of(bp, "bank", "stem"), "stem", days, rows_per_split)
        .select("stem_ledger", "stem_bank").distinct()
        .filter(may)
        .withColumn("_lcs", lcs_length(*text))
        .filter(F.lit(200.0) * (F.col("_lcs") + shared) >= F.lit(threshold + 0.5) * (F.length(text[0]) + F.length(text[1]) + digits[0] + digits[1]))
        .select("stem_ledger", "stem_bank", must.alias("must"))
    )


def _similar_keys(lp: DataFrame, bp: DataFrame, stems: DataFrame, threshold: int, days: int, rows_per_split: int) -> DataFrame:
    """key_ledger, _similar_key and score of unequal keys of the given stem pairs above threshold."""
    l_days = _days_of(lp, "ledger", "key", "stem").join(stems.select("stem_ledger", F.col("stem_bank").alias("_other_stem")), "stem_ledger")
    return (
        _near_days(l_days, _days_of(bp, "bank", "key", "stem"), "key", days, rows_per_split, equal=("_other_stem", "stem_bank"))
        .select("key_ledger", "key_bank")
        .distinct()
        .filter(F.col("key_ledger") != F.col("key_bank"))
        .withColumn("len_ledger", F.length("key_ledger"))
        .withColumn("len_bank", F.length("key_bank"))
        .filter(may_exceed(F.col("len_ledger"), F.col("len_bank"), F.col("key_ledger"), F.col("key_bank"), threshold))
        .withColumn("_lcs", lcs_length(F.col("key_ledger"), F.col("key_bank")))
        .withColumn("score", similarity_score(F.col("_lcs"), F.col("len_ledger"), F.col("len_bank")))
        .filter(F.col("score") > F.lit(threshold))
        .select("key_ledger", F.col("key_bank").alias("_similar_key"), "score")
    )


def _stored_pools(ledger: DataFrame, bank: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Row, Date, key and stem of both sides' ID-less rows, written once to the checkpoint folder."""
    ship_code(ledger.sparkSession)
    shared_folder(ledger.sparkSession)
    pools = []
    for df, side in ((ledger, "ledger"), (bank, "bank")):
        pool = _keyed_pool(df, side).drop(f"len_{side}").withColumnRenamed(f"key_{side}", "key")
        pools.append(pool.withColumn("stem", stem_of(F.col("key"))).checkpoint())
    return pools[0], pools[1]


def rows_with_candidates(
    ledger: DataFrame,
    bank: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    days: int = DEFAULT_DAYS,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Every ID-less row that has a candidate, without forming the pairs.

    One row per ledger row (row_id_bank null) and per bank row (row_id_ledger null). The names of
    each day are compared, stems first and keys only where stems leave the answer open. Each name
    then knows from or up to which time of the day its rows have a similar one in their window. So a
    description that many rows of a day share costs no more than those rows.
    """
    lp, bp = _stored_pools(ledger, bank)
    rows = lp.select(F.lit(True).alias("in_ledger"), F.col("row_id_ledger").alias("id"), F.col("Date_ledger").alias("time"), "key", "stem")
    rows = rows.union(bp.select(F.lit(False), "row_id_bank", "Date_bank", "key", "stem"))
    at = ((F.hour("time") * 3600 + F.minute("time") * 60) * F.lit(1_000_000).cast("long") + (F.date_part(F.lit("SECOND"), "time") * 1_000_000).cast("long")).alias("at")
    rows = rows.select("in_ledger", "id", F.to_date("time").alias("day"), at, "key", "stem")
    span = F.min("at").alias("first"), F.max("at").alias("last")

    stems = rows.groupBy("in_ledger", F.col("stem").alias("name"), "day").agg(*span).withColumn("open", F.lit(True))
    by_stem = times_with_similar(stems, threshold, days, rows_per_split).checkpoint()
    unsure = by_stem.where("may").select("in_ledger", F.col("name").alias("stem"), "day", (F.col("since") > 0).alias("open"))
    keys = rows.groupBy("in_ledger", "key", "stem", "day").agg(*span).join(unsure, ["in_ledger", "stem", "day"]).withColumnRenamed("key", "name")
    found = by_stem.union(times_with_similar(keys, threshold, days, rows_per_split))

    names = F.explode(F.array("key", "stem")).alias("name")  # no key holds a colon, every stem does
    matched = rows.select("in_ledger", "id", "day", "at", names).join(found, ["in_ledger", "name", "day"]).where("at >= since OR at <= until")
    return matched.select("in_ledger", "id").distinct().select(
        F.when(F.col("in_ledger"), F.col("id")).alias("row_id_ledger"), F.when(~F.col("in_ledger"), F.col("id")).alias("row_id_bank")
    )


def _key_level_candidates(ledger: DataFrame, bank: DataFrame, threshold: int, days: int, rows_per_split: int) -> DataFrame:
    """Candidates from equal keys plus similar distinct keys, rows paired only for output.

    Equal keys (score 100) come from a window join that also requires the keys to be equal. Every
    pair of unequal keys whose stems allow it is scored once, and rows are paired only for
    key pairs scoring above ``threshold``.
    """
    lp, bp = _stored_pools(ledger, bank)
    window = dict(
        left_key="row_id_ledger", right_key="row_id_bank", left_time="Date_ledger", right_time="Date_bank",
        before_days=days, after_days=days + 1, rows_per_split=rows_per_split,
    )
    b_rows = bp.select("row_id_bank", "Date_bank", F.col("key").alias("key_bank"))
    l_rows = lp.select("row_id_ledger", "Date_ledger", F.col("key").alias("key_ledger"))
    equal_keys = band_pairs(l_rows, b_rows, equal=("key_ledger", "key_bank"), **window).select("row_id_ledger", "row_id_bank", F.lit(100).alias("score"))

    key_pairs = _similar_keys(lp, bp, similar_stems(lp, bp, threshold, days, rows_per_split), threshold, days, rows_per_split)
    similar = band_pairs(l_rows.join(key_pairs, "key_ledger").drop("key_ledger"), b_rows, equal=("_similar_key", "key_bank"), **window)
    return equal_keys.unionByName(similar.select("row_id_ledger", "row_id_bank", "score"))


def best_matches(
    ledger: DataFrame,
    bank: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    days: int = DEFAULT_DAYS,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Best candidate per ledger row, highest score then lowest bank row_id, without forming pairs.

    Each distinct key and time of the ledger looks up the lowest row_id in its window of those similar
    keys that can hold its best match (see ``deciding_names`` and ``lowest_in_window``).
    """
    lp, bp = _stored_pools(ledger, bank)
    moments = lp.select("key", F.col("Date_ledger").alias("time")).distinct().withColumn("day", F.to_date("time"))
    names = moments.select(F.col("key").alias("name"), "day").distinct()
    others = bp.groupBy(F.col("key").alias("other"), F.to_date("Date_bank").alias("other_day")).agg(F.min("row_id_bank").alias("row"))
    links = deciding_names(names, others, days + 1, days, threshold, True, rows_per_split).withColumnRenamed("name", "key")
    probes = moments.join(links, ["key", "day"])
    start, end = F.col("time") - F.make_dt_interval(F.lit(days + 1)), F.col("time") + F.make_dt_interval(F.lit(days))
    asks = probes.select("other", F.struct("key", "time", "score").alias("ask"), start.alias("start"), end.alias("end")).checkpoint()
    found = lowest_in_window(asks, bp.select(F.col("key").alias("other"), F.col("Date_bank").alias("at"), F.col("row_id_bank").alias("row"))).select("ask.*", "row")
    best = found.groupBy("key", "time").agg(F.min(F.struct((-F.col("score")).alias("less"), "row")).alias("best"))
    return lp.join(best, (F.col("Date_ledger") == F.col("time")) & (lp["key"] == best["key"])).select(
        "row_id_ledger", F.col("best.row").alias("row_id_bank"), (-F.col("best.less")).cast("int").alias("score")
    )


def lowest_in_window(asks: DataFrame, rows: DataFrame) -> DataFrame:
    """The lowest row of each ask's other name after its start and up to its end.

    asks has other, ask (kept as it is), start and end, on different days; rows has other, at and row.
    An ask comes back once for each part of its window that has a row, with the lowest there: the rest of
    the first day, each whole day between, and the last day so far. The caller takes the least.
    """
    rows = rows.groupBy("other", "at").agg(F.min("row").alias("row"))

    def on_end_day(bound: str) -> DataFrame:
        points = asks.select("other", F.col(bound).alias("at"), F.lit(None).cast("long").alias("row"), "ask")
        both = rows.withColumn("ask", F.lit(None).cast(points.schema["ask"].dataType)).select("other", "at", "row", "ask").union(points)
        order = [F.col("at").desc(), F.col("row").asc_nulls_first()] if bound == "start" else [F.col("at"), F.col("row").asc_nulls_last()]
        so_far = Window.partitionBy("other", F.to_date("at")).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return both.withColumn("row", F.min("row").over(so_far)).filter("ask IS NOT NULL AND row IS NOT NULL").select("ask", "row")

    first, last = F.date_add(F.to_date("start"), 1), F.date_sub(F.to_date("end"), 1)
    by_day = rows.groupBy("other", F.to_date("at").alias("day")).agg(F.min("row").alias("row"))
    between = asks.select("other", "ask", F.explode(F.when(first <= last, F.sequence(first, last))).alias("day")).join(by_day, ["other", "day"])
    return on_end_day("start").union(on_end_day("end")).union(between.select("ask", "row"))


def approx_fuzzy_candidates(
    ledger: DataFrame,
    bank: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    days: int = DEFAULT_DAYS,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Candidate pairs for callers that accept a small share of misses.

    The exact comparison is used, which misses none. Blocking on a fixed number of rare tokens
    was no faster and could not promise any share of the pairs.
    """
    return fuzzy_candidates(ledger, bank, threshold, days, rows_per_split)
