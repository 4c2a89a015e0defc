"""Similar names of two sides on near days, compared in slices.

A name is the key of a description, or its stem: the key without digits, after their number and a
colon. Spark deals the names of near days into slices, and a task compares the two sides of a slice
with arrays (see ``ledgerscope.functions.pairwise``). It returns what its caller needs to know for each
name, or row pairs where those are asked for, but never a row for every pair of names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.pairwise import Texts, similar_texts
from ledgerscope.operators.window_join import SLICE, band_slices

#: The most names of one side in a slice, since a task keeps its slice in memory.
MOST_NAMES = 50_000
DAY = 86_400_000_000


def _texts(names: list[str]) -> Texts:
    parts = [name.rpartition(":") for name in names]
    return Texts([text for _, _, text in parts], np.array([int(digits or 0) for digits, _, _ in parts], np.int64))


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_date(column.type):
        column = column.cast(pa.int32())
    return column.cast(pa.int64()).to_numpy()


def _side(names: DataFrame, in_ledger: bool) -> DataFrame:
    end = "ledger" if in_ledger else "bank"
    return names.where(F.col("in_ledger") == in_ledger).select(*[F.col(c).alias(f"{c}_{end}") for c in ("name", "day", "first", "last", "open")])


def times_with_similar(names: DataFrame, threshold: int, days: int, rows_per_split: int) -> DataFrame:
    """When on its day a row of each name has a similar name of the other side in its window.

    names has in_ledger, name, day, the first and last time on that day in microseconds, and open; pairs of
    two names that are not open are left out. The result has in_ledger, name and day; a row of the
    name matches if it is at ``since`` or later, or at ``until`` or earlier. ``may`` says that there are
    stems of which only the digits tell whether they are similar.
    """
    left, right = band_slices(
        _side(names, True), _side(names, False), left_key="name_ledger", right_key="name_bank", left_time="day_ledger", right_time="day_bank",
        before_days=days, after_days=days + 1, rows_per_split=rows_per_split, most_rows=MOST_NAMES,
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names = np.array(left["name_ledger"].to_pylist(), object), np.array(right["name_bank"].to_pylist(), object)
        (first_l, last_l), (first_b, last_b) = ([_numbers(t[f"{c}_{end}"]) for c in ("first", "last")] for t, end in ((left, "ledger"), (right, "bank")))
        day = _numbers(left["day_ledger"]), _numbers(right["day_bank"])
        open_l, open_b = (t[f"open_{end}"].to_numpy() for t, end in ((left, "ledger"), (right, "bank")))
        since, until, may = ([np.full(len(n), value) for n in names] for value in (DAY, -1, False))
        for some_l, some_b in ((np.flatnonzero(open_l), np.arange(len(open_b))), (np.flatnonzero(~open_l), np.flatnonzero(open_b))):
            for i, j, score in similar_texts(_texts(names[0][some_l]), _texts(names[1][some_b]), threshold):
                i, j, sure = some_l[i], some_b[j], score > threshold
                may[0][i[~sure]] = may[1][j[~sure]] = True
                i, j = i[sure], j[sure]
                gap = day[0][i] - day[1][j]
                start, end = gap == -days, gap == days + 1  # on all days between them, any two times are in the window
                np.minimum.at(since[0], i, np.where(start, first_b[j], np.where(end, DAY, 0)))
                np.maximum.at(until[0], i, np.where(end, last_b[j] - 1, -1))
                np.minimum.at(since[1], j, np.where(end, first_l[i] + 1, np.where(start, DAY, 0)))
                np.maximum.at(until[1], j, np.where(start, last_l[i], -1))
        return pa.concat_tables([
            pa.table({"in_ledger": np.full(len(names[s]), s == 0), "name": pa.array(names[s], pa.string()), "day": pa.array(day[s], pa.int64()), "since": since[s], "until": until[s], "may": may[s]}).filter((since[s] < DAY) | (until[s] >= 0) | may[s])
            for s in (0, 1)
        ])

    found = left.groupBy(*SLICE).cogroup(right.groupBy(*SLICE)).applyInArrow(compare, "in_ledger boolean, name string, day long, since long, until long, may boolean")
    return found.groupBy("in_ledger", "name", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        F.min("since").alias("since"), F.max("until").alias("until"), F.max("may").alias("may")
    )


def deciding_names(askers: DataFrame, others: DataFrame, back: int, ahead: int, threshold: int, by_score: bool, rows_per_split: int) -> DataFrame:
    """The similar names in which a row finds the lowest row of the other side in its window.

    askers has name and day; others has other, other_day and row, the lowest of that name and day. The
    window reaches from ``back`` days before a row to ``ahead`` days after it, where the time of day
    decides on the first and last day. A name on the days between is surely in the window, so only the best
    of them is kept, and on the first and last day only names that are better still. Best is the
    highest score with ``by_score``, then the lowest row. Returns name, day, other and score.
    """
    right = askers.select("name", "day")
    left, right = band_slices(
        others.select("other", "other_day", "row"), right, left_key="other", right_key="name", left_time="other_day", right_time="day",
        before_days=back, after_days=ahead, rows_per_split=rows_per_split, most_rows=MOST_NAMES,
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        names, others = right["name"].to_pylist(), left["other"].to_pylist()
        gap, row = _numbers(left["other_day"]) - _numbers(right["day"])[:1].sum(), _numbers(left["row"])
        inner = (gap > -back) & (gap < ahead)
        i, j, score = (np.concatenate(x) for x in zip(*[(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)), *similar_texts(_texts(names), _texts(others), threshold)]))
        order = np.lexsort((~inner[j], row[j], -score if by_score else score * 0, i))
        i, j, score = i[order], j[order], score[order]
        # Of each name's similar names from the best down, those up to the first that is surely in the window.
        before = np.cumsum(inner[j]) - inner[j]
        starts = np.flatnonzero(np.r_[True, np.diff(i) != 0]) if len(i) else np.zeros(0, np.int64)
        keep = before == np.repeat(before[starts], np.diff(np.r_[starts, len(i)]))
        i, j, score = i[keep], j[keep], score[keep]
        return pa.table({"name": right["name"].take(pa.array(i)), "day": right["day"].take(pa.array(i)), "other": left["other"].take(pa.array(j)), "score": score})

    found = left.groupBy(*SLICE).cogroup(right.groupBy(*SLICE)).applyInArrow(compare, "name string, day date, other string, score int")
    return found.distinct()


def similar_rows(ledger: DataFrame, bank: DataFrame, threshold: int, days: int, rows_per_split: int) -> DataFrame:
    """row_id_ledger, row_id_bank and score of every pair of rows with similar keys in the window.

    Each side has row_id, Date and key, with the side's name at their ends.
    """
    left, right = band_slices(
        ledger, bank, left_key="row_id_ledger", right_key="row_id_bank", left_time="Date_ledger", right_time="Date_bank",
        before_days=days, after_days=days + 1, rows_per_split=rows_per_split, most_rows=MOST_NAMES,
    )

    def by_key(table: pa.Table, end: str) -> tuple:
        """Distinct keys, how many rows each has, where they start, and the rows' ids and times in that order."""
        keys = pc.dictionary_encode(table[f"key_{end}"].combine_chunks())
        codes = keys.indices.to_numpy()
        order, count = np.argsort(codes, kind="stable"), np.bincount(codes, minlength=len(keys.dictionary))
        return _texts(keys.dictionary.to_pylist()), count, np.cumsum(count) - count, _numbers(table[f"row_id_{end}"])[order], _numbers(table[f"Date_{end}"])[order]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32))]
        if len(left) and len(right):
            (a, n_a, start_a, id_a, time_a), (b, n_b, start_b, id_b, time_b) = by_key(left, "ledger"), by_key(right, "bank")
            for i, j, score in similar_texts(a, b, threshold):
                n = n_a[i] * n_b[j]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                width = np.repeat(n_b[j], n)
                x, y = np.repeat(start_a[i], n) + nth // width, np.repeat(start_b[j], n) + nth % width
                gap = time_a[x] - time_b[y]
                near = (gap >= -days * DAY) & (gap < (days + 1) * DAY)
                found.append((id_a[x[near]], id_b[y[near]], np.repeat(score, n)[near]))
        return pa.table(dict(zip(("row_id_ledger", "row_id_bank", "score"), (np.concatenate(x) for x in zip(*found)))))

    return left.groupBy(*SLICE).cogroup(right.groupBy(*SLICE)).applyInArrow(compare, "row_id_ledger long, row_id_bank long, score int")
