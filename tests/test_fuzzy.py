"""The description match agrees with a brute-force reference computed in plain Python."""

import datetime as dt
import os
import unicodedata

import pytest
import regex

from ledgerscope.functions.similarity import lcs_length_py
from ledgerscope.operators import fuzzy
from ledgerscope.operators.window_join import band_pairs
from ledgerscope.sources.tables import read_bank, read_ledger

WORD = regex.compile(r"[\p{L}\p{N}]+")


def key(text):
    if text is None:
        return ""
    kept = "".join(ch for ch in text if not 128 <= ord(ch) <= 255)
    return " ".join(sorted(WORD.findall(kept.lower())))


def lcs_dp(a, b):
    prev = [0] * (len(a) + 1)
    for ch in b:
        cur = [0]
        for i, x in enumerate(a, 1):
            cur.append(prev[i - 1] + 1 if x == ch else max(prev[i], cur[-1]))
        prev = cur
    return prev[-1]


def score(a, b):
    if not a or not b:
        return 0
    return round(200 * lcs_dp(a, b) / (len(a) + len(b)))


def brute_candidates(ledger_rows, bank_rows, threshold=80, days=2):
    out = {}
    lo, hi = dt.timedelta(days=-days), dt.timedelta(days=days + 1)
    for l in ledger_rows:
        if l["Transaction_ID"] is not None or l["Date"] is None:
            continue
        for b in bank_rows:
            if b["Transaction_ID"] is not None or b["Date"] is None:
                continue
            if not lo <= l["Date"] - b["Date"] < hi:
                continue
            s = score(key(l["Description"]), key(b["Description"]))
            if s > threshold:
                out[(l["row_id"], b["row_id"])] = s
    return out


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ("Payment, ACME-Corp", "acme corp payment", 100),
        ("payment", "payments", 93),
        ("abcdefgh", "abcdefgx", 88),
        ("acme corp payment", "acme corp pay", 87),
        ("abcde", "abcdx", 80),
        ("sale", "sole", 75),
    ],
)
def test_score_examples(a, b, expected):
    assert score(key(a), key(b)) == expected
    ka, kb = key(a), key(b)
    assert round(200 * lcs_length_py(ka, kb) / (len(ka) + len(kb))) == expected


def test_bit_parallel_lcs_matches_dynamic_programming():
    import random

    rnd = random.Random(7)
    for _ in range(300):
        a = "".join(rnd.choice("abcé ") for _ in range(rnd.randint(0, 40)))
        b = "".join(rnd.choice("abcé ") for _ in range(rnd.randint(0, 40)))
        assert lcs_length_py(a, b) == lcs_dp(a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_candidates_match_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ledger, bank = read_ledger(spark, tables), read_bank(spark, tables)
    pool_l = [r.asDict() for r in ledger.filter("Transaction_ID IS NULL").collect()]
    pool_b = [r.asDict() for r in bank.filter("Transaction_ID IS NULL").collect()]
    want = brute_candidates(pool_l, pool_b)
    got = {(r["row_id_ledger"], r["row_id_bank"]): r["score"] for r in fuzzy.fuzzy_candidates(ledger, bank).collect()}
    assert got == want
    matched = fuzzy.rows_with_candidates(ledger, bank).collect()
    assert sorted(r["row_id_ledger"] for r in matched if r["row_id_bank"] is None) == sorted({l for l, _ in want})
    assert sorted(r["row_id_bank"] for r in matched if r["row_id_ledger"] is None) == sorted({b for _, b in want})
    best = {}
    for (l, b), points in want.items():
        best[l] = min(best.get(l, (0, 0)), (-points, b))
    assert sorted(tuple(r) for r in fuzzy.best_matches(ledger, bank).collect()) == sorted((l, b, -points) for l, (points, b) in best.items())
    pairs = fuzzy.date_window_pairs(ledger, bank)
    assert pairs.count() == pairs.select("row_id_ledger", "row_id_bank").distinct().count()


def test_matched_rows_at_the_ends_of_the_window(spark):
    """Each gap between a ledger and a bank row stands in a month of its own."""
    gaps = [dt.timedelta(days=n, microseconds=m) for n in (-3, -2, 0, 2, 3) for m in (-1, 0, 1)]
    schema = "row_id long, Date timestamp_ntz, Description string, Transaction_ID string"
    cases = [(gap, text, time) for gap in gaps for text in ("payment to kestrel", "payment to kestrels") for time in (0, 14)]
    at = [dt.datetime(2020 + i // 12, i % 12 + 1, 10, time) for i, (_, _, time) in enumerate(cases)]
    ledger = spark.createDataFrame([(i, at[i] + gap, "Payment to Kestrel", None) for i, (gap, _, _) in enumerate(cases)], schema)
    bank = spark.createDataFrame([(i, at[i], text, None) for i, (_, text, _) in enumerate(cases)], schema)
    inside = [i for i, (gap, _, _) in enumerate(cases) if dt.timedelta(days=-2) <= gap < dt.timedelta(days=3)]
    matched = fuzzy.rows_with_candidates(ledger, bank).collect()
    assert sorted(r[0] for r in matched if r[1] is None) == sorted(r[1] for r in matched if r[0] is None) == inside
    assert sorted(tuple(r) for r in fuzzy.best_matches(ledger, bank).collect()) == [(i, i, 100 if cases[i][1].endswith("l") else 97) for i in inside]


def test_matched_rows_of_a_hot_description_form_no_pairs(spark):
    """Both sides hold 100,000 rows of one description on one day; their pairs would be 10 billion."""
    rows = spark.range(100_000).selectExpr(
        "id AS row_id", "timestamp_ntz'2023-05-10 10:00:00' AS Date", "'Card settlement batch' AS Description", "CAST(NULL AS string) AS Transaction_ID"
    )
    assert fuzzy.rows_with_candidates(rows, rows).count() == 200_000
    best = fuzzy.best_matches(rows, rows)
    assert best.count() == 100_000 and best.where("row_id_bank = 0 AND score = 100").count() == 100_000


def test_descriptions_are_compared_through_their_stems(spark):
    """A million descriptions with numbers of their own on one day have few stems to compare."""
    schema = "id AS row_id", "timestamp_ntz'2023-05-10 10:00:00' AS Date", "concat('Invoice ', 1000000 + id, ' ', element_at(array('Kestrel Supplies Ltd', 'Harbour Textiles', 'Moor Freight'), cast(id % 3 + 1 AS int))) AS Description", "CAST(NULL AS string) AS Transaction_ID"
    ledger, bank = spark.range(500_000).selectExpr(*schema), spark.range(500_000, 1_000_000).selectExpr(*schema)
    stems = fuzzy.similar_stems(*fuzzy._stored_pools(ledger, bank), 80, 2, 3000).collect()
    assert len(stems) == 3 and all(r["must"] for r in stems if "kestrel" in r["stem_ledger"])
    kestrel = ledger.where("Description LIKE '%Kestrel%'"), bank.where("Description LIKE '%Kestrel%'")
    assert fuzzy.rows_with_candidates(*kestrel).count() == sum(df.count() for df in kestrel)


def test_array_comparison_finds_every_similar_pair():
    import random

    from ledgerscope.functions.pairwise import Texts, similar_texts

    rnd = random.Random(3)
    text = lambda: "".join(rnd.choice("aab cdé漢") for _ in range(rnd.choice([0, 1, 3, 7, 20, 63, 64, 65, 70])))
    one, other = [text() for _ in range(80)], [text() for _ in range(60)]
    other += one[:10] + [t[1:] + "a" for t in one]
    for threshold in (50, 80):
        want = {(i, j, s) for i, a in enumerate(one) for j, b in enumerate(other) if (s := score(a, b)) > threshold}
        got = [pair for found in similar_texts(Texts(one), Texts(other), threshold) for pair in zip(*(x.tolist() for x in found))]
        assert len(got) == len(want) and set(got) == want


def test_many_different_names_on_one_day_are_compared(spark):
    """20,000 names of random letters a side make 400 million pairs; each has one similar name, a letter longer."""
    name = "translate(substr(sha2(CAST(id AS string), 256), 1, 30), '0123456789', 'ghijklmnop')"
    rows = lambda text: spark.range(20_000).selectExpr("id AS row_id", "timestamp_ntz'2023-05-10 10:00:00' AS Date", f"{text} AS Description", "CAST(NULL AS string) AS Transaction_ID")
    ledger, bank = rows(name), rows(f"concat({name}, 'x')")
    assert fuzzy.rows_with_candidates(ledger, bank).count() == 40_000
    assert fuzzy.best_matches(ledger, bank).where("row_id_ledger = row_id_bank AND score = 98").count() == 20_000


def test_stem_bounds_hold_for_all_digits(spark):
    import random

    from pyspark.sql import functions as F

    from ledgerscope.functions.similarity import stem_bounds

    rnd = random.Random(5)
    text = lambda: "".join(rnd.choice("aab 1122") for _ in range(rnd.randint(1, 14)))
    pairs = [(a, b, score(a, b)) for a, b in ((text(), text()) for _ in range(3000))]
    stem = lambda t: "".join(c for c in t if not c.isdigit())
    rows = [(stem(a), stem(b), len(a) - len(stem(a)), len(b) - len(stem(b)), lcs_dp(stem(a), stem(b)), s) for a, b, s in pairs]
    for threshold in (50, 71, 80):
        may, must = stem_bounds(F.col("a"), F.col("b"), F.col("m"), F.col("n"), threshold)
        df = spark.createDataFrame(rows, "a string, b string, m int, n int, _lcs int, score int")
        assert df.where((F.col("score") > threshold) & ~may).count() == 0
        assert df.where((F.col("score") <= threshold) & must).count() == 0


def test_salted_window_join_gives_the_same_pairs(spark, sf001):
    ledger, bank = read_ledger(spark, sf001), read_bank(spark, sf001)
    plain = fuzzy.date_window_pairs(ledger, bank)
    salted = fuzzy.date_window_pairs(ledger, bank, rows_per_split=2)
    assert sorted(plain.collect()) == sorted(salted.collect())
    cands = fuzzy.fuzzy_candidates(ledger, bank)
    cands_salted = fuzzy.fuzzy_candidates(ledger, bank, rows_per_split=3)
    assert sorted(cands.collect()) == sorted(cands_salted.collect())


def test_window_join_plans_an_equi_join(spark, sf001):
    ledger, bank = read_ledger(spark, sf001), read_bank(spark, sf001)
    plan = fuzzy.date_window_pairs(ledger, bank)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_statuses_partition_every_row(spark, sf001):
    ledger, bank = read_ledger(spark, sf001), read_bank(spark, sf001)
    cands = fuzzy.fuzzy_candidates(ledger, bank)
    status = fuzzy.ledger_match_status(ledger, bank, cands)
    assert status.count() == ledger.count() == status.select("row_id").distinct().count()
    counts = {r["status"]: r["count"] for r in status.groupBy("status").count().collect()}
    assert counts.get("fuzzy_matched", 0) == fuzzy.fuzzy_best_match(cands).count()
    assert counts.get("unmatched", 0) == fuzzy.ledger_unmatched(ledger, cands).count()
    bstatus = fuzzy.bank_match_status(ledger, bank, cands)
    assert bstatus.count() == bank.count()


def test_best_match_prefers_score_then_lowest_bank_id(spark):
    cands = spark.createDataFrame(
        [(1, 10, 90), (1, 5, 90), (1, 3, 85), (2, 7, 100), (2, 8, 100)],
        "row_id_ledger bigint, row_id_bank bigint, score int",
    )
    best = {r["row_id_ledger"]: (r["row_id_bank"], r["score"]) for r in fuzzy.fuzzy_best_match(cands).collect()}
    assert best == {1: (5, 90), 2: (7, 100)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_candidates_keep_their_promise(spark, data_root, folder):
    """Only exact pairs with exact scores, none twice, every score-100 pair, 99% of the rest."""
    tables = os.path.join(data_root, folder)
    ledger, bank = read_ledger(spark, tables), read_bank(spark, tables)
    exact = {(r[0], r[1]): r[2] for r in fuzzy.fuzzy_candidates(ledger, bank).collect()}
    rows = fuzzy.approx_fuzzy_candidates(ledger, bank).collect()
    approx = {(r[0], r[1]): r[2] for r in rows}
    assert len(approx) == len(rows)
    assert all(exact.get(pair) == score for pair, score in approx.items())
    assert all(pair in approx for pair, score in exact.items() if score == 100)
    assert len(approx) >= 0.99 * len(exact)


def test_pairs_are_tested_without_adding_intervals(spark):
    """Window bounds are columns of the rows, since adding an interval for every pair takes most of the time."""
    days = [(day, dt.datetime(2023, 5, day), None) for day in range(1, 6)]
    ledger, bank = (spark.createDataFrame(days, "row_id long, Date timestamp_ntz, Transaction_ID string").repartition(2) for _ in range(2))
    pairs = fuzzy.date_window_pairs(ledger, bank)
    assert pairs.count() == 19
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    tests = [line for line in plan.splitlines() if "Date_ledger" in line and ("Join" in line or "Filter" in line) and "<" in line]
    assert tests and not any("interval" in line.lower() for line in tests)


def test_equal_key_window_join_pairs_only_equal_values(spark):
    left = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), "a"), (2, dt.datetime(2024, 1, 1), "b"), (3, dt.datetime(2024, 1, 1), None)],
        "l bigint, lt timestamp_ntz, lk string",
    )
    right = spark.createDataFrame(
        [(10, dt.datetime(2024, 1, 2), "a"), (11, dt.datetime(2024, 1, 2), "b"), (12, dt.datetime(2024, 1, 9), "a"), (13, dt.datetime(2024, 1, 1), None)],
        "r bigint, rt timestamp_ntz, rk string",
    )
    pairs = band_pairs(
        left, right, left_key="l", right_key="r", left_time="lt", right_time="rt",
        before_days=2, after_days=3, rows_per_split=1, equal=("lk", "rk"),
    )
    assert sorted((p["l"], p["r"]) for p in pairs.collect()) == [(1, 10), (2, 11)]


def test_similar_texts_that_end_with_a_full_block():
    from ledgerscope.functions.pairwise import PAIRS_AT_ONCE, Texts, similar_texts

    some, others = Texts(["payment"] * 256), Texts(["payments"] * (PAIRS_AT_ONCE // 256))
    assert sum(len(i) for i, _, _ in similar_texts(some, others, 80)) == PAIRS_AT_ONCE


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_key_level_plan_gives_the_exact_candidates(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ledger, bank = read_ledger(spark, tables), read_bank(spark, tables)
    by_rows = sorted(tuple(r) for r in fuzzy.fuzzy_candidates(ledger, bank).collect())
    by_keys = sorted(tuple(r) for r in fuzzy.fuzzy_candidates(ledger, bank, by_key=True).collect())
    assert by_keys == by_rows
