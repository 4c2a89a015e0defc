"""One-to-one settlement agrees with taking the best pair again and again in plain Python."""

import os
import random

import pytest

from ledgerscope.operators import fuzzy, settle
from ledgerscope.sources.tables import read_bank, read_ledger


def one_by_one(candidates):
    ledger, bank, out = set(), set(), set()
    for less, l, b in sorted((-score, l, b) for l, b, score in candidates):
        if l not in ledger and b not in bank:
            ledger.add(l)
            bank.add(b)
            out.add((l, b, -less))
    return out


@pytest.mark.parametrize("pairs_per_task", [60, 400, 10_000])
def test_chunks_settle_what_a_sequence_of_best_pairs_does(spark, pairs_per_task):
    draw = random.Random(5)
    pairs = {(l, l + draw.randint(-6, 6)): draw.choice([81, 90, 100, 100]) for l in range(150) for _ in range(8)}
    rows = [(l, 1_000 + b, s) for (l, b), s in pairs.items()]
    candidates = spark.createDataFrame(rows, "row_id_ledger long, row_id_bank long, score int")
    got = [tuple(r) for r in settle.settle_by_score(candidates, pairs_per_task).collect()]
    assert len(got) == len(set(got)) and set(got) == one_by_one(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_row_is_settled_once_or_left_over(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ledger, bank = read_ledger(spark, tables), read_bank(spark, tables)
    candidates = fuzzy.fuzzy_candidates(ledger, bank)
    want = {(l, b, "description", s) for l, b, s in one_by_one(map(tuple, candidates.collect()))}
    ids = {}
    for side, df in enumerate((ledger, bank)):
        for r in sorted(df.where("Transaction_ID IS NOT NULL").collect(), key=lambda r: r["row_id"]):
            ids.setdefault(r["Transaction_ID"], ([], []))[side].append(r["row_id"])
    want |= {(l, b, "id", None) for sides in ids.values() for l, b in zip(*sides)}
    for side, df in enumerate((ledger, bank)):
        settled = {pair[side] for pair in want}
        left = [r["row_id"] for r in df.collect() if r["row_id"] not in settled]
        want |= {((None,) * side + (row,) + (None,) * (3 - side)) for row in left}
    got = [tuple(r) for r in settle.settle_one_to_one(ledger, bank, candidates).collect()]
    assert len(got) == len(want) and set(got) == want


def test_a_common_id_is_numbered_across_stretches(spark, monkeypatch):
    monkeypatch.setattr(settle, "ROW_IDS_PER_STRETCH", 10)
    rows = spark.range(95).selectExpr("id AS row_id", "'TX0000000001' AS Transaction_ID")
    other = spark.range(500, 540).selectExpr("id AS row_id", "'TX0000000001' AS Transaction_ID")
    none = spark.createDataFrame([], "row_id_ledger long, row_id_bank long, score int")
    got = {(r["row_id_ledger"], r["row_id_bank"]) for r in settle.settle_one_to_one(rows, other, none).collect()}
    assert got == {(i, 500 + i if i < 40 else None) for i in range(95)}
