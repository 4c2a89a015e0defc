"""The roll-forward of open items agrees with looking at every row at every month's end."""

import datetime as dt
import os

import pytest

from ledgerscope.operators import fuzzy
from ledgerscope.operators.rollforward import open_items_rollforward
from ledgerscope.plans import jobs
from ledgerscope.sources.tables import read_table


def plain(sides, pairs):
    loaded = {(s, r["row_id"]): r["loaded_at"] for s, rows in sides.items() for r in rows}
    others = {key: [] for key in loaded}
    ids = {}
    for s, rows in sides.items():
        for r in rows:
            if r["Transaction_ID"] is not None:
                ids.setdefault((s, r["Transaction_ID"]), []).append(r["loaded_at"])
    for l, b in pairs:
        others["ledger", l].append(loaded["bank", b])
        others["bank", b].append(loaded["ledger", l])
    first, last = min(loaded.values()), max(loaded.values())
    months = [dt.date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]
    out = []
    for s, other in (("ledger", "bank"), ("bank", "ledger")):
        before = set()
        for month in months:
            end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
            now = {
                i for i, r in enumerate(sides[s])
                if r["loaded_at"] < end and not any(t < end for t in others[s, r["row_id"]] + ids.get((other, r["Transaction_ID"]), []))
            }
            amounts = [abs(sides[s][i]["Amount"]) for i in now if sides[s][i]["Amount"] is not None]
            total = sum(a for a in amounts if a < float("inf"))
            out.append((s, month, len(before), len(now - before), len(before - now), len(now), pytest.approx(total)))
            before = now
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_months_match_the_rows_open_at_their_ends(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    ledger, bank = (read_table(spark, tables, name) for name in ("ledger_entries", "bank_lines"))
    pairs = [(r[0], r[1]) for r in fuzzy.fuzzy_candidates(ledger, bank).collect()]
    got = sorted(tuple(r) for r in jobs.open_items_rollforward(spark, tables).collect())
    assert got == plain({"ledger": ledger.collect(), "bank": bank.collect()}, pairs)


def test_empty_tables_have_no_months(spark):
    rows = spark.createDataFrame([], "row_id long, Date timestamp_ntz, Amount double, Description string, Transaction_ID string, loaded_at timestamp_ntz")
    assert open_items_rollforward(rows, rows).count() == 0
