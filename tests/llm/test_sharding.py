"""Shards of records: what moves when shards change, and the files that hold them."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerscope.llm.sharding import assign, shard_of, write_shards

ROWS = [(i * 17 if i % 50 else 5, f"text {i}", "clash") for i in range(3000)] + [(None, None, None), (None, "x", "clash"), (5, None, None)]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, slot string").repartition(4)


def test_slots_are_gapless_and_keys_stay_together(rows):
    got = assign(rows, [1.0] * 7).collect()
    assert len(got) == len(ROWS)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shards[r["doc_id"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter(r[:2] for r in ROWS)


def test_shares_follow_weights_and_few_keys_move(spark):
    keys = spark.range(40000)
    weights = [1.0, 3.0, 0.0, 2.0]
    before, grown, lighter = (shard_of(F.col("id"), w) for w in (weights, [*weights, 2.0], [1.0, 3.0, 0.0, 1.0]))
    got = keys.select(before, grown, lighter).collect()
    counts = Counter(r[0] for r in got)
    assert counts[2] == 0
    assert all(abs(counts[s] / 40000 - w / 6) < 0.01 for s, w in enumerate(weights))
    moved = [r[1] for r in got if r[0] != r[1]]
    assert set(moved) == {4} and abs(len(moved) / 40000 - 0.25) < 0.01
    assert {r[0] for r in got if r[0] != r[2]} == {3}
    with pytest.raises(ValueError):
        shard_of(F.col("id"), [0.0, 0.0])


def test_shards_are_written_whole(spark, rows, tmp_path):
    write_shards(rows, str(tmp_path / "shards"), [1.0, 2.0, 1.0])
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter((r["doc_id"], r["text"]) for r in back.collect()) == Counter(r[:2] for r in ROWS)
    assert {p.name for p in (tmp_path / "shards").glob("shard=*")} == {"shard=0", "shard=1", "shard=2"}
    assert assign(rows.limit(0), [1.0, 1.0]).count() == 0
