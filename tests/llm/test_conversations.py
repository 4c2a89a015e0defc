"""Tries, repairs and shards against plain restatements. All conversations are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from conversation_rules import in_order, repaired, trie
from ledgerscope.llm import conversation_repair, prefix_trie
from ledgerscope.llm.conversation_repair import edit_log, reports
from ledgerscope.llm.prefix_trie import described

SCHEMA = "conv_id long, turn long, role string, text string, depth string, n long"


def conversations(count=120, seed=3):
    """Rows of SCHEMA: shared beginnings, copies, one very common conversation, long ones, nulls."""
    rng = random.Random(seed)
    known, rows = [[]], []
    for conv_id in range(-5, count):
        turns = rng.choice(known)[: rng.randint(0, 12)] + [(rng.choice(["user", "assistant", "system", None]), rng.choice(["a.", "b", "", "é?", None])) for _ in range(rng.choice([0, 1, 2, 5, 30]))]
        turns = known[5] if conv_id > 5 and conv_id % 3 == 0 else turns
        known.append(turns)
        gap = rng.randint(1, 3) * 2000
        rows += [(conv_id * 7919, i * gap if i or conv_id % 2 else None, *turn, "clash", 1) for i, turn in enumerate(turns)]
    rows += [(None, 1, "user", "x", None, None), (3, 4, "user", "tie", None, None), (3, 4, "assistant", "tie", None, None), (3, 4, "user", "tie", None, None)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [3, 4])
def test_trie(spark, seed):
    rows = conversations(seed=seed)
    ids = [(i,) for i in [*range(5000, 5004), 3, None]]
    paths = {c: [t[1:] for t in turns] for c, turns in in_order(rows).items()} | {i: [] for i in range(5000, 5004)}
    got = described(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(ids, "conv_id long")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == trie(paths)


def test_trie_of_few_rows(spark):
    one = spark.createDataFrame([(7, None, None, None)], SCHEMA.rsplit(",", 2)[0])
    none = hashlib.sha256(b"").hexdigest()
    assert {tuple(r) for r in described(one).collect()} == {(7, 0, None, 1, 1, 1, 0, none), (7, 1, 7, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())}
    assert described(one.limit(0)).collect() == []


def test_long_member_lists_are_digested_whole(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN_BITS", 3)
    ends = spark.range(-40, 500).select(F.col("id").alias("member"), (F.col("id") % 2).alias("conv_id"), F.lit(1).cast("long").alias("depth"))
    got = {r["conv_id"]: r["ends_sha256"] for r in prefix_trie.member_digests(ends.where("conv_id >= 0")).collect()}
    assert got == {k: hashlib.sha256(",".join(str(i) for i in range(-40, 500) if i % 2 == k and (k == 0 or i > 0)).encode()).hexdigest() for k in (0, 1)}


def damaged_conversations(count=300, seed=1):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut", " ", "", " ", "done. \n", "more"]
    return [
        (c, rng.choice([None, i, i, i, i, i + 3]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts) + rng.choice(["", "", str(i) + "."]), None, None)
        for c in range(count) for i in range(rng.randint(0, 4))
    ]


def test_repairs(spark):
    rows = damaged_conversations()
    want = {c: repaired(turns) for c, turns in in_order(rows).items()}
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {r["conv_id"]: tuple(r)[1:] for r in reports(turns).collect()} == want


def test_long_conversations_wait_on_disk(monkeypatch):
    """The same edits whether rows are held in memory, in files, or cut into many batches."""
    import pyarrow as pa

    rng = random.Random(8)
    rows = [(c, i, "user", "x", None, rng.randrange(conversation_repair.KINDS)) for c, n in ((1, 3), (2, 4000), (3, 1)) for i in range(n)]
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("kind", pa.int32())])
    whole = pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    log = lambda batches: [r for b in conversation_repair._logged(iter(batches)) for r in b.to_pylist()]
    want = log([whole])
    monkeypatch.setattr(conversation_repair, "HELD_BYTES", 100)
    monkeypatch.setattr(conversation_repair, "WALKED", 37)
    assert log([whole.slice(i, 11) for i in range(0, len(rows), 11)]) == want
    assert sum(r["edit"] != "I" for r in want) == len(rows)
    assert len(conversation_repair.STEPS_TAKEN.back) < 5000


def test_edits_keep_every_turn_and_its_text(spark):
    rows = damaged_conversations(seed=2)
    turns = spark.createDataFrame(rows, SCHEMA)
    log = edit_log(turns)
    before = log.where("edit <> 'I'").select("conv_id", "turn", F.col("old_role").alias("role"), "text")
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), "text")
    assert before.exceptAll(given).count() == 0 and given.exceptAll(before).count() == 0
    ids = spark.createDataFrame([(-1,), (0,), (None,)], "conv_id long")
    assert {r["conv_id"]: r["audit"] for r in reports(turns, ids).collect()}.keys() == {-1, 0}
    assert reports(turns.limit(0), ids).where("conv_id = -1").first()[1:-1] == (0, 0, 0, 0, 0, 0, "")
    assert reports(turns.limit(0)).count() == 0
