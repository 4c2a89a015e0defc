"""Operators that compare, mix or pack documents, against plain restatements."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpus import LOWER, SCHEMA, documents, groups, words
from ledgerscope.llm import mixing
from ledgerscope.llm.components import components
from ledgerscope.llm.embedding_duplicates import lattice_points, near_duplicate_vectors
from ledgerscope.llm.mixing import mix, mixed_documents
from ledgerscope.llm.near_duplicates import halvings, keep_one_each, near_duplicates, sketch
from ledgerscope.llm.packing import Limits, best_fit, pack
from ledgerscope.llm.repeated_passages import remove_repeats
from ledgerscope.llm.web_archive import CaptureIndex, read_archives, url_key, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


def test_repeated_passages(docs):
    texts = {r["doc_id"]: words(r["text"]) for r in docs.collect()}
    first = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 12):
            first.setdefault(tuple(texts[i][k : k + 13]), i)
    want = {}
    for i, own in texts.items():
        cut = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        want[i] = (len(own), len(cut), " ".join(w for k, w in enumerate(own) if k not in cut))
    assert {r["doc_id"]: tuple(r)[1:4] for r in remove_repeats(docs).collect()} == want
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, size):
    sets = {}
    for r in docs.collect():
        own = words((r["text"] or "").translate(LOWER))
        sets[r["doc_id"]] = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = groups(sets, linked)
    assert {tuple(r) for r in near_duplicates(docs, size).collect()} == {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}
    if size == 5:
        assert sorted(r["doc_id"] for r in keep_one_each(docs).collect()) == sorted(i for i in sets if least[i] == i)


@pytest.mark.parametrize("size", [1, 40, 512, 520, 3000])
def test_sketches_bound_the_difference(size):
    draw = np.random.default_rng(size)
    for changed in (0, size // 9, size // 2):
        pool = np.unique(draw.integers(0, 1 << 64, size + changed, np.uint64, endpoint=False))
        order = draw.permutation(pool)
        one, other = np.sort(order[:size]), np.sort(order[changed:])
        times = max(halvings(len(one)), halvings(len(other)))
        a, b = (np.split(sketch(s), 2)[times - halvings(len(s))] for s in (one, other))
        apart = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        expected = 2 * changed / 2**times
        assert apart <= expected + (5 * expected**0.5 if times else 0)
        assert apart >= expected / 2 - 5 * expected**0.5


def test_near_duplicates_without_ids_or_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, None), (4, None)], "doc_id long, text string")
    assert keep_one_each(rows).count() == 4
    assert near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((100, 101, 102), 100)


def test_mix(docs):
    rows = {r["doc_id"]: r for r in mix(docs).collect()}
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes = {r["doc_id"]: len(words(r["text"])) for r in docs.collect()}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    total, taken = Counter(), Counter()
    for i, r in rows.items():
        total[source[i]] += sizes[i]
        taken[source[i]] += r["taken"]
        assert r["taken"] <= 2 * sizes[i]
    names = sorted(total, key=lambda s: (s is None, s))
    weight = dict(zip(names, (3, 1, 2, 3), strict=True))
    low, high = 0.0, 1e9  # the common factor, by bisection
    for _ in range(200):
        factor = (low + high) / 2
        low, high = (factor, high) if sum(min(2 * total[s], factor * weight[s]) for s in names) < 1.5 * sum(total.values()) else (low, factor)
    for i, r in rows.items():
        assert r["target"] == pytest.approx(min(2 * total[source[i]], low * weight[source[i]]), rel=1e-6)
        assert r["source_size"] == total[source[i]]
        assert taken[source[i]] == pytest.approx(r["target"], rel=0.02)
    assert sorted(mix(docs.repartition(5)).collect()) == sorted(rows.values())
    copies = Counter(r["doc_id"] for r in mixed_documents(docs).collect())
    assert copies == Counter({i: round(r["taken"] / r["size"] + 1e-9) for i, r in rows.items() if r["size"] and r["taken"] / r["size"] >= 0.5})


def test_small_sources_reach_their_targets_beside_a_great_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 1 << 10)  # as if the corpus were 16,384 times as large
    rows = [(i, "w " * 4000, "great") for i in range(100)] + [(1000 + i, "w " * 50, f"small {i % 40}") for i in range(400)]
    taken = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy((F.col("doc_id") % 40 + F.when(F.col("doc_id") < 1000, 1000).otherwise(0)).alias("n"), "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    small = [r for r in taken if r["n"] < 1000]
    assert len(small) == 40 and all(r["source_size"] == 500 for r in small)
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.03) for r in small)
    great = [r for r in taken if r["n"] >= 1000]
    assert sum(r["taken"] for r in great) == pytest.approx(great[0]["target"], rel=0.03)


def test_no_document_exceeds_the_cap_beside_a_great_source(spark):
    rows = [(i, "w " * 900, "great") for i in range(400)]
    rows += [(1000 + 10 * s + i, "w " * (1 + (7 * s + 3 * i) % 37), f"small {s}") for s in range(300) for i in range(1 + s % 3)]
    taken = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(taken) == len(rows)
    assert all(r["taken"] <= 2 * r["size"] for r in taken)
    assert all(len(r["places"]) == (2 if r["taken"] > r["size"] else 1) for r in taken if r["taken"])


def test_every_prefix_of_the_mix_is_near_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH_WORDS", 20_000)
    rows = [(i, "w " * (20 + i % 50), "abc"[min(i % 10, 2)]) for i in range(4000)]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    at = mixed.select("source", F.size(F.split("text", " ")).alias("n"), F.spark_partition_id().alias("part")).collect()
    assert max(r["part"] for r in at) > 8
    whole = Counter()
    for r in at:
        whole[r["source"]] += r["n"]
    so_far = Counter()
    for part in range(max(r["part"] for r in at)):
        for r in at:
            so_far[r["source"]] += r["n"] * (r["part"] == part)
        for source, words in whole.items():
            assert so_far[source] / so_far.total() == pytest.approx(words / whole.total(), abs=0.03)


def test_rounds_settle_very_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 1 << 10)
    sources = spark.range(3000).selectExpr("1000 + id * id AS source_size", "1.5D * (1000 + id * id) AS target")
    planned = mixing.rounds(sources)
    assert planned[-1].least == 0 and all(a.least == b.below for a, b in zip(planned, planned[1:]))
    assert all(max(r.least, 1000) >= 100 * r.block for r in planned)


def test_mix_of_nothing(docs):
    assert mix(docs.limit(0)).count() == 0
    assert [r["taken"] for r in mix(docs.where("text IS NULL")).collect()] == [0]


def test_packed_pieces_hold_all_tokens(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = set()
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(r["doc_id"], k // 4096, k, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes())) for k in range(0, len(ids), 4096)}
    rows = pack(docs, TOKENIZER, with_ids=True).collect()
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == want and len(rows) == len(want)
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] for r in rows)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(sequences) <= sum(r["length"] for r in rows) // 4096 + 2
    assert pack(docs.limit(0), TOKENIZER).count() == 0


def test_pipeline_ends_with_token_ids(spark, docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted((r["doc_id"], [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]) for r in docs.where("length(text) < 2000").collect())
    rows = corpus_pipeline.sequence_packing(spark, docs.where("length(text) < 2000"), "").collect()
    assert sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows) == want


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 400, 300)
    limits = Limits(tokens=400, documents=3, attention=90_000, weights=(1.0, 0.5, 0.5))
    sequence, _ = best_fit(np.minimum(lengths, 300), limits, rule)
    for s in np.unique(sequence):
        own = np.minimum(lengths, 300)[sequence == s]
        assert own.sum() <= 400 and len(own) <= 3 and (own**2).sum() <= 90_000


def test_lattice_points_are_nearest():
    x = np.random.default_rng(2).normal(size=(200, 8))
    point, neighbour = lattice_points(x)
    for p in (point, neighbour):
        assert (p.sum(-1) % 4 == 0).all() and ((p % 2 == p[:, :1] % 2).all())
    basis = np.random.default_rng(3).integers(-1, 2, (4000, 8)) * 2
    steps = basis[basis.sum(-1) % 4 == 0]
    away = ((2 * x[:, None] - point[:, None] - steps[None]) ** 2).sum(-1).min(-1)
    assert (((2 * x - point) ** 2).sum(-1) <= away + 1e-9).all()


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(40, 16))
    close = [base[i % 8] * 3 + draw.normal(size=16) * s for i in range(120) for s in (0.1, 0.7)]
    rows = [(i, v.tolist()) for i, v in enumerate([*base, *close, base[0]])]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    odd = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0]), (905, [float("inf")] + [0.0] * 15)]
    linked = {(a, b) for a in units for b in units if a < b and units[a] @ units[b] >= 0.9}
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, n_links int")).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i, _ in odd)
    assert 0.9 * 2 * len(linked) <= sum(r["n_links"] for r in found.values()) <= 2 * len(linked)
    least = groups(units, linked)
    assert np.mean([found[i]["component_id"] == least[i] for i in units]) >= 0.95


def test_vectors_are_compared_within_their_length(spark):
    draw = np.random.default_rng(6)
    one, other = draw.normal(size=16), draw.normal(size=24)
    rows = [(i, (one * (i + 1)).tolist()) for i in range(3)] + [(10 + i, (other * (i + 1)).tolist()) for i in range(2)] + [(20, draw.normal(size=65).tolist()), (21, [*one.tolist(), 0.0])]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {0: (2, 0), 1: (2, 0), 2: (2, 0), 10: (1, 10), 11: (1, 10), 20: (0, 20), 21: (0, 21)}


def test_pages_sharing_an_id_are_archived_each_by_itself(spark, tmp_path):
    a, b = "a" * 1000, "b" * 1000
    rows = [(1, "http://x.example/", a), (1, "http://x.example/", b), (2, "http://y.example/", a), (3, "http://z.example/", b)]
    directory = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}")
    found = sorted((r["page_id"], r["record_type"], r["refers_to"] or 0) for r in read_archives(directory).collect())
    assert found == [(1, "revisit", 2), (1, "revisit", 3), (2, "response", 0), (3, "response", 0)]


def test_archives_round_trip(spark, tmp_path):
    html = "<p>ü</p>\r\n\r\nWARC/1.1\r\n" * 60
    rows = [(1, "http://b.example/x?q=1", html), (2, "https://B.example:80/X?q=1", html), (3, None, html), (4, "::", None), (5, "http://a.example/", "small"), (6, "http://a.example/", "small"), (None, "http://a.example/n", html)]
    directory = write_archives(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest long"), f"file://{tmp_path}")
    found = {r["page_id"]: tuple(r)[1:] for r in read_archives(directory).collect()}
    for page_id, _, text in rows:
        payload = (text or "").encode()
        revisit = page_id in (1, 2)
        assert found[page_id] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None)
    assert [c for _, c in CaptureIndex(directory).captures("http://a.example/")] == [b"small", b"small"]
    assert CaptureIndex(directory).captures("http://c.example/") == []
    assert url_key("http://User@www.Example.com:81/A?b") == "com,example,www:81)/a?b"
