"""Near-duplicate documents by one-permutation MinHash.

Each document is its set of distinct word shingles. One hash function deals the shingles into
bins, and the least hash of each bin is the signature. Empty bins copy a full one, which a
hash of the bin's own number picks, so that sparse documents keep independent bins. Bands of
bins make the buckets. Equal sets are collapsed first. Within a bucket, every document is
compared with only two centres, in the shape of a star, and links are confirmed on full sets.
Buckets that still hold unconnected documents then compare each of those with the others. A
sketch of every set bounds how many shingles two sets differ in, so that only pairs close to
the limit are formed and confirmed, and no link that the buckets offer is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_slices, stored
from ledgerscope.llm.components import components
from ledgerscope.llm.words import LOWER, grams, mix, word_hashes
from ledgerscope.session import ship_code

#: Documents with a similarity of 0.8 share one of 28 bands of 6 bins with a chance of 0.9998.
BANDS, ROWS = 28, 6
#: A sketch has one bit for the parity of the shingles that hash to it, so two sketches never
#: differ in more bits than the sets in shingles. Sets of up to SKETCH_SET shingles are sketched
#: whole. Larger ones are halved by hash until they fit, and the bound then holds with a slack of
#: SLACK standard deviations (a miss in about three million).
SKETCH_WORDS, SKETCH_SET, SLACK = 16, 512, 5


@lru_cache(maxsize=4)
def _fallbacks(bins: int, tries: int = 1536) -> np.ndarray:
    """For each bin, the bins that it copies if it is empty, in order of preference."""
    draws = mix(np.arange(bins * tries) + (1 << 40)) % np.uint64(bins)
    return draws.astype(np.int64).reshape(bins, tries)


def signature(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One value per bin for a sorted, non-empty set of 64-bit hashes."""
    place = (shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
    full, first = np.unique(place.astype(np.int64), return_index=True)
    values, filled = np.zeros(bins, np.uint64), np.zeros(bins, bool)
    values[full], filled[full] = shingles[first], True
    empty = np.flatnonzero(~filled)
    if len(empty):
        options = _fallbacks(bins)
        tries = min(options.shape[1], 8 + 8 * bins // len(full))
        options = options[empty, :tries]
        values[empty] = values[options[np.arange(len(empty)), filled[options].argmax(axis=1)]]
    return values


def halvings(size: int) -> int:
    """How often a set of that size is halved to fit its sketch."""
    return max(0, (size - 1) // SKETCH_SET).bit_length()


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bits of a sorted set, halved as often as its size asks for, then once more often."""
    parts = []
    for times in (halvings(len(shingles)), halvings(len(shingles)) + 1):
        kept = shingles[: np.searchsorted(shingles, np.uint64((1 << 64 - times) - 1), "right")]
        odd = np.bincount((mix(kept) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
        parts.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
    return np.concatenate(parts)


def _close(percent: int) -> Column:
    """Whether the sketches and sizes of rows x and y allow a similarity of that percentage."""
    times = F.greatest("x.halvings", "y.halvings")
    first = [F.when(F.col(f"{side}.halvings") < times, SKETCH_WORDS).otherwise(0) for side in "xy"]
    words = [[F.get(f"{side}.sketch", at + i) for i in range(SKETCH_WORDS)] for side, at in zip("xy", first, strict=True)]
    apart = reduce(add, (F.bit_count(one.bitwiseXOR(other)) for one, other in zip(*words, strict=True)))
    limit = (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent) / (100 + percent) / F.pow(F.lit(2.0), times)
    sizes = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    unlike = F.abs(F.col("x.halvings") - F.col("y.halvings")) > 1
    return sizes & (unlike | (apart <= limit + F.when(times > 0, SLACK * F.sqrt(limit)).otherwise(0)))


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key a band for every row of signatures."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for column in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
        keys = mix(keys ^ column)
    return keys.view(np.int64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For every text its sorted distinct shingles of that many words, lower-cased."""
    hashes, bounds = word_hashes(texts, LOWER)
    runs = grams(hashes, size)
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if 0 < end - begin < size:
            yield grams(hashes[begin:end], end - begin)
        else:
            yield np.unique(runs[begin : max(begin, end - size + 1)])


def _signed(docs: DataFrame, size: int) -> DataFrame:
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch["text"], size))
        sizes = np.array([len(s) for s in sets])
        signatures = np.array([signature(s) if len(s) else np.zeros(BANDS * ROWS, np.uint64) for s in sets])
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            "halvings": [halvings(n) for n in sizes.tolist()],
            "sketch": pa.array([sketch(s) for s in sets], pa.list_(pa.int64())),
            "bands": pa.array(list(band_keys(signatures)), pa.list_(pa.int64())),
        })

    return map_slices(docs.select("doc_id", "text"), rows, "doc_id long, n_shingles long, set_id binary, halvings long, sketch array<long>, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s.tobytes() for s in shingle_sets(batch["text"], size)]
        return pa.RecordBatch.from_pydict({"node": batch["doc_id"], "shingles": pa.array(sets, pa.binary())})

    return map_slices(docs, rows, "node long, shingles binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text).

    Documents are linked if their shingle sets share at least percent of their union, and
    component_id is the smallest doc_id reachable. A text with fewer words than a shingle is
    one shingle. Null and empty texts, and rows without a doc_id, are linked with nothing and
    kept. Rows that share a doc_id are one document: they stay or go together. Other columns
    are ignored.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signed(docs, shingle_words))
    known = signed.where("doc_id IS NOT NULL AND set_id IS NOT NULL")
    classes = stored(known.groupBy("set_id").agg(F.min("doc_id").alias("node")))
    nodes = known.join(classes, "set_id").where("doc_id = node").select("node", "n_shingles", "halvings", "sketch", "bands")
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    ends = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    buckets = stored(buckets.join(ends, "bucket"))

    crowded = buckets.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(_full_sets(docs.join(crowded, "doc_id", "left_semi"), shingle_words).dropDuplicates(["node"]))
    spokes = buckets.select(F.explode(F.array("low", "high")).alias("a"), F.col("node").alias("b")).where("a <> b")
    spokes = spokes.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(_confirmed(spokes, sets, percent))

    joined = components(links)
    member = buckets.select("bucket", "node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = member.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = groups.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    member = member.join(main.select("bucket", F.col("main.component").alias("main")), "bucket")
    member = stored(member.join(nodes.drop("bands"), "node"))
    apart = (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.component") != F.col("y.component"))
    rest = member.where("component <> main").alias("x").join(member.alias("y"), apart & _close(percent))
    rest = rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct().join(spokes, ["a", "b"], "left_anti")
    more = stored(_confirmed(rest, sets, percent))

    joined = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    by_class = classes.join(joined, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(by_class, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of docs without near copies of another, with all their columns unchanged."""
    gone = near_duplicates(docs, shingle_words, percent).where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")
