"""Passages repeated across documents, by seed and extend.

Each document is reduced to winnowed anchors: of all short word runs in a stretch, the one with
the least hash. Any passage of the threshold length holds an anchor, and equal passages hold the
same one. Documents are joined on anchors that more than one of them has. Around these, matches
extend both ways to every run of the threshold length that holds the anchor, and runs that
overlap make up the maximal repeats. The document with the smallest doc_id keeps its copy.
Whole copies of a document are found first, by one hash each, and take no part in the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_slices, stored
from ledgerscope.llm.words import contents, grams, word_hashes

ANCHOR_WORDS = 6


def anchors(hashes: np.ndarray, length: int, anchor_words: int = ANCHOR_WORDS) -> np.ndarray:
    """For every run of length words, the hash of the anchor that it holds."""
    runs = grams(hashes, anchor_words)
    count = len(hashes) - length + 1
    least = runs[: max(0, count)].copy()
    for step in range(1, length - anchor_words + 1):
        np.minimum(least, runs[step : step + max(0, count)], out=least)
    return least


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64()))


def _copies(texts: DataFrame) -> DataFrame:
    """Per doc_id the contents (hashes) that a smaller doc_id has too."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds = word_hashes(batch["text"])
        content = contents(hashes, bounds).view(np.int64)
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_words": np.diff(bounds), "content": content})

    whole = stored(map_slices(texts, rows, "doc_id long, n_words long, content long").where("doc_id IS NOT NULL AND n_words > 0"))
    first = whole.groupBy("content", "n_words").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    later = whole.join(first, ["content", "n_words"]).where("doc_id > least")
    return stored(later.groupBy("doc_id").agg(F.collect_set("content").alias("copied")))


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, bool, np.ndarray]]:
    """For every row its word hashes, whether it is a whole copy, and its keys."""
    hashes, bounds = word_hashes(batch["text"])
    keys = batch["keys"] if "keys" in batch.schema.names else pa.nulls(len(batch), pa.list_(pa.int64()))
    for a, b, content, copied, own in zip(bounds[:-1], bounds[1:], contents(hashes, bounds).view(np.int64), batch["copied"], keys, strict=True):
        listed = own.values.to_numpy().view(np.uint64) if own.is_valid else np.empty(0, np.uint64)
        yield hashes[a:b], copied.is_valid and content in copied.values.to_numpy(), listed


def _anchor_sets(docs: DataFrame, length: int) -> DataFrame:
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(anchors(hashes[:0] if copy else hashes, length)) for hashes, copy, _ in _words(batch)]
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "keys": _lists(found)})

    return map_slices(docs, rows, "doc_id long, keys array<long>")


def _extended(docs: DataFrame, length: int) -> DataFrame:
    """The runs of length words around the shared anchors in keys."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for hashes, copy, keys in _words(batch):
            shared = np.isin(anchors(hashes, length), keys) if len(keys) and not copy else []
            found.append(np.unique(grams(hashes, length)[shared]) if np.any(shared) else np.empty(0, np.uint64))
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "keys": _lists(found)})

    return map_slices(docs, rows, "doc_id long, keys array<long>")


def _common(sets: DataFrame, later: bool) -> DataFrame:
    """Per document, those of its keys that another row has too or, if later, those that a
    smaller doc_id has."""
    rows = sets.where("doc_id IS NOT NULL").select("doc_id", F.explode("keys").alias("key"))
    if later:
        common = rows.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most").select("key", "least")
        found = rows.join(common, "key").where("doc_id > least")
    else:
        found = rows.join(rows.groupBy("key").count().where("count > 1").select("key"), "key")
    return found.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Cut from every row of docs (doc_id, text) the runs of length words that a document with a
    smaller doc_id has too.

    Returns doc_id, n_words, n_removed, kept (the words left, joined by one space),
    and repeats, the places of the maximal repeats as first and last word (exclusive). A null or
    empty text has no words. Rows without a doc_id stay whole, and rows that share one do not
    count as repeats of each other. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    by_doc = texts.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")
    by_doc = by_doc.join(_copies(texts), "doc_id", "left")
    seeds = _common(_anchor_sets(by_doc, length), later=False)
    runs = _common(_extended(by_doc.join(seeds, "doc_id", "left"), length), later=True)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        totals, removed, kept, places = [], [], [], []
        for text, (hashes, copy, keys) in zip(batch["text"], _words(batch), strict=True):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            cut = np.zeros(len(words) + 1, np.int64)
            if copy and len(words) >= length:
                cut[0] = 1
            elif len(keys):
                starts = np.flatnonzero(np.isin(grams(hashes, length), keys))
                np.add.at(cut, starts, 1)
                np.add.at(cut, starts + length, -1)
            inside = np.cumsum(cut)[:-1] > 0
            edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)
            totals.append(len(words))
            removed.append(int(inside.sum()))
            kept.append(b" ".join(compress(words, ~inside) if removed[-1] else words).decode())
            places.append(",".join(f"{x}:{y}" for x, y in edges.tolist()))
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": kept, "repeats": places,
        })

    return map_slices(by_doc.join(runs, "doc_id", "left"), rows, "doc_id long, n_words long, n_removed long, kept string, repeats string")
