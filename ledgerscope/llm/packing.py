"""Best-fit packing of tokenized documents into sequences of fixed length.

A sequence has three capacities: tokens, documents and attention cost, the sum of squared
lengths. Pieces are placed longest first, each into the open sequence that it fits best under
all three: either the least weighted norm of what is left, or the greatest weighted dot product
of the piece with the room there is. Spark deals the pieces into groups of bounded size, and
each group is packed by itself, which costs at most about one sequence a group.
"""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgerscope.llm.batches import map_slices
from ledgerscope.session import ship_code

#: A worker keeps up to twice as many words and parts of words with their ids, some 110 MB.
CACHED_WORDS = 300_000
#: Text whose pieces are packed together in one task. Their ids take about as much memory.
GROUP_BYTES = 32 << 20


class Limits(NamedTuple):
    """Capacities of a sequence, and how much each counts when sequences are compared."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


#: Letters, then perhaps punctuation: the tokenizer splits such a string in just these two.
_PLAIN = re.compile(r"([^\W\d_]+)([^\w\s']*)")


class _Letters(dict):
    """Characters as the byte-level model spells them."""

    spell = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = spelled = self.spell.pre_tokenize_str(chr(code))[0][0]
        return spelled


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Ids of every string without ASCII white space, as little-endian unsigned 32-bit bytes.

    The tokenizers used here never join characters across white space, so the ids of a text
    are those of its words. Words repeat, and each is tokenized once while the cache has room.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _Letters()
        self.older: dict[str | bytes, bytes] = {}

    def __missing__(self, key: str | bytes) -> bytes:
        """key is a word as bytes, or a part of one as the model spells it."""
        ids = self.older.pop(key, None)
        if ids is None:
            ids = self._word(key) if isinstance(key, bytes) else _packed([t.id for t in self.tokenizer.model.tokenize(key)])
        if len(self) >= CACHED_WORDS:  # words in use move on to the new cache
            self.older = dict(self)
            self.clear()
        self[key] = ids
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if "<|" in text:  # may hold a special token
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        plain = _PLAIN.fullmatch(text.lower())
        if plain and plain[1].isalpha() and "\u03a3" not in text and is_normalized("NFC", text):
            return b"".join([self[part.translate(self.letters)] for part in plain.groups() if part])
        normal = self.tokenizer.normalizer.normalize_str(text)
        return b"".join([self[part] for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)])


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int = 1, most: int = 4096, with_ids: bool = False) -> DataFrame:
    """Pieces of every row of docs (doc_id, text): piece, start, length, ids_crc32 and, if asked
    for, ids as bytes. end_id closes every document; only longer ones than most are cut."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids_of, end = word_ids(tokenizer), _packed([end_id])
        source, piece, start, length, crc, ids = [], [], [], [], [], []
        for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            tokens = b"".join([ids_of[word] for word in (text or b"").split()] + [end])
            for n, at in enumerate(range(0, len(tokens), 4 * most)):
                part = tokens[at : at + 4 * most]
                source.append(i)
                piece.append(n)
                start.append(at // 4)
                length.append(len(part) // 4)
                crc.append(zlib.crc32(part))
                ids.append(part if with_ids else None)
        columns = {
            "doc_id": batch["doc_id"].take(pa.array(source, pa.int64())), "piece": pa.array(piece, pa.int32()),
            "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
        }
        return pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return map_slices(docs.select("doc_id", "text"), rows, schema)


def best_fit(lengths: np.ndarray, limits: Limits = Limits(), rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence of every piece and its offset there; rule is norm or dot."""
    capacity = np.array(limits[:3], float)
    weights = np.array(limits.weights)
    sizes = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / capacity
    room = np.empty((64, 3))
    names = np.empty(64, np.int64)
    filled = np.zeros(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_open = n_all = 0
    for i in np.argsort(-lengths, kind="stable"):
        left = room[:n_open] - sizes[i]
        if rule == "norm":
            cost = (left * left) @ weights
        else:
            cost = -(room[:n_open] @ (weights * sizes[i]))
        cost[(left < -1e-9).any(axis=1)] = np.inf
        at = int(cost.argmin()) if n_open else 0
        if not n_open or cost[at] == np.inf:
            if n_open == len(room):
                room, names = np.concatenate([room, np.empty_like(room)]), np.concatenate([names, np.empty_like(names)])
            at = n_open
            room[at], names[at] = 1.0, n_all
            n_open, n_all = n_open + 1, n_all + 1
        name = names[at]
        sequence[i], offset[i] = name, filled[name]
        filled[name] += lengths[i]
        room[at] -= sizes[i]
        if filled[name] == limits.tokens:  # full: the last open one takes its place
            n_open -= 1
            room[at], names[at] = room[n_open], names[n_open]
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1, rule: str = "norm", with_ids: bool = False) -> DataFrame:
    """All pieces of docs (doc_id, text) with sequence_id and their offset in the sequence.

    A null or empty text is a document of end_id alone. Rows that repeat, or share a doc_id, are
    packed each by itself, and other columns are ignored. Sequence numbers are any numbers.
    """
    tokenizer = os.fspath(tokenizer)
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    pieces = tokenize(docs, tokenizer, end_id, limits.tokens, with_ids)
    ship_code(docs.sparkSession)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = list(batches)
        if group:
            table = pa.Table.from_batches(group)
            sequence, offset = best_fit(table["length"].to_numpy(), limits, rule)
            first = TaskContext.get().partitionId() << 32
            yield from table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset)).to_batches()

    out = pieces.repartition(groups)
    return out.mapInArrow(packed, out.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema)
