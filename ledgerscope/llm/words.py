"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

Every hash is a polynomial over the ring of 64-bit integers: of a word over its bytes, of a
run of words over the hashes of its words. Prefix sums then give the hash of any run in
constant time. The constants are fixed, so the same words hash alike in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = b" \t\n\x0b\x0c\r"
#: A to Z become a to z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: As LOWER, and every ASCII byte other than a digit or a letter becomes a space.
ALNUM_LOWER = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one to one."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for every given run."""
    n = len(values)
    up, down = _powers(max(_CHUNK, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most max_bytes of text, or one longer text."""
    sizes = _offsets(batch.column(column))
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + max_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def word_hashes(texts: pa.Array, table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin among them.

    Words are separated by ASCII white space, after the bytes were mapped by table if given.
    A null text has no words.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    bounds = _offsets(texts)
    raw = bytes(memoryview(texts.buffers()[2])[bounds[0] : bounds[-1]]) if bounds[-1] > bounds[0] else b""
    data = np.frombuffer(raw.translate(table) if table else raw, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.ones(256, bool)
    inside[list(SPACE)] = False
    inside = inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = bounds[bounds < len(data)]
    begins[cut] = inside[cut]
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    cut = bounds[bounds > 0] - 1
    stops[cut] = inside[cut]
    ends = np.flatnonzero(stops) + 1
    letters = mix(np.arange(1, 257))
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # bounded memory beyond the text itself
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK, "right")))
        origin = starts[first]
        hashes[first:last] = _runs(letters[data[origin : ends[last - 1]]], starts[first:last] - origin, ends[first:last] - origin)
        first = last
    return hashes, np.searchsorted(starts, bounds)


def contents(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for all words of each text, in their order."""
    return _runs(hashes, bounds[:-1], bounds[1:])


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; positions with fewer words left are absent."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + hashes[j : j + n]
    return mix(out)
