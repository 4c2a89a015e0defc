"""Similar texts among all pairs of two lists, found with arrays instead of a call per pair.

Most pairs are ruled out by a sketch of 128 bits per text. The first a, the second a, the first b and
so on of a text each flip one bit of it. Two sketches therefore differ in no more bits than there are
characters outside any common subsequence. So no similar pair is lost, and a pair costs a few
machine instructions. The pairs left get their exact longest common subsequence (LCS).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ledgerscope.functions.similarity import lcs_length_py

WORDS = 2
#: Pairs looked at in one go; their arrays stay in the processor's cache.
PAIRS_AT_ONCE = 1 << 17


class Texts:
    """Texts without ``digits`` of their characters, the digits 0 to 9, that may stand anywhere in them."""

    def __init__(self, texts: list[str], digits: np.ndarray | None = None):
        self.texts = np.array(texts, dtype=object)
        self.length = np.fromiter(map(len, texts), np.int64, len(texts))
        self.digits = np.zeros(len(texts), np.int64) if digits is None else digits
        self.total = self.length + self.digits
        self.chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.row = np.repeat(np.arange(len(texts)), self.length)
        self.place = np.arange(len(self.chars)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        self.sketch = self._sketch()

    def _sketch(self) -> np.ndarray:
        if not len(self.chars):
            return np.zeros((len(self.texts), WORDS), np.uint64)
        both = (self.row.astype(np.int64) << 21) | self.chars
        order = np.argsort(both, kind="stable")
        new = np.r_[True, np.diff(both[order]) != 0]
        nth = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        mixed = (self.chars[order].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + nth.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(57)
        flips = np.bincount(self.row[order] * 64 * WORDS + mixed.astype(np.int64), minlength=len(self.texts) * 64 * WORDS) & 1
        return np.packbits(flips.astype(np.uint8).reshape(len(self.texts), -1), axis=1).view(np.uint64)


def _lcs_of_short(a: Texts, b: Texts, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """LCS of the pairs a[i], b[j], all a[i] of at most 64 characters, one bit of a number for each."""
    rows, i = np.unique(i, return_inverse=True)
    others, j = np.unique(j, return_inverse=True)
    place_of = np.full(len(a.texts), -1)
    place_of[rows] = np.arange(len(rows))
    mine = place_of[a.row] >= 0
    alphabet, codes = np.unique(a.chars[mine], return_inverse=True)
    masks = np.zeros((len(rows), len(alphabet) + 1), np.uint64)  # the last column is for characters of b alone
    np.bitwise_or.at(masks, (place_of[a.row[mine]], codes), np.uint64(1) << a.place[mine].astype(np.uint64))

    place_of = np.full(len(b.texts), -1)
    place_of[others] = np.arange(len(others))
    mine = place_of[b.row] >= 0
    at = np.minimum(np.searchsorted(alphabet, b.chars[mine]), max(len(alphabet) - 1, 0))
    steps = np.full((int(b.length[others].max(initial=0)), len(others)), len(alphabet), np.int64)
    steps[b.place[mine], place_of[b.row[mine]]] = np.where(alphabet[at] == b.chars[mine], at, len(alphabet)) if len(alphabet) else 0

    left, base, flat = np.full(len(i), ~np.uint64(0)), i * masks.shape[1], masks.ravel()
    for codes in steps:
        hit = left & flat[base + codes[j]]
        left = (left + hit) | (left - hit)
    own = ~np.uint64(0) >> (64 - np.maximum(a.length[rows], 1)).astype(np.uint64)
    return np.where(a.length[rows][i] > 0, a.length[rows][i] - np.bitwise_count(left & own[i]), 0)


def lcs_of_pairs(a: Texts, b: Texts, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    lcs = np.zeros(len(i), np.int64)
    short_a, short_b = a.length[i] <= 64, b.length[j] <= 64
    if short_a.any():
        lcs[short_a] = _lcs_of_short(a, b, i[short_a], j[short_a])
    swapped = ~short_a & short_b
    if swapped.any():
        lcs[swapped] = _lcs_of_short(b, a, j[swapped], i[swapped])
    for n in np.flatnonzero(~short_a & ~short_b):
        lcs[n] = lcs_length_py(a.texts[i[n]], b.texts[j[n]])
    return lcs


def similar_texts(a: Texts, b: Texts, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places in a and in b, and the score, of every pair that may score above threshold.

    The score is the least that the pair has, wherever its digits stand. Without digits it is the exact
    score, and only pairs above threshold come back.
    """
    if not len(a.texts) or not len(b.texts):
        return
    part = (threshold + 0.5) / 100
    # What two texts may differ in: all characters less twice the LCS that the threshold asks for.
    spare_a, spare_b = a.length - part * a.total, b.length - part * b.total
    some_digits = bool(a.digits.any() and b.digits.any())
    step = max(1, PAIRS_AT_ONCE // len(b.texts))
    held, n_held = [], 0
    for start in range(0, len(a.texts), step):
        rows = slice(start, start + step)
        differ = np.bitwise_count(a.sketch[rows, None, 0] ^ b.sketch[None, :, 0])
        for w in range(1, WORDS):
            differ += np.bitwise_count(a.sketch[rows, None, w] ^ b.sketch[None, :, w])
        spare = np.add.outer(spare_a[rows].astype(np.float32), spare_b.astype(np.float32) + np.float32(0.25))
        if some_digits:
            spare += 2 * np.minimum.outer(a.digits[rows].astype(np.float32), b.digits.astype(np.float32))
        i, j = np.nonzero(differ <= spare)
        near = np.abs(a.length[i + start] - b.length[j]) <= spare[i, j]
        held.append((i[near] + start, j[near]))
        n_held += int(near.sum())
        if n_held >= PAIRS_AT_ONCE:
            yield from _scored(a, b, held, threshold)
            held, n_held = [], 0
    if held:
        yield from _scored(a, b, held, threshold)


def _scored(a: Texts, b: Texts, held: list, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    i, j = (np.concatenate(side) for side in zip(*held))
    for part in range(0, len(i), PAIRS_AT_ONCE):
        x, y = i[part : part + PAIRS_AT_ONCE], j[part : part + PAIRS_AT_ONCE]
        lcs, total = lcs_of_pairs(a, b, x, y), np.maximum(a.total[x] + b.total[y], 1)
        most = 200.0 * (lcs + np.minimum(a.digits[x], b.digits[y])) / total
        may = np.rint(most) > threshold
        yield x[may], y[may], np.rint(200.0 * lcs[may] / total[may]).astype(np.int32)
