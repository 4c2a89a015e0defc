"""Marked spans of a text: their order, written form and replacement."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple


class Span(NamedTuple):
    """Code points start to end (exclusive); rank is the place of its kind in the finder's list."""

    start: int
    rank: int
    end: int


def written(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span by start, then kind, joined by commas."""
    return ",".join(f"{kinds[s.rank]}:{s.start}:{s.end}" for s in sorted(spans))


def digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(written(spans, kinds).encode()).hexdigest()


def outside(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of those taken."""
    taken = sorted(taken)
    starts, ends = [t.start for t in taken], [0, *accumulate((t.end for t in taken), max)]
    return [s for s in spans if ends[bisect_left(starts, s.end)] <= s.start]


def blanked(text: str, spans: list[Span]) -> str:
    """The text with spaces in place of the spans; all else keeps its place."""
    out, at = [], 0
    for s in sorted(spans):
        out += [text[at : s.start], " " * (s.end - max(at, s.start))]
        at = max(at, s.end)
    return "".join(out) + text[at:]


def replaced(text: str, spans: list[Span], mark: str) -> str:
    """The text with every stretch of touching or overlapping spans replaced by one mark."""
    out, at = [], 0
    for s in sorted(spans):
        if s.start >= at:
            out += [text[at : s.start], mark] if s.start > at or not out else []
        at = max(at, s.end)
    return "".join(out) + text[at:]
