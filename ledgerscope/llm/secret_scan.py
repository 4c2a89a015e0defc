"""Secret scans: fixed formats, and stretches of high character entropy.

Fixed formats are assignments to names such as ``password``, cloud access keys and long
hexadecimal strings. Further secrets are found in candidate strings, long runs of the characters
that keys are written in. A window slides over each; its Shannon entropy follows from counts that
change by one character in and one out. If any window reaches the limit of its character class,
the whole candidate is a secret, unless an allow-list knows it as harmless.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerscope.llm.batches import map_slices
from ledgerscope.llm.spans import Span, blanked, digest, replaced, written

KINDS = ("assign", "access", "hex", "entropy")
MARK = "[SECRET]"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
#: Texts without a match hold nothing that any finder below reports.
_ANY = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-z+/_=-]{16}"""

WINDOW = 20
_CANDIDATE = re.compile(r"[0-9A-Za-z+/_=-]{20,}")
#: Runs of each character class in a candidate, and the entropy in bits a character from which a
#: window of them counts as random. Of windows drawn at random from 16, 36 and 62 characters, 999
#: in 1,000 have at least 2.7, 3.24 and 3.48 bits.
CLASSES = (
    (re.compile(r"(?<![0-9A-Za-z])[0-9A-F]{20,}(?![0-9A-Za-z])"), 2.7),
    (re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-z]{20,}|[0-9A-Z]{20,})(?![0-9A-Za-z])"), 3.24),
    (re.compile(r".+"), 3.48),
)
#: A number, or a word or several in camel case, perhaps with a short number.
_WORD = r"(?:[0-9]+|[A-Z]{2,}[0-9]{0,4}|[A-Za-z][a-z]*(?:[A-Z][a-z]+)*[0-9]{0,4})"
#: Harmless strings: one letter case without digits, digits and dashes, UUIDs, paths of plain words.
ALLOWED = re.compile(
    r"[a-z/_=+-]+|[A-Z/_=+-]+|[0-9+/_=-]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    rf"|[/_=+-]*(?:{_WORD}[/_=+-]+)*{_WORD}[/_=+-]*"
)
_PART = re.compile(r"[^/_=+-]+")
_PLACEHOLDER = re.compile(r"example|sample|placeholder|xxxx", re.IGNORECASE)
_CLOGC = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def random_stretches(text: str, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged windows of text whose entropy is at least limit."""
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _CLOGC[n + 1] - _CLOGC[n] if n < window else 0.0
        if i >= window - 1:
            if math.log2(window) - total / window >= limit:
                first = i - window + 1
                if found and first <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((first, i + 1))
            gone = text[i - window + 1]
            n = counts[gone]
            counts[gone] = n - 1
            total -= _CLOGC[n] - _CLOGC[n - 1]
    return found


def allowed(candidate: str) -> bool:
    """Whether a string is harmless, or a made-up key that says so among its own characters.

    A plain word beside a key, as in sample_key=..., doesn't speak for the key.
    """
    own = (part for part in _PART.findall(candidate) if _PLACEHOLDER.search(part))
    return bool(ALLOWED.fullmatch(candidate)) or any(not re.fullmatch(_WORD, part) for part in own)


def fixed_formats(text: str) -> list[Span]:
    found = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return found + [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def high_entropy(text: str) -> list[Span]:
    """The candidates that hold a random window, each as a whole."""
    return [
        Span(m.start(), 3, m.end())
        for m in _CANDIDATE.finditer(text)
        if not allowed(m[0]) and any(random_stretches(run, limit) for pattern, limit in CLASSES for run in pattern.findall(m[0]))
    ]


def scan(texts: pa.Array) -> list[tuple[list[Span], list[Span]]]:
    """For every text its spans of fixed format, and the further ones that those do not cover."""
    likely = pc.match_substring_regex(texts, _ANY).to_pylist()
    out = []
    for text, look in zip(texts, likely, strict=True):
        if not look:
            out.append(([], []))
            continue
        text = text.as_py()
        fixed = fixed_formats(text)
        # A span that letters or digits continue is only part of a longer string, which is judged whole.
        complete = [s for s in fixed if not (text[max(0, s.start - 1) : s.start].isalnum() or text[s.end : s.end + 1].isalnum())]
        out.append((fixed, high_entropy(blanked(text, complete))))
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of docs (doc_id, text): counts per fixed format, the digest of
    those spans and all spans.

    A null or empty text has none. Repeated rows are scanned each by itself, and other columns
    are ignored.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = scan(batch["text"])
        counts = {f"n_{kind}": [sum(s.rank == rank for s in fixed + more) for fixed, more in found] for rank, kind in enumerate(KINDS)}
        return pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], **counts,
            "base_sha256": [digest(fixed, KINDS) for fixed, _ in found],
            "spans": [written(fixed + more, KINDS) for fixed, more in found],
        })

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_slices(docs.select("doc_id", "text"), rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {counts}, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All rows of docs with every secret in text replaced by MARK; n_chars, if there is such
    a column, becomes the new length of changed texts. A text without secrets stays as it is."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [fixed + more for fixed, more in scan(batch["text"])]
        if not any(found):
            return batch
        texts = [replaced(t.as_py(), spans, MARK) if spans else t.as_py() for t, spans in zip(batch["text"], found, strict=True)]
        columns = {name: batch[name] for name in batch.schema.names} | {"text": pa.array(texts, batch.schema.field("text").type)}
        if "n_chars" in columns:
            sizes = [len(t) if spans else n for t, spans, n in zip(texts, found, batch["n_chars"].to_pylist(), strict=True)]
            columns["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
        return pa.RecordBatch.from_pydict(columns)

    return map_slices(docs, rows, docs.schema)
