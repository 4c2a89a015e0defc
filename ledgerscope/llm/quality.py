"""Quality rules on whole texts: repetition counts and compression bands.

Text that repeats itself compresses too well, and random characters hardly at all. Each text
is compressed with zstandard as a whole and in chunks of fixed size. The ratio of compressed
to raw bytes must lie within limits that depend on the length, as short texts compress less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerscope.llm.batches import map_slices
from ledgerscope.llm.words import SPACE, grams, mix, word_hashes

#: From this many bytes on: the least and the greatest ratio of a whole text.
BANDS = ((0, 0.0, 9.9), (64, 0.30, 1.2), (256, 0.25, 0.9), (1024, 0.20, 0.8))
CHUNK_BYTES = 1024
#: The same for one full chunk, and the greatest share of chunks outside.
CHUNK_BAND = (0.15, 0.85)
CHUNKS_OUTSIDE = 0.3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, chunks_outside double"
)


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Per text, the words within windows of words that the text holds twice or more."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    seen = grams(hashes, window)
    starts = np.flatnonzero(text[: len(seen)] == text[window - 1 :]) if len(seen) else np.empty(0, np.int64)
    keys = mix(seen[starts] ^ mix(text[starts] + 1))
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        hit = starts[repeated[np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)] == keys]
        np.add.at(covered, hit, 1)
        np.add.at(covered, hit + window, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _ratios(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its full chunks outside their band."""
    if not text:
        return 1.0, 0.0
    whole = len(compressor.compress(text)) / len(text)
    chunks = range(0, len(text) - CHUNK_BYTES + 1, CHUNK_BYTES)
    if len(chunks) < 2:
        return whole, 0.0
    low, high = CHUNK_BAND
    outside = sum(not low <= len(compressor.compress(text[i : i + CHUNK_BYTES])) / CHUNK_BYTES <= high for i in chunks)
    return whole, outside / len(chunks)


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The columns of MEASURES for every text."""
    hashes, bounds = word_hashes(texts)
    words = np.diff(bounds)
    repeated = _repeated_words(hashes, bounds, REPEAT_WINDOW)
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=False, write_content_size=False)
    rows = []
    for text in texts.cast(pa.binary()).to_pylist():
        text = text or b""
        lines = [x for x in text.split(b"\n") if x.strip()]
        low, high = next((low, high) for size, low, high in reversed(BANDS) if len(text) >= size)
        whole, outside = _ratios(text, compressor)
        rows.append((
            len(text.translate(None, SPACE).decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), low <= whole <= high and outside <= CHUNKS_OUTSIDE, whole, outside,
        ))
    chars, symbols, dup_lines, in_band, ratio, outside = (np.array(x) for x in zip(*rows, strict=True))
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    return {
        "n_words": words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeated,
        "base_failed": failed, "kept": ~failed & in_band, "ratio": ratio, "chunks_outside": outside,
    }


def assess(docs: DataFrame) -> DataFrame:
    """One row of measures and the verdict for every row of docs (doc_id, text).

    A null or empty text has no words and fails. Repeated rows are judged each by itself, and
    other columns are ignored.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | measure(batch["text"]))

    return map_slices(docs.select("doc_id", "text"), rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {MEASURES}")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of docs whose text passes, with all their columns unchanged."""
    return map_slices(docs, lambda batch: batch.filter(pa.array(measure(batch["text"])["kept"])), docs.schema)
