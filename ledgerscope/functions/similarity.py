"""Word-order-insensitive description similarity.

The key of a description deletes code points 128 to 255, lower-cases, keeps the maximal runs
of Unicode letters and digits, sorts them by code point and joins them with one space.
The score of two keys is 200 * LCS(a, b) / (len(a) + len(b)), rounded half to even, where LCS
is the length of the longest common subsequence in code points. An empty key scores 0.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def token_sort_key(description: Column) -> Column:
    stripped = F.regexp_replace(description, r"[\x{80}-\x{FF}]", "")
    tokens = F.regexp_extract_all(F.lower(stripped), F.lit(r"([\p{L}\p{N}]+)"), 1)
    return F.array_join(F.array_sort(tokens), " ")


def lcs_length_py(a: str, b: str) -> int:
    """Bit-parallel LCS length (Allison-Dix / Hyyro): one big-integer step per character of b."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


@F.pandas_udf(T.IntegerType())
def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(
        [lcs_length_py(x, y) if isinstance(x, str) and isinstance(y, str) else 0 for x, y in zip(a, b)],
        dtype="int32",
    )


def similarity_score(lcs: Column, len_a: Column, len_b: Column) -> Column:
    total = len_a + len_b
    return F.when(
        (len_a > 0) & (len_b > 0), F.bround(F.lit(200.0) * lcs / total, 0).cast("int")
    ).otherwise(F.lit(0))


def may_exceed(len_a: Column, len_b: Column, key_a: Column, key_b: Column, threshold: int) -> Column:
    """Cheap necessary conditions for a score above ``threshold``; never rejects a true pair.

    A rounded score above t needs 200 * LCS / (la + lb) >= t + 0.5. Since LCS <= min(la, lb),
    the shorter key must be long enough. The insert/delete distance la + lb - 2 * LCS bounds
    the Levenshtein distance from above, so a Levenshtein distance over
    floor((la + lb) * (100 - t) / 100) rules the pair out; Spark's banded levenshtein
    with that threshold is linear in the key length.
    """
    total = len_a + len_b
    bound = F.floor(total * F.lit(100 - threshold) / F.lit(100)).cast("int")
    length_ok = F.lit(200.0) * F.least(len_a, len_b) >= F.lit(threshold + 0.5) * total
    return length_ok & (F.call_function("levenshtein", key_a, key_b, bound) >= 0)


def stem_bounds(a: Column, b: Column, digits_a: Column, digits_b: Column, threshold: int) -> tuple[Column, Column]:
    """Whether keys of two stems may, and whether they must, score above ``threshold``.

    A stem is a key without its digits 0 to 9. A common subsequence of two keys is one of their
    stems plus one of their digits, and one of their stems alone is one of the keys. So the LCS of
    the keys lies between that of the stems and that plus the smaller number of digits, whatever
    the digits are. ``may`` is a cheap bound by length and Levenshtein distance; ``must`` takes the
    column ``_lcs``, the LCS of the stems.
    """
    stems, shared = F.length(a) + F.length(b), F.least(digits_a, digits_b)
    total = stems + digits_a + digits_b
    apart = F.floor(stems + 2 * shared - F.lit((threshold + 0.5) / 100) * total).cast("int")
    long_enough = F.lit(200.0) * (F.least(F.length(a), F.length(b)) + shared) >= F.lit(threshold + 0.5) * total
    may = long_enough & (apart >= 0) & (F.call_function("levenshtein", a, b, F.greatest(apart, F.lit(0))) >= 0)
    must = F.bround(F.lit(200.0) * F.col("_lcs") / total, 0) > threshold
    return may, must
