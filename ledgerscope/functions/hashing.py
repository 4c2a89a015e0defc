"""Deterministic pseudo-random numbers derived from MD5, identical in Spark and Python.

A draw is the first 13 hex digits (52 bits) of md5("seed:purpose:key") divided by 2^52,
so it lies in [0, 1) and depends only on its inputs, never on partitioning or row order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def uniform01(seed: int, purpose: str, key: Column) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), key.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(_SCALE)


def uniform01_py(seed: int, purpose: str, key: object) -> float:
    digest = hashlib.md5(f"{seed}:{purpose}:{key}".encode()).hexdigest()
    return int(digest[:13], 16) / _SCALE
