"""Predicates on transaction IDs and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed transaction ID: the capital letters TX and ten ASCII digits, nothing else.
# \A and \z anchor the whole value; '$' would also accept a trailing line feed.
TRANSACTION_ID_PATTERN = r"\ATX[0-9]{10}\z"


def is_wellformed_id(col: Column) -> Column:
    return col.rlike(TRANSACTION_ID_PATTERN)


def is_missing_amount(col: Column) -> Column:
    """A null or NaN amount counts as missing."""
    return col.isNull() | F.isnan(col)


def is_infinite(col: Column) -> Column:
    return col.isin(float("inf"), float("-inf"))
