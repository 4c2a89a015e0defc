"""Leading significant digit of an amount, as read from its shortest decimal form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Smallest positive normal double.
MIN_NORMAL = 2.2250738585072014e-308


def leading_digit(amount: Column) -> Column:
    """First non-zero digit of |amount| in the shortest decimal that reads back as the same double.

    0.3 gives 3, 0.05 gives 5, 12345678.9 gives 1. Null, NaN, infinite and zero amounts give null.

    The JVM's ``Double.toString`` is not always the shortest form (1e23 prints as
    9.999999999999999E22), so for normal doubles the digit is taken from the
    15-significant-digit rounding whenever that rounding reads back as the same double: at
    most one 15-digit decimal reads back as a given normal double, so any shorter form is
    that rounding padded with zeros. Otherwise the shortest form needs 16 or 17 digits and
    ``toString``, exact to that length, gives the digit. Subnormal doubles carry fewer
    digits, so for them the shortest length is searched directly, one length at a time.
    """
    x = F.abs(amount)
    valid = amount.isNotNull() & ~F.isnan(amount) & (x != F.lit(float("inf"))) & (x != F.lit(0.0))
    rounded15 = F.format_string("%.14e", x)
    from_rounded = F.substring(rounded15, 1, 1)
    from_tostring = F.regexp_extract(x.cast("string"), "[1-9]", 0)
    normal = F.when(rounded15.try_cast("double") == x, from_rounded).otherwise(from_tostring)
    subnormal = None
    for digits in range(1, 18):
        text = F.format_string(f"%.{digits - 1}e", x)
        hit = text.try_cast("double") == x
        subnormal = F.when(hit, F.substring(text, 1, 1)) if subnormal is None else subnormal.when(hit, F.substring(text, 1, 1))
    digit = F.when(x >= F.lit(MIN_NORMAL), normal).otherwise(subnormal.otherwise(from_tostring))
    return F.when(valid, digit.cast("int"))
