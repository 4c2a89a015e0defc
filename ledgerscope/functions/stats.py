"""Chi-square tail probability for the nine-digit Benford test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi2_8df_upper_tail(chi2: Column) -> Column:
    """P(X > chi2) for a chi-square variable with 8 degrees of freedom.

    With an even number of degrees of freedom the tail has a closed form:
    exp(-h) * (1 + h + h^2/2 + h^3/6) with h = chi2 / 2. It equals 0.05 at 15.5073.
    """
    h = chi2 / F.lit(2.0)
    return F.exp(-h) * (F.lit(1.0) + h + h * h / F.lit(2.0) + h * h * h / F.lit(6.0))
