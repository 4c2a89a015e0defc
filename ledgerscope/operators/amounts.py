"""Amount checks on the bank statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.schema import AMOUNT, ZERO_BANK_AMOUNT, as_findings


def zero_bank_amounts(bank: DataFrame) -> DataFrame:
    """'Zero Bank Amount' findings: bank rows with an amount of exactly 0.0 or -0.0.

    Null and NaN are not zero; the comparison follows IEEE, so -0.0 == 0.0.
    """
    return as_findings(bank.filter(F.col(AMOUNT) == F.lit(0.0)), ZERO_BANK_AMOUNT)
