"""Column expressions shared by the checks: text keys, similarity, digits, statistics, hashing."""

from ledgerscope.functions.digits import leading_digit
from ledgerscope.functions.hashing import uniform01
from ledgerscope.functions.similarity import lcs_length, similarity_score, token_sort_key
from ledgerscope.functions.stats import chi2_8df_upper_tail
from ledgerscope.functions.text import is_wellformed_id, is_missing_amount

__all__ = [
    "chi2_8df_upper_tail",
    "is_missing_amount",
    "is_wellformed_id",
    "lcs_length",
    "leading_digit",
    "similarity_score",
    "token_sort_key",
    "uniform01",
]
