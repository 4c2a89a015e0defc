"""ledgerscope: a Spark-native audit of a ledger against a bank statement.

Operators take and return DataFrames: validation rules, reconciliation by transaction ID,
the description match of ID-less rows within a date window, duplicate and zero-amount checks,
the Benford first-digit test, isolation-forest outlier scoring, and the deduplicated report
with its summary and hierarchy. ``ledgerscope.plans.jobs`` runs them over a folder of tables;
``ledgerscope.streaming`` keeps results current as rows arrive.
"""

__version__ = "0.1.0"
