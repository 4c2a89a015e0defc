"""Reference SQL kept beside the operators, used by the tests to check the Spark jobs.

Each ``<name>.sql`` file states in plain SQL what the query of that name returns, over views
named ``ledger_entries``, ``bank_lines`` and ``upload_lines``. The SQL is DuckDB's dialect.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("ledgerscope.operators", "ledgerscope.plans", "ledgerscope.sources", "ledgerscope.streaming")


def oracle_queries() -> dict[str, str]:
    found: dict[str, str] = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(found.items()))
