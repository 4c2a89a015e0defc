"""Helpers to compare result tables as multisets, tolerant of float noise.

Both sides go through Arrow to plain Python values, so null stays None and NaN stays NaN.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("ledger_entries", "bank_lines", "upload_lines")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def multiset(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def spark_rows(df):
    return df.toArrow().to_pylist()


def duck_connect(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck(sql: str, tables_dir: str):
    rel = duck_connect(tables_dir).sql(sql)
    return rel.columns, rel.arrow().read_all().to_pylist() if hasattr(rel.arrow(), "read_all") else rel.arrow().to_pylist()


def assert_same(spark_df, expected) -> None:
    columns, records = expected
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    got = multiset(spark_rows(spark_df), columns)
    want = multiset(records, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
