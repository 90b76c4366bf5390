"""Run a DuckDB SQL statement over the Parquet tables of a folder and compare multisets."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, source_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = as_multiset(spark_rows), as_multiset(sql_rows)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}; "
        f"only in spark: {list(only_a.items())[:limit]}; only in sql: {list(only_b.items())[:limit]}"
    )
