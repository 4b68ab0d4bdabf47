"""Helpers comparing a job's DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import collections
from collections.abc import Iterable

import duckdb

TABLES = ("raw_applicants", "raw_courses", "raw_qualifications", "raw_preferences", "applicant_history")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    return str(v)


def as_multiset(rows: Iterable[Iterable]) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def differences(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when both sides hold the same rows and columns."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:limit]
        only_b = list((b - a).elements())[:limit]
        problems.append(
            f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}; only in spark {only_a}; only in sql {only_b}"
        )
    return problems
