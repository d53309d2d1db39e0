"""Helpers to compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from shelfwatch.sources.tables import SCHEMAS, table_path

SQL_DIR = Path(__file__).resolve().parent.parent / "shelfwatch" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", repr(round(x, 6)) if isinstance(x, float) else repr(x))
                 for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_results(spark_cols, spark_rows, ref_cols, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two results, ignoring row order; empty when they agree."""
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(ref_cols)}")
        return problems
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in ref_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    sa, sb = set(map(_key, a)), set(map(_key, b))
    for r in a:
        if _key(r) not in sb and len(problems) < limit:
            problems.append(f"only in spark: {r}")
    for r in b:
        if _key(r) not in sa and len(problems) < 2 * limit:
            problems.append(f"only in reference: {r}")
    if not problems:
        for ra, rb in zip(a, b):
            if not all(_close(x, y) for x, y in zip(ra, rb)):
                problems.append(f"values differ: {ra} vs {rb}")
                if len(problems) >= limit:
                    break
    return problems
