"""Reference results of the reports as DuckDB SQL over the input tables.

Each ``<query>.sql`` states, independently of the Spark plan, what the query
of the same name returns; the tables are expected as views named after them.
The test suite runs each file and compares its rows with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def load(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
