"""Reference SQL kept beside the jobs, as an independent statement of their results.

Each ``sql/<job>.sql`` file is plain SQL over views named after the tables; the
test suite runs it in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
