"""Expected results of some jobs, stated as SQL (DuckDB dialect).

Each ``sql/<job>.sql`` file computes a job's result directly from the tables,
registered as views under their names. The tests run both and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: text(n) for n in names()}
