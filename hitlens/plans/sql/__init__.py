"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file reads the tables as views named after them and
computes the same rows as one job in ``hitlens.plans.jobs`` with its default
arguments.  They serve as an independent statement of the expected result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def load(name: str) -> str:
    """Text of ``<name>.sql`` beside this module."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
