"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job name>.sql`` file beside this module is a plain SQL statement over the input tables
registered as views under their own names. The statements are written literally from the report
definitions (``NOT IN``, joins back to the latest date) rather than from the Spark plans, so a
match is an independent check.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
