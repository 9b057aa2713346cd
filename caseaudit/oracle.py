"""Expected-result SQL (DuckDB dialect) stating the results of the deterministic queries.

Each statement reads the input tables as views named like the tables. The statements live in
``caseaudit/sql/<query>.sql`` beside the jobs they describe; tests compare the Spark jobs with
them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
