"""SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` reads the input tables as views named after them. The test
suite runs it in DuckDB and compares the rows with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def expected_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
