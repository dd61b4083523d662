"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<name>.sql`` file computes the report of the same name over the
tables registered as views under their own names.  The test suite compares
the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_FOLDER / f"{name}.sql").read_text()


def reports_with_sql() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))
