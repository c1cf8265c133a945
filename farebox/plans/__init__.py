"""Jobs over the trip tables: reports, layouts, models and pipelines.

``sql/`` holds, for some jobs, an independent statement of the same result in
plain SQL over the input tables, used to test the job.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def statement_sql(name: str) -> str:
    """The plain-SQL statement of job ``name``'s result."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def statement_names() -> list:
    """Jobs that have a plain-SQL statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
