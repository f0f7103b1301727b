"""Jobs over the typed tables, one function per report or table change.

``reference_sql(name)`` returns plain SQL over the same tables (as views named
after them) that states what a job returns with its default parameters; the
tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
