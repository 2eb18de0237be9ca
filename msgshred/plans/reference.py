"""Reference SQL for jobs whose result plain SQL can state, kept beside the jobs as .sql files.

Tests run these statements in DuckDB over the same tables and compare the
answers with the Spark jobs. Statements name tables by their plain names and
take parameters written as ``$name``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str, **params: str) -> str:
    """The reference statement ``name`` with its ``$`` parameters filled in."""
    text = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return Template(text).substitute(params) if params else text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))
