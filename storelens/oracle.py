"""DuckDB SQL stating the results of the jobs, an independent check of the Spark plans.

Each job with a SQL statement has a file ``plans/sql/<job>.sql`` written from
the job's definition, not from its Spark code. The shared warehouse relations
(``dim_track``, ``exchange_rates``, ...) live in ``plans/sql/_warehouse.sql``
and are prefixed to every statement as common table expressions, so a
statement reads only the staging tables, registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _with_warehouse(path: Path) -> str:
    """The statement in ``path`` with the shared warehouse relations before it."""
    shared = _strip_comments((SQL_DIR / "_warehouse.sql").read_text())
    body = _strip_comments(path.read_text())
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH RECURSIVE {shared}{joiner}{body}"


def statement(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    return _with_warehouse(SQL_DIR / f"{name}.sql")


def exact_statement(name: str) -> str:
    """DuckDB statement giving the exact counts that approximate job ``name`` estimates,
    with the job's columns (``plans/sql/exact/<job>.sql``)."""
    return _with_warehouse(SQL_DIR / "exact" / f"{name}.sql")


def statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


ORACLE_SQL: dict[str, str] = statements()
