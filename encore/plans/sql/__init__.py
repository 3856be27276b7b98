"""Reference SQL (DuckDB dialect) stating what several jobs return, over views named like the
input tables. The test suite runs each statement with DuckDB and compares it with the job."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The statement in ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all statements shipped with the library."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
