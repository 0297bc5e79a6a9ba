"""Reference SQL for job outputs, used as documentation and to compute expected results in tests.

A job's query is the DuckDB file ``<job>.sql`` next to its code. A line such as ``-- uses: sales``
prepends the named shared definitions (the ``.sql`` files in ``sources``) as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "sources"


def _build_standalone_sql(path: Path) -> str:
    statement = path.read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not uses_match:
        return statement
    ctes = [
        f"{name} AS (\n{_build_standalone_sql(_SHARED_SQL_DIR / f'{name}.sql')})"
        for name in uses_match[1].split(", ")
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})\n"


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained query over the raw tables for each job that has a SQL definition."""
    return {
        path.stem: _build_standalone_sql(path)
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path.parent != _SHARED_SQL_DIR
    }
