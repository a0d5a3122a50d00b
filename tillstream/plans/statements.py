"""Reference DuckDB SQL for each job, used as an independent check on the Spark code.

Each statement is stored next to its job as ``<job>.sql``. It references the input tables by name,
along with the shared definitions in ``views``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent
_VIEWS_DIR = _PLANS_DIR / "views"


def load_job_statements() -> dict[str, str]:
    """Load each job's SQL statement, including the views it depends on, keyed by job name."""
    files = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _VIEWS_DIR
    )
    return {path.stem: with_views(path.read_text()) for path in files}


def with_views(statement: str) -> str:
    """Prepend the shared views that a statement depends on as materialized CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{sql})"
        for name, sql in _resolve_view_dependencies(statement).items()
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})\n"


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's direct and transitive view dependencies in topological order."""
    views: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
        path = _VIEWS_DIR / f"{name}.sql"
        if path.exists():
            views |= _resolve_view_dependencies(path.read_text()) | {
                name: path.read_text()
            }
    return views
