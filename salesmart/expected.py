"""Reference DuckDB SQL that the tests use to compute each query's expected result.

Each query's SQL is in ``sql/<query name>.sql`` next to its module. Statements may reference the
shared views in ``salesmart/sql``, which are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent / "sql"


def get_expected_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_view_definitions(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def prepend_view_definitions(statement: str) -> str:
    """Prepend the shared views that a statement references as CTEs, in dependency order."""
    unvisited_views = {path.stem: path for path in _VIEWS_DIR.glob("*.sql")}
    view_definitions: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if path := unvisited_views.pop(name, None):
                view_sql = path.read_text(encoding="utf-8")
                collect_dependencies(view_sql)
                view_definitions[name] = view_sql

    collect_dependencies(statement)
    if not view_definitions:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})" for name, view_sql in view_definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
