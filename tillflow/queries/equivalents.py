"""Reference implementations of the exact queries in plain DuckDB SQL, not designed to scale.

The tests compare each query with ``sql/<query>.sql``. A statement may reference the input tables by name and
the shared views in ``sql/views``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_VIEWS_DIR = _SQL_DIR / "views"


def names() -> list[str]:
    """Return the names of the queries that have a SQL equivalent."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_equivalent_sql(name: str) -> str:
    """Load a query's SQL equivalent as one self-contained statement."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return prepend_view_ctes(statement)


def prepend_view_ctes(statement: str) -> str:
    """Prepend a CTE for each shared view that the statement depends on."""
    views = _find_referenced_views(statement)
    ctes = ",\n".join(f"{view} AS (\n{body})" for view, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if views else statement


def _find_referenced_views(statement: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        path = _VIEWS_DIR / f"{name}.sql"
        if name not in views and path.exists():
            body = path.read_text(encoding="utf-8")
            views |= _find_referenced_views(body) | {name: body}
    return views
