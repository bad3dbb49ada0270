"""Independent DuckDB reference SQL for cross-checking query results.

Each query's SQL is in `sql/<query name>.sql` next to its module. It is written for readability
rather than scale, and expects the input tables to be registered under their names. It may reference
the views below, which are defined in `roadlake/sql/`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEW_FOLDER = Path(__file__).parent / "sql"

# View name -> (SQL file, relation substituted for `$source`). Views may depend on earlier entries.
_VIEWS = {
    "archive_lines": ("archive_lines", "archive_files"),
    "archive_rows": ("split_lines", "archive_lines"),
    "landing_rows": ("split_lines", "landing_lines"),
    "archive_records": ("bound_records", "archive_rows"),
    "landing_records": ("bound_records", "landing_rows"),
    "archive_readings": ("readings", "archive_records"),
    "landing_readings": ("readings", "landing_records"),
    "extract_readings": ("readings", "accidents_raw"),
    "feed_readings": ("readings", "accident_updates"),
    "bronze": ("bronze", "extract_readings"),
    "silver": ("silver", "extract_readings"),
    "on_roads": ("on_roads", "extract_readings"),
    "located": ("located", "extract_readings"),
    "deciding_messages": ("deciding_messages", "feed_readings"),
    "merged_silver": ("merged_silver", "silver"),
}


def get_query_sql(query: Callable) -> str | None:
    """Return self-contained reference SQL for a query, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_view_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_view_ctes(statement: str) -> str:
    """Prepend a CTE for each view the statement depends on, directly or transitively."""
    ctes: list[str] = []
    for name, (file_name, source) in reversed(_VIEWS.items()):
        if re.search(rf"\b{name}\b", "\n".join([statement, *ctes])):
            body = (_VIEW_FOLDER / f"{file_name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS (\n{body.replace('$source', source)})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
