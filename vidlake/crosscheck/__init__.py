"""Independent DuckDB SQL reference implementations that the tests compare query results against.

A query's reference SQL is in ``sql/<function name>.sql`` next to its module. It favours simplicity
over scalability and reads views named after the datasets in a data folder. A first line such as
``-- uses: merged_videos`` includes shared CTEs from this package's own ``sql`` folder.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def expected_sql(query: Callable) -> str | None:
    """Return a query's self-contained reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    return with_shared_ctes(path.read_text(encoding="utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared common table expressions (CTEs) that a statement uses."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_ctes(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _resolve_ctes(statement: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement needs, in dependency order."""
    ctes: dict[str, str] = {}
    uses_match = _USES_PATTERN.match(statement)
    for name in uses_match[1].split(", ") if uses_match else ():
        sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
        ctes |= {**_resolve_ctes(sql), name: sql}
    return ctes
