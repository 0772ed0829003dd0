"""Reference SQL definitions that specify each query's expected result and are used in tests.

A query's definition is stored in ``sql/<function name>.sql`` next to its module. It is written in
DuckDB SQL against the input tables and the shared views in ``sources/lane_views.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "sources" / "lane_views.sql"


def get_sql_definition(query: Callable) -> str | None:
    """Return the self-contained SQL statement for ``query``, or None if it has no definition."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    return f"{_SHARED_VIEWS_PATH.read_text('utf-8')}SELECT * FROM (\n{path.read_text('utf-8')})"
