"""Reference DuckDB SQL for validating query results on small datasets.

Each query's SQL is in ``sql/<name>.sql`` in the package that defines the query. It references
the input tables by name, and ``{{name}}`` includes another statement as a subquery.
The statements favour readability over scalability.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def _expand_sql_includes(path: Path) -> str:
    statement = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )


def load_sql(name: str) -> str:
    """Load the named SQL statement from any subpackage, with its includes expanded."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _expand_sql_includes(path)


def get_query_sql(query: Callable) -> str:
    """Return the reference SQL for a query function, with its includes expanded."""
    return _expand_sql_includes(
        Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    )
