"""Look up predefined queries and their SQL statements by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from emberquake.plans import (
    archives,
    dashboard,
    feeds,
    forecasts,
    history,
    impact,
    live,
    publishing,
    topics,
)

QUERY_MODULES = (
    feeds,
    publishing,
    topics,
    archives,
    dashboard,
    live,
    impact,
    history,
    forecasts,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

_PLANS_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PLANS_DIR / "shared"
_SQL_PATHS = {
    path.stem: path
    for path in _PLANS_DIR.glob("*/*.sql")
    if path.parent != _SHARED_SQL_DIR
}


def sql_for(name: str) -> str | None:
    """Return the named DuckDB statement over the same tables, or None if there is none.

    A statement named after a query produces that query's result. The others produce exact
    reference values for validating approximate, iterative or learned results. A file that starts
    with ``-- uses: a, b AS c`` can reference ``shared/a.sql`` and ``shared/b.sql`` as the CTEs
    ``a`` and ``c``.
    """
    return _with_shared_ctes(_SQL_PATHS[name]) if name in _SQL_PATHS else None


def _with_shared_ctes(path: Path) -> str:
    statement = path.read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)", statement)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{_with_shared_ctes(_SHARED_SQL_DIR / f'{names[0]}.sql')})"
        for names in (
            dependency.split(" AS ") for dependency in uses_match[1].split(", ")
        )
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
