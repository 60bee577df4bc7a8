"""Independent DuckDB reference queries over the raw tables, used to cross-check Spark results.

Each query is stored in an `sql/` directory next to the code it checks and is named after what it computes. Where
possible it uses a different approach from the Spark job. A query can select from any other by name and can call
the text-parsing macros in `functions/sql/` on a single column; `statement` inlines both.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SQL_MACRO_DIR = _PACKAGE / "functions" / "sql"


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_statements())


def statement(name: str) -> str:
    """Build a self-contained SELECT that depends only on the raw tables, registered under their own names."""
    *dependencies, _ = _resolve_dependency_order(name, [])
    ctes = ",\n".join(
        f"{dependency} AS (\n{_load_sql_statements()[dependency]})"
        for dependency in dependencies
    )
    query = (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_statements()[name]})"
        if dependencies
        else _load_sql_statements()[name]
    )
    return _expand_sql_macros(query)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in _PACKAGE.glob("**/sql/*.sql")
        if path.parent != _SQL_MACRO_DIR
    }


@cache
def _load_sql_macros() -> dict[str, str]:
    return {
        path.stem: re.sub(r"(?m)^--.*\n", "", path.read_text("utf-8")).strip()
        for path in _SQL_MACRO_DIR.glob("*.sql")
    }


def _resolve_dependency_order(name: str, resolved: list[str]) -> list[str]:
    for dependency in re.findall(
        r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name]
    ):
        if dependency in _load_sql_statements() and dependency not in resolved:
            _resolve_dependency_order(dependency, resolved)
    resolved.append(name)
    return resolved


def _expand_sql_macros(query: str) -> str:
    def expand_macro(match: re.Match) -> str:
        return f"({_expand_sql_macros(_load_sql_macros()[match[1]].replace('$text', match[2]))})"

    return re.sub(
        rf"\b({'|'.join(_load_sql_macros())})\(([\w.]+)\)", expand_macro, query
    )
