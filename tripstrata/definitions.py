"""Reference SQL definitions of the tables and queries, in DuckDB's dialect.

Each is stored in the ``sql`` folder next to its Spark implementation. They specify the expected
results for the tests and are not optimized for scale. A ``$name`` placeholder resolves to
another definition if one exists, otherwise to the input table of that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates and fitted models cannot be expressed in SQL."""
    return name in _SQL_FILES


def get_sql_definition(name: str, **overrides: str) -> str:
    """Return the expanded SELECT for a table or query. ``overrides`` maps its inputs to replacement SQL."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"), **overrides)


def expand_sql(sql: str, **overrides: str) -> str:
    """Recursively resolve every ``$name`` placeholder in ``sql``."""

    def resolve_placeholder(name: str) -> str:
        if name in overrides:
            return f"(\n{overrides[name]}\n)"
        return (
            f"(\n{get_sql_definition(name, **overrides)})"
            if has_sql_definition(name)
            else name
        )

    template = Template(sql)
    return template.substitute(
        {name: resolve_placeholder(name) for name in template.get_identifiers()}
    )
