"""SQL builders for literals and code lists, so that rules and checks can be declared as plain data."""

from __future__ import annotations

from collections.abc import Collection

Domain = Collection[int] | Collection[str]


def literal(value: int | str) -> str:
    """Format an integer or string as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def in_domain_sql(column: str, domain: Domain) -> str:
    """Build a SQL predicate that checks whether the value is in ``domain``. Null input yields null."""
    if isinstance(domain, range) and domain.step == 1:
        return f"({column} BETWEEN {domain.start} AND {domain.stop - 1})"
    return f"({column} IN ({', '.join(map(literal, domain))}))"
