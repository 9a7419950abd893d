"""Column expressions for parsing and matching file paths."""

from __future__ import annotations

from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstrata.functions.predicates import in_domain_sql

# Matches a YYYY-MM period in a path.
PERIOD_PATTERN = "[0-9]{4}-[0-9]{2}"


def period_from_path(path: str) -> Column:
    """Return the start date of the first YYYY-MM period in the path, or null if there is none.

    An invalid month fails the job, with or without ANSI mode.
    """
    month_sql = f"regexp_extract({path}, '{PERIOD_PATTERN}', 0)"
    error_sql = f"raise_error(concat('impossible month in ', {path}))"
    return F.expr(
        f"coalesce(try_cast({month_sql} AS date), if({month_sql} != '', {error_sql}, NULL))"
    )


def month_label_from_path(path: str) -> Column:
    """Return the seven characters before ``.parquet``, unvalidated, or '' if the path is too short."""
    return F.expr(f"if(length({path}) < 15, '', substring({path}, -15, 7))")


def ends_with_any(path: str, suffixes: Collection[str]) -> Column:
    """Check whether the path ends with any of ``suffixes``. Enables pruning on a partition column."""
    return F.expr(" OR ".join(_suffix_conditions(path, suffixes).values()) or "false")


def matching_suffixes(path: str, suffixes: Collection[str]) -> Column:
    """Return an array of the ``suffixes`` the path ends with, so they can be matched by equality."""
    empty_array = "CAST(array() AS array<string>)"
    matches = [
        f"if({cond}, array({suffix}), {empty_array})"
        for suffix, cond in _suffix_conditions(path, suffixes).items()
    ]
    return F.expr(" || ".join(matches) or empty_array)


def _suffix_conditions(path: str, suffixes: Collection[str]) -> dict[str, str]:
    """For each suffix length, map the SQL that extracts the path's suffix to its ``IN`` predicate."""
    by_length = groupby(sorted(suffixes, key=len), len)
    suffixes_by_expr = {
        f"right({path}, {length})": list(group) for length, group in by_length
    }
    return {
        expr: in_domain_sql(expr, group) for expr, group in suffixes_by_expr.items()
    }
