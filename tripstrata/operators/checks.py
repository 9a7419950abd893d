"""Declarative data quality checks that run together in one Spark action.

Regardless of the number of checks, a table is scanned once for all row-level conditions, once for all
foreign keys and once per unique column, each time reading only the required columns. Uniqueness is
checked on hashes first, and only values with duplicate hashes are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from tripstrata.functions.predicates import Domain, in_domain_sql
from tripstrata.operators.reshape import union_by_name
from tripstrata.operators.star import count_orphan_keys
from tripstrata.operators.violations import (
    find_violations,
    find_duplicate_hashes,
    find_duplicate_keys,
)
from tripstrata.session import materialized
from tripstrata.sources.literals import create_local_df

WHOLE_ROW = "*"

# Reads a table by name.
TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Check:
    """Base class for a check on one column of a table, or on entire rows (``WHOLE_ROW``)."""

    table: str
    column: str
    kind: ClassVar[str]

    def __str__(self) -> str:
        return f"{self.kind}({self.table}.{self.column})"


@dataclass(frozen=True)
class NotNull(Check):
    """Counts the rows where the column is null."""

    kind = "not_null"

    @property
    def condition(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts the distinct non-null values that are not in ``values``."""

    values: Domain
    kind = "accepted_values"

    @property
    def condition(self) -> str:
        return f"NOT {in_domain_sql(self.column, self.values)}"


@dataclass(frozen=True)
class BusinessRules(Check):
    """Counts the rows that match the SQL ``condition``."""

    condition: str
    kind = "business_rules"


@dataclass(frozen=True)
class Unique(Check):
    """Counts the distinct non-null values that occur more than once."""

    kind = "unique"


@dataclass(frozen=True)
class Relationship(Check):
    """Counts the rows whose non-null foreign key has no matching ``parent_key`` in ``parent``."""

    parent: str
    parent_key: str
    kind = "relationships"


@dataclass(frozen=True)
class Reconcile(Check):
    """Counts the rows that ``mismatches`` returns after comparing several tables."""

    mismatches: Callable[[TableReader], DataFrame]
    kind = "reconcile"


@dataclass(frozen=True)
class CheckResult:
    """A check and its violation count."""

    check: Check
    violations: int

    @property
    def passed(self) -> bool:
        return self.violations == 0


def run_checks(read_table: TableReader, checks: Sequence[Check]) -> list[CheckResult]:
    """Run all checks, even if some fail. Only one count per check is collected to the driver."""
    if len({str(check) for check in checks}) < len(checks):
        raise ValueError("a column can have only one check of each kind")
    if not checks:
        return []
    read_table = cache(read_table)
    violations_df = union_by_name(
        df
        for table in dict.fromkeys(check.table for check in checks)
        for df in _iter_violation_counts(
            read_table, table, [check for check in checks if check.table == table]
        )
    )
    counts = dict(violations_df.groupBy("check_name").sum("violations").collect())
    for check in checks:
        if isinstance(check, Unique) and str(check) in counts:
            counts[str(check)] = _count_duplicate_values(
                read_table(check.table), check.column
            )
    return [CheckResult(check, counts.get(str(check), 0)) for check in checks]


def results_to_df(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """Return a DataFrame with one row per check, including checks that passed."""
    return create_local_df(
        spark,
        [
            (r.check.table, r.check.column, r.check.kind, r.violations, r.passed)
            for r in results
        ],
        "table_name string, column_name string, check_kind string, violations long, passed boolean",
    )


def _count_duplicate_values(df: DataFrame, column: str) -> int:
    """Count duplicated values, materializing their hashes so Spark can decide whether to broadcast them."""
    duplicate_hashes = materialized(
        find_duplicate_hashes(df, column), "repeated-hashes"
    )
    candidates = df.join(
        duplicate_hashes, xxhash64(df[column]) == duplicate_hashes["hash"], "left_semi"
    )
    return find_duplicate_keys(candidates, [column]).count()


def _iter_violation_counts(
    read_table: TableReader, table: str, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield DataFrames of partial (check_name, violations) counts for one table, to be summed by check."""

    def filter_checks(*check_types: type) -> dict[str, Check]:
        return {str(check): check for check in checks if isinstance(check, check_types)}

    def select_counts(
        df: DataFrame, name_expr: str, count_expr: str = "1"
    ) -> DataFrame:
        return df.selectExpr(
            f"{name_expr} AS check_name", f"{count_expr} AS violations"
        )

    if row_checks := filter_checks(NotNull, AcceptedValues, BusinessRules):
        conditions = {name: check.condition for name, check in row_checks.items()}
        value_cols = {
            name: check.column for name, check in filter_checks(AcceptedValues).items()
        }
        value_counts = (
            find_violations(read_table(table), conditions, value_cols)
            .groupBy("label", "value")
            .count()
        )
        yield select_counts(value_counts, "label", "if(value IS NULL, count, 1)")

    if fk_checks := filter_checks(Relationship).values():
        parents = {
            fk.column: read_table(fk.parent).select(fk.parent_key) for fk in fk_checks
        }
        map_entries = ", ".join(f"'{fk.column}', '{fk}'" for fk in fk_checks)
        orphan_counts = count_orphan_keys(read_table(table), parents).filter(
            "missing_key IS NOT NULL"
        )
        yield select_counts(
            orphan_counts, f"map({map_entries})[column_name]", "row_count"
        )

    for name, check in filter_checks(Unique).items():
        yield select_counts(
            find_duplicate_hashes(read_table(table), check.column), f"'{name}'"
        )

    for name, check in filter_checks(Reconcile).items():
        yield select_counts(check.mismatches(read_table), f"'{name}'")
