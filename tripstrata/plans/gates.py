"""Record check results in table metadata so that quality gates persist across runs."""

from __future__ import annotations

from collections.abc import Collection

from tripstrata.operators.checks import CheckResult
from tripstrata.quality.suite import check_warehouse
from tripstrata.warehouse import Warehouse, get_upstream_tables


def check_and_record(
    warehouse: Warehouse, table_names: Collection[str]
) -> list[CheckResult]:
    """Check the given tables and record pass/fail on each except RAW, which every build rechecks."""
    results = check_warehouse(warehouse, table_names)
    failed_tables = {result.check.table for result in results if not result.passed}
    for name in set(table_names) - {"trips_raw"}:
        warehouse.table(name).annotate(passed=name not in failed_tables)
    return results


def find_upstream_failures(warehouse: Warehouse, selected: Collection[str]) -> set[str]:
    """Return the upstream tables outside the selection that failed their checks.

    Tables with no recorded result, e.g. because a job stopped right after the write, are checked first.
    """
    upstream = {
        ancestor for name in selected for ancestor in get_upstream_tables(name)
    } - set(selected)
    tables = {name: warehouse.table(name) for name in upstream if warehouse.has(name)}
    unchecked = [
        name for name, table in tables.items() if "passed" not in table.notes()
    ]
    check_and_record(warehouse, unchecked)
    return {name for name, table in tables.items() if not table.notes()["passed"]}
