"""Build Bronze, Silver and Gold from RAW, with a data quality gate on every table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tripstrata import __version__
from tripstrata.functions.measures import SUM_TYPE
from tripstrata.layers.silver import validity_rules
from tripstrata.operators.checks import CheckResult
from tripstrata.operators.reshape import union_by_name
from tripstrata.operators.rules import Rules
from tripstrata.plans.gates import check_and_record, find_upstream_failures
from tripstrata.plans.refresh import refresh_bronze
from tripstrata.plans.upkeep import write_cleaned_table
from tripstrata.schemas import LOOKUP_SCHEMAS
from tripstrata.session import run_concurrently, increase_scan_parallelism
from tripstrata.sources.literals import create_local_df
from tripstrata.warehouse import (
    CLEANED_TABLES,
    LAYERS,
    TABLES,
    Warehouse,
    get_upstream_tables,
    select_tables,
)

log = logging.getLogger(__name__)

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"
NOT_SELECTED = "not_selected"

# Tables within a step are written concurrently and then validated together. The two branches are
# independent; the fact table is built last because its checks depend on both.
TRIP_STEPS = (
    ["trips_raw"],
    ["bronze_trips"],
    ["silver_audit"],
    ["silver_trips", "silver_quality_summary"],
)
DIMENSION_STEPS = (
    list(LOOKUP_SCHEMAS),
    [name for name in TABLES if name.startswith("dim_")],
)


@dataclass(frozen=True)
class BuildReport:
    """A build's table statuses, check results, and the upstream failure blocking each skipped table."""

    warehouse: Warehouse
    started_at: datetime
    statuses: Mapping[str, str]
    results: Sequence[CheckResult]
    blocked_by: Mapping[str, str]

    @property
    def failures(self) -> list[CheckResult]:
        return [result for result in self.results if not result.passed]

    @property
    def succeeded(self) -> bool:
        return not {FAILED, SKIPPED} & set(self.statuses.values())

    def to_frame(self) -> DataFrame:
        """Return one row per table with its status, failed check count, row count and total amount."""
        failure_counts = {result.check.table: 0 for result in self.results}
        for failure in self.failures:
            failure_counts[failure.check.table] += 1
        status_df = create_local_df(
            self.warehouse.spark,
            [
                (name, status, failure_counts.get(name))
                for name, status in self.statuses.items()
            ],
            "table_name string, status string, failed_checks int",
        )
        totals_df = union_by_name(
            self._contents(name) for name in TABLES if self.warehouse.has(name)
        )
        return status_df.join(totals_df, "table_name", "left")

    def _contents(self, name: str) -> DataFrame:
        total_expr = "sum(total_amount)" if name in CLEANED_TABLES else "NULL"
        return self.warehouse.read(name).selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"CAST({total_expr} AS {SUM_TYPE}) AS total_sum",
        )


def build(
    warehouse: Warehouse,
    lookups: Mapping[str, DataFrame] | None = None,
    *,
    select: Collection[str] = LAYERS,
    full_refresh: bool = False,
    changed_only: bool = False,
    checked: bool = True,
    rules: Rules | None = None,
) -> BuildReport:
    """Write and then validate each selected layer or table. RAW is only validated.

    Bronze loads changed files incrementally. Silver and the fact table are rebuilt only if their
    parent or the validation ``rules`` have changed since the last write. They are rebuilt in full,
    because a new file can change a duplicate's rank in any month. With ``changed_only``, duplicates
    are still ranked across all files and whole tables are validated, but unchanged monthly
    partitions are not rewritten. ``full_refresh`` rewrites everything selected.

    A table that fails a check is kept for inspection. Its downstream tables are skipped and left
    unchanged, in this and later builds, until it passes. ``checked=False`` disables both the checks
    and the quality gates.
    """
    lookups, rules = lookups or {}, rules or validity_rules()
    selected_tables = {"trips_raw", *select_tables(select)}
    if missing_lookups := selected_tables & (LOOKUP_SCHEMAS.keys() - lookups.keys()):
        raise ValueError(
            f"this build needs the lookups {', '.join(sorted(missing_lookups))}"
        )
    started_at = datetime.now(UTC)
    warehouse.recover()

    def write_table(name: str) -> None:
        table = warehouse.table(name)
        if name == "bronze_trips":
            raw_df = warehouse.read("trips_raw")
            refresh_bronze(
                raw_df, table, full_refresh=full_refresh, processed_at=started_at
            )
        elif "bronze_trips" in get_upstream_tables(name):
            signature = _get_build_signature(warehouse, name, rules)
            stored_metadata = {} if full_refresh else table.notes()
            if signature.items() <= stored_metadata.items():
                return
            df = warehouse.derive(name, rules=rules)
            if name in CLEANED_TABLES:
                is_incremental = (
                    changed_only
                    and stored_metadata.get("recipe") == signature["recipe"]
                )
                write_cleaned_table(
                    warehouse, name, df, changed_only=is_incremental, **signature
                )
            else:
                table.overwrite(df, **signature)
        elif name != "trips_raw":
            table.overwrite(
                lookups[name] if name in LOOKUP_SCHEMAS else warehouse.derive(name)
            )

    statuses = {
        name: SKIPPED if name in selected_tables else NOT_SELECTED for name in TABLES
    }
    failed_tables = (
        find_upstream_failures(warehouse, selected_tables) if checked else set()
    )
    results: list[CheckResult] = []

    def run_steps(*steps: Sequence[str]) -> None:
        for step in steps:
            ready_tables = [
                name
                for name in step
                if name in selected_tables
                and failed_tables.isdisjoint(get_upstream_tables(name))
            ]
            with increase_scan_parallelism(warehouse.spark):
                run_concurrently(
                    warehouse.spark,
                    [partial(write_table, name) for name in ready_tables],
                )
            step_results = check_and_record(warehouse, ready_tables) if checked else []
            failed_tables.update(
                [result.check.table for result in step_results if not result.passed]
            )
            statuses.update(
                {name: FAILED if name in failed_tables else OK for name in ready_tables}
            )
            results.extend(step_results)

    run_concurrently(
        warehouse.spark,
        [partial(run_steps, *TRIP_STEPS), partial(run_steps, *DIMENSION_STEPS)],
    )
    run_steps(["fact_trips"])

    blocked_by = {
        name: next(
            upstream
            for upstream in get_upstream_tables(name)
            if upstream in failed_tables
        )
        for name, status in statuses.items()
        if status == SKIPPED
    }
    for name, failed_upstream in blocked_by.items():
        log.error(
            "%s was skipped, because %s has failed its checks", name, failed_upstream
        )
    return BuildReport(warehouse, started_at, statuses, results, blocked_by)


def _get_build_signature(
    warehouse: Warehouse, name: str, rules: Rules
) -> dict[str, object]:
    """Return a serializable, comparable signature of everything that determines a derived table's rows."""
    transform_version = (
        [__version__, str(dict(rules))] if name == "silver_audit" else [__version__]
    )
    return {
        "recipe": transform_version,
        "parent_edition": warehouse.table(TABLES[name].parent).edition(),
    }
