"""Report the rows, values and counts that caused warehouse checks to fail."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tripstrata.layers.bronze import restore_lineage_names
from tripstrata.operators.checks import (
    AcceptedValues,
    Check,
    Reconcile,
    Relationship,
    TableReader,
    Unique,
    run_checks,
)
from tripstrata.operators.reshape import union_by_name
from tripstrata.operators.sieve import BloomFilter
from tripstrata.operators.violations import find_duplicate_keys, find_unaccepted_values
from tripstrata.quality.suite import CHECKS
from tripstrata.schemas import ROW_ID
from tripstrata.session import materialized
from tripstrata.sources.literals import create_local_df
from tripstrata.warehouse import Tables

_VIOLATION_SCHEMA = """
    table_name string, column_name string, check_kind string, source_file string,
    source_row_number long, trip_key string, pickup_datetime timestamp_ntz,
    dropoff_datetime timestamp_ntz, passenger_count int, trip_distance_miles decimal(10,2),
    total_amount decimal(12,2), trip_duration_minutes decimal(10,2), bad_value string,
    found_rows long, expected_rows long"""

_TRIP_DETAIL_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance_miles",
    "total_amount",
)
# Trip columns to report for tables that do not store the source row number.
_TRIP_DETAILS = {
    "silver_trips": ("trip_id AS trip_key", *_TRIP_DETAIL_COLUMNS),
    "fact_trips": ("trip_key", *_TRIP_DETAIL_COLUMNS, "trip_duration_minutes"),
}
_RECONCILED_COUNTS = {
    "bronze_trips": (
        "source_file",
        "bronze_rows AS found_rows",
        "raw_rows AS expected_rows",
    ),
    "silver_trips": ("silver_rows AS found_rows", "valid_rows AS expected_rows"),
    "fact_trips": ("fact_rows AS found_rows", "silver_rows AS expected_rows"),
}


def find_violating_rows(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check violation, with no row limit. No table is rebuilt or modified.

    Row-level violations include the source file and row; trips also include timestamps and measures.
    Duplicate, unaccepted or unmatched values appear as ``bad_value``, and failed reconciliations as
    ``found_rows`` and ``expected_rows``. Violating rows are only queried for failed checks.
    """
    read_table = cache(tables.read_or_empty)
    failed = [
        result.check for result in run_checks(read_table, checks) if not result.passed
    ]
    violation_dfs = [
        _with_check_labels(check, _find_check_violations(read_table, check))
        for check in failed
    ]
    result_dfs = [df for df in violation_dfs if "trip_key" not in df.columns]
    if trip_dfs := [df for df in violation_dfs if "trip_key" in df.columns]:
        result_dfs.append(
            _with_lineage(union_by_name(trip_dfs), read_table("silver_audit"))
        )
    return union_by_name(
        [create_local_df(tables.spark, [], _VIOLATION_SCHEMA), *result_dfs]
    )


def _with_lineage(trips: DataFrame, audit: DataFrame) -> DataFrame:
    """Add each trip's source file and row number. A Bloom filter prunes the audit before the shuffle."""
    trips = materialized(trips, "offending-trips")
    key_hash = xxhash64("trip_key")
    deduplicated = audit.filter("duplicate_rank = 1").selectExpr(
        "trip_id AS trip_key", *ROW_ID
    )
    lineage, _ = BloomFilter(trips.select(key_hash)).split(deduplicated, key_hash)
    return trips.join(lineage, "trip_key", "left")


def _with_check_labels(check: Check, df: DataFrame) -> DataFrame:
    labels = {
        "table_name": check.table,
        "column_name": check.column,
        "check_kind": check.kind,
    }
    return df.withColumns({name: lit(value) for name, value in labels.items()})


def _find_check_violations(read_table: TableReader, check: Check) -> DataFrame:
    df = read_table(check.table)
    bad_value_expr = f"string({check.column}) AS bad_value"
    match check:
        case Reconcile():
            return check.mismatches(read_table).selectExpr(
                *_RECONCILED_COUNTS[check.table]
            )
        case Unique():
            return find_duplicate_keys(df, [check.column]).selectExpr(
                bad_value_expr, "occurrences AS found_rows"
            )
        case AcceptedValues():
            invalid_values = find_unaccepted_values(df, {check.column: check.values})
            return invalid_values.selectExpr("bad_value", "row_count AS found_rows")
        case Relationship():
            parent_keys = read_table(check.parent).selectExpr(
                f"{check.parent_key} AS {check.column}"
            )
            orphans = df.filter(f"{check.column} IS NOT NULL").join(
                parent_keys, check.column, "left_anti"
            )
            return orphans.selectExpr(*_TRIP_DETAILS[check.table], bad_value_expr)
    violations = restore_lineage_names(df.filter(check.condition))
    if check.table in _TRIP_DETAILS:
        return violations.selectExpr(*_TRIP_DETAILS[check.table])
    if "source_file" in violations.columns:
        return violations.select(*ROW_ID)
    key = violations.columns[0] if check.table.startswith("dim_") else "NULL"
    return violations.selectExpr(f"string({key}) AS bad_value")
