"""The warehouse's suite of 79 data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from tripstrata import dictionary as d
from tripstrata.functions.predicates import in_domain_sql
from tripstrata.layers.bronze import BRONZE_LINEAGE_COLUMNS
from tripstrata.layers.gold import ROLES
from tripstrata.operators.checks import (
    WHOLE_ROW,
    AcceptedValues,
    BusinessRules,
    Check,
    CheckResult,
    NotNull,
    Reconcile,
    Relationship,
    TableReader,
    Unique,
    run_checks,
)
from tripstrata.quality import reconcile
from tripstrata.schemas import LINEAGE_COLUMNS, LOOKUP_SCHEMAS
from tripstrata.sources.literals import create_local_df
from tripstrata.warehouse import LAYERS, Warehouse, select_tables

log = logging.getLogger(__name__)

# No published trip may match this predicate. It is defined on the fact table's own measures,
# independently of the validity rules, so that it can catch bugs in those rules.
IMPLAUSIBLE_TRIP = (
    f"NOT (trip_duration_minutes > 0 AND trip_duration_minutes <= {d.MAX_DURATION_SECONDS // 60}"
    f" AND total_amount BETWEEN 0 AND {d.MAX_TOTAL_AMOUNT} AND trip_distance_miles <= {d.MAX_DISTANCE_MILES}"
    f" AND {in_domain_sql('passenger_count', d.VALID_PASSENGER_COUNTS)})"
)

DIMENSION_KEYS = {role.dimension: role.key for role in ROLES}

# Columns that must be unique and non-null.
PRIMARY_KEYS = (
    *((name, schema.names[0]) for name, schema in LOOKUP_SCHEMAS.items()),
    ("silver_trips", "trip_id"),
    ("fact_trips", "trip_key"),
    *DIMENSION_KEYS.items(),
    ("dim_date", "full_date"),
)

# Other columns that must be non-null.
NOT_NULL_COLUMNS = {
    "trips_raw": LINEAGE_COLUMNS,
    "bronze_trips": BRONZE_LINEAGE_COLUMNS,
    "silver_audit": ("trip_id", "duplicate_rank"),
    "silver_trips": (
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance_miles",
        "rate_code_id",
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type_id",
        "total_amount",
        "source_period",
    ),
    "silver_quality_summary": ("quality_result", "row_count"),
    "fact_trips": (
        *(role.foreign_key for role in ROLES),
        "trip_duration_minutes",
        "trip_distance_miles",
        "total_amount",
    ),
    "dim_zone": ("borough",),
}


def _find_raw_bronze_mismatches(read: TableReader) -> DataFrame:
    return reconcile.raw_against_bronze(read("trips_raw"), read("bronze_trips"))


def _find_bronze_silver_mismatches(read: TableReader) -> DataFrame:
    layers = map(read, ("bronze_trips", "silver_quality_summary", "silver_trips"))
    return reconcile.reconcile_bronze_silver(*layers).filter("NOT passed")


def _find_silver_fact_mismatches(read: TableReader) -> DataFrame:
    return reconcile.reconcile_silver_fact(
        read("silver_trips"), read("fact_trips")
    ).filter("NOT passed")


CHECKS: tuple[Check, ...] = (
    *(
        check_cls(table, column)
        for table, column in PRIMARY_KEYS
        for check_cls in (Unique, NotNull)
    ),
    *(
        NotNull(table, column)
        for table, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    AcceptedValues("silver_audit", "rejection_reason", d.REJECTION_REASONS),
    AcceptedValues("silver_trips", "vendor_id", (*d.VENDORS, d.UNKNOWN_VENDOR)),
    AcceptedValues("silver_trips", "passenger_count", d.VALID_PASSENGER_COUNTS),
    AcceptedValues("silver_trips", "rate_code_id", d.RATE_CODES),
    AcceptedValues("silver_trips", "payment_type_id", d.PAYMENT_TYPES),
    AcceptedValues("dim_time", "day_part", tuple(d.DAY_PARTS)),
    *(
        Relationship("fact_trips", role.foreign_key, role.dimension, role.key)
        for role in ROLES
    ),
    BusinessRules("fact_trips", WHOLE_ROW, IMPLAUSIBLE_TRIP),
    Reconcile("bronze_trips", WHOLE_ROW, _find_raw_bronze_mismatches),
    Reconcile("silver_trips", WHOLE_ROW, _find_bronze_silver_mismatches),
    Reconcile("fact_trips", WHOLE_ROW, _find_silver_fact_mismatches),
)


def check_warehouse(
    warehouse: Warehouse, select: Collection[str] = LAYERS
) -> list[CheckResult]:
    """Run all checks for the selected layers or tables against the stored data and log failures."""
    tables = select_tables(select)

    def read_table(name: str) -> DataFrame:
        if name in DIMENSION_KEYS and name not in tables and not warehouse.has(name):
            # Treat a dimension that was never built as empty, so all rows referencing it are orphans.
            return create_local_df(warehouse.spark, [], f"{DIMENSION_KEYS[name]} long")
        return warehouse.read(name)

    results = run_checks(
        read_table,
        [check for name in tables for check in CHECKS if check.table == name],
    )
    for result in results:
        if not result.passed:
            log.error("%s failed with %d violations", result.check, result.violations)
    return results
