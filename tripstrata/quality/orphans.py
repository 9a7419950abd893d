"""Referential integrity reports on trips with unmatched codes or dates, before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripstrata.layers.gold import ROLES, calendar_keys
from tripstrata.operators.checks import TableReader
from tripstrata.operators.reshape import union_by_name
from tripstrata.operators.star import count_orphan_keys, find_orphan_rows
from tripstrata.schemas import LOOKUP_SCHEMAS, ROW_ID
from tripstrata.sources.literals import create_local_df

# Maps each RAW code column to its lookup table and its foreign key in the fact table.
RAW_CODE_LOOKUPS = {
    "vendorid": ("vendor_lookup", "vendor_id"),
    "ratecodeid": ("rate_code_lookup", "rate_code_id"),
    "payment_type": ("payment_type_lookup", "payment_type_id"),
    "pulocationid": ("zone_lookup", "pickup_location_id"),
    "dolocationid": ("zone_lookup", "dropoff_location_id"),
}


def find_unmatched_codes(read_table: TableReader) -> DataFrame:
    """Return one row per RAW trip and non-null code that is missing from its lookup table."""
    parent_keys = {
        column: read_table(lookup).select(LOOKUP_SCHEMAS[lookup].names[0])
        for column, (lookup, _) in RAW_CODE_LOOKUPS.items()
    }
    return find_orphan_rows(read_table("trips_raw"), ROW_ID, parent_keys)


def orphan_counts(read_table: TableReader) -> DataFrame:
    """Count RAW and fact rows with no matching dimension row, per foreign key. Nulls count as orphans."""
    parent_keys = {
        role.foreign_key: read_table(role.dimension).select(role.key) for role in ROLES
    }
    raw_keys = read_table("trips_raw").select(
        *calendar_keys("tpep_pickup_datetime", "tpep_dropoff_datetime"),
        *(
            col(column).alias(foreign_key)
            for column, (_, foreign_key) in RAW_CODE_LOOKUPS.items()
        ),
    )
    metric_sources = {"raw_orphans": raw_keys, "fact_orphans": read_table("fact_trips")}
    orphan_counts = (
        count_orphan_keys(df, parent_keys).selectExpr(
            "column_name AS foreign_key", f"row_count AS {metric}"
        )
        for metric, df in metric_sources.items()
    )
    all_foreign_keys = create_local_df(
        raw_keys.sparkSession, zip(parent_keys), "foreign_key string"
    )
    totals = (
        expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metric_sources
    )
    return (
        union_by_name([all_foreign_keys, *orphan_counts])
        .groupBy("foreign_key")
        .agg(*totals)
    )
