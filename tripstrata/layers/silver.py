"""Silver layer: standardize, validate and deduplicate trips, with an audit status for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import DoubleType, StringType, StructField

from tripstrata import dictionary as d
from tripstrata.functions.cleaning import (
    conform_code,
    normalize_text,
    null_if_out_of_domain,
    parse_flag,
    to_decimal,
)
from tripstrata.functions.clock import month_start, seconds_between
from tripstrata.functions.keys import NULL_MARKER, surrogate_key
from tripstrata.layers.bronze import restore_lineage_names
from tripstrata.operators.copies import (
    DedupSpec,
    first_copies,
    first_copies_in_place,
    rank_copies,
    rank_copies_in_place,
)
from tripstrata.operators.rules import Rules, first_failed_rule
from tripstrata.schemas import TRIP_COLUMNS, TRIP_SCHEMA

CHARGE_COLUMNS = (
    "fare_amount",
    "extra_amount",
    "mta_tax_amount",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge_amount",
    "congestion_surcharge_amount",
    "airport_fee_amount",
    "cbd_congestion_fee_amount",
)
AMOUNT_COLUMNS = (*CHARGE_COLUMNS, "total_amount")


def _key_input(field: StructField) -> str:
    """Normalize a key column so that the trip ID and the fingerprint group rows identically."""
    if field.dataType == DoubleType():
        return f"({field.name} + 0)"  # -0.0 equals 0.0 but casts to a different string
    if field.dataType == StringType():
        return f"nullif({field.name}, '{NULL_MARKER}')"  # the marker and null produce the same key string
    return field.name


# Trips have no source ID: rows are duplicates if their raw values concatenate to the same string.
TRIP_IDENTITY = DedupSpec(
    tuple(map(_key_input, TRIP_SCHEMA)),
    anchor="tpep_pickup_datetime",
    joined_texts=tuple(
        field.name for field in TRIP_SCHEMA if field.dataType == StringType()
    ),
    # Use only columns before the first string column, since an embedded separator can shift later ones.
    marks=("tpep_dropoff_datetime", "trip_distance"),
)


def trip_id() -> Column:
    """Return the trip's surrogate key, computed before cleaning so near-duplicates stay distinct."""
    return surrogate_key(TRIP_IDENTITY.columns).alias("trip_id")


def standard_columns() -> list[Column]:
    """Return the 21 trip columns, cleaned, cast and aliased to their Silver names."""
    columns = {
        "vendor_id": conform_code("vendorid", d.VENDORS, d.UNKNOWN_VENDOR),
        "pickup_datetime": col("tpep_pickup_datetime"),
        "dropoff_datetime": col("tpep_dropoff_datetime"),
        "passenger_count": null_if_out_of_domain(
            "passenger_count", d.VALID_PASSENGER_COUNTS
        ),
        "trip_distance_miles": to_decimal("trip_distance", 10, compact=True),
        "rate_code_id": conform_code("ratecodeid", d.RATE_CODES, d.UNKNOWN_RATE_CODE),
        "is_store_and_forward": parse_flag("store_and_fwd_flag"),
        "pickup_location_id": conform_code("pulocationid", d.ZONES, d.UNKNOWN_ZONE),
        "dropoff_location_id": conform_code("dolocationid", d.ZONES, d.UNKNOWN_ZONE),
        "payment_type_id": conform_code(
            "payment_type", d.PAYMENT_TYPES, d.UNKNOWN_PAYMENT_TYPE
        ),
        "request_source": normalize_text("request_source"),
        "fare_amount": to_decimal("fare_amount", 12),
        "extra_amount": to_decimal("extra", 12),
        "mta_tax_amount": to_decimal("mta_tax", 12),
        "tip_amount": to_decimal("tip_amount", 12),
        "tolls_amount": to_decimal("tolls_amount", 12),
        "improvement_surcharge_amount": to_decimal("improvement_surcharge", 12),
        # A missing surcharge means none was charged, so default to zero.
        "congestion_surcharge_amount": to_decimal(
            "congestion_surcharge", 12, fill_zero=True
        ),
        "airport_fee_amount": to_decimal("airport_fee", 12, fill_zero=True),
        "cbd_congestion_fee_amount": to_decimal(
            "cbd_congestion_fee", 12, fill_zero=True
        ),
        "total_amount": to_decimal("total_amount", 12, compact=True),
    }
    return [column.alias(name) for name, column in columns.items()]


def standardize(df: DataFrame, *leading_cols: Column) -> DataFrame:
    """Replace the raw trip columns with standardized ones, followed by all other columns unchanged."""
    passthrough_cols = [name for name in df.columns if name not in TRIP_COLUMNS]
    return df.select(*leading_cols, *standard_columns(), *passthrough_cols)


def validity_rules() -> Rules:
    """Return the rejection rules for standardized trips, in evaluation order.

    Zero distances, negative fares and totals that differ from the sum of the charges occur in real
    trips under upfront pricing, so they are not rejected.
    """
    return {
        d.OUTSIDE_PERIOD: month_start("pickup_datetime") != col("source_period"),
        d.NON_POSITIVE_DURATION: expr("dropoff_datetime <= pickup_datetime"),
        d.DURATION_OVER_24H: seconds_between("pickup_datetime", "dropoff_datetime")
        > d.MAX_DURATION_SECONDS,
        d.NEGATIVE_TOTAL: expr("total_amount < 0"),
        d.EXTREME_TOTAL: expr(f"total_amount > {d.MAX_TOTAL_AMOUNT}"),
        d.EXTREME_DISTANCE: expr(f"trip_distance_miles > {d.MAX_DISTANCE_MILES}"),
    }


def validate_trips(df: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Standardize raw trips and add ``trip_id`` and ``rejection_reason``. Requires ``source_period``.

    ``rules`` defaults to ``validity_rules``. Validation is stateless, so this also works on a stream.
    """
    reason = first_failed_rule(rules or validity_rules())
    return standardize(df, trip_id()).withColumn("rejection_reason", reason)


def audit_trips(
    bronze_df: DataFrame, rules: Rules | None = None, *, in_place: bool = False
) -> DataFrame:
    """Validate every Bronze row and rank it among its exact duplicates.

    Ranks span all files and include rejected rows, so a duplicate in the wrong month's file can outrank
    the valid row. Ranking runs first because raw values are smaller to shuffle. ``in_place`` scans
    Bronze three times but shuffles only the duplicates, which is faster when most columns are used.
    """
    rank_duplicates = rank_copies_in_place if in_place else rank_copies
    validated_df = validate_trips(
        rank_duplicates(restore_lineage_names(bronze_df), TRIP_IDENTITY), rules
    )
    return validated_df.selectExpr("* EXCEPT (duplicate_rank)", "duplicate_rank")


def leading_trips(bronze_df: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Return the audit rows with ``duplicate_rank`` 1, without ranking the remaining duplicates."""
    deduplicate = first_copies_in_place if in_place else first_copies
    deduplicated_df = deduplicate(restore_lineage_names(bronze_df), TRIP_IDENTITY)
    return validate_trips(deduplicated_df).withColumn("duplicate_rank", lit(1))


def valid_trips(audit_df: DataFrame) -> DataFrame:
    """Return the first-ranked row of each trip, if that row passes validation."""
    valid_df = audit_df.filter("rejection_reason IS NULL AND duplicate_rank = 1")
    return valid_df.drop("rejection_reason", "duplicate_rank", "source_row_number")


def audit_status() -> Column:
    """Return an audit row's status. A rejection reason takes precedence over duplicate status."""
    dedup_status = when(col("duplicate_rank") > 1, d.EXACT_DUPLICATE).otherwise(d.VALID)
    return coalesce("rejection_reason", dedup_status)


def quality_summary(audit_df: DataFrame) -> DataFrame:
    """Count all Bronze rows by source period and audit status."""
    grouped = audit_df.groupBy("source_period", audit_status().alias("quality_result"))
    return grouped.agg(count("*").alias("row_count"))
