"""The star schema denormalized into a wide table with one row per trip."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame

from tripstrata.dictionary import UNKNOWN_VENDOR
from tripstrata.layers import gold
from tripstrata.operators.checks import TableReader
from tripstrata.operators.star import join_dimension

DIMENSION_LABELS = {
    "dim_date": ("day_name", "is_weekend"),
    "dim_time": ("day_part",),
    "dim_zone": ("borough", "zone_name"),
    "dim_vendor": ("vendor_name",),
    "dim_rate_code": ("rate_code_description",),
    "dim_payment_type": ("payment_type_description",),
}
ROLE_PREFIXES = ("pickup_", "dropoff_")


def denormalize_trips(read: TableReader) -> DataFrame:
    """Resolve all nine foreign keys to their labels. Trips with an unmatched key are dropped."""
    read = cache(read)
    trips, label_columns = read("fact_trips"), []
    for role in gold.ROLES:
        role_prefix = next(
            (prefix for prefix in ROLE_PREFIXES if role.foreign_key.startswith(prefix)),
            "",
        )
        dimension = read(role.dimension)
        if role == gold.VENDOR:
            # The unknown member's ID is reserved, so it overrides any lookup row with the same ID.
            dimension = gold.dim_vendor(
                dimension.filter(f"vendor_id != {UNKNOWN_VENDOR}")
            )
        trips = join_dimension(
            trips, role, dimension, DIMENSION_LABELS[role.dimension], role_prefix
        )
        label_columns += [
            role_prefix + label for label in DIMENSION_LABELS[role.dimension]
        ]
    return trips.select(
        "trip_key",
        "pickup_datetime",
        "dropoff_datetime",
        *label_columns,
        "trip_distance_miles",
        "trip_duration_minutes",
        "total_amount",
    )
