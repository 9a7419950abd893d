"""Report how well the stored calendar and airport settings cover the stored trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripstrata.operators.compare import row_count
from tripstrata.operators.reshape import combine_aggregates
from tripstrata.warehouse import Tables


def summarize_settings_coverage(tables: Tables) -> DataFrame:
    """Return one row with the calendar range and counts of airport zones, airport pickups and out-of-range trips."""
    fact, calendar, zones = map(
        tables.read_or_empty, ("fact_trips", "dim_date", "dim_zone")
    )
    airports = zones.filter("is_airport").selectExpr(
        "location_id AS pickup_location_id"
    )
    trip_counts = fact.groupBy("pickup_date_key", "dropoff_date_key").count()
    is_outside_calendar = lit(False)
    for key in ("pickup_date_key", "dropoff_date_key"):
        date_keys = calendar.selectExpr(f"date_key AS {key}", f"true AS has_{key}")
        trip_counts = trip_counts.join(date_keys, key, "left")
        is_outside_calendar |= expr(f"{key} IS NOT NULL AND has_{key} IS NULL")
    return combine_aggregates(
        calendar.selectExpr(
            "min(full_date) AS first_date",
            "max(full_date) AS last_date",
            "count(*) AS calendar_days",
        ),
        row_count(airports, "airport_zones"),
        row_count(
            fact.join(airports, "pickup_location_id", "left_semi"), "airport_pickups"
        ),
        trip_counts.filter(is_outside_calendar).selectExpr(
            "coalesce(sum(count), 0) AS trips_off_calendar"
        ),
    )
