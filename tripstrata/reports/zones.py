"""Trip volume, speed and duration reports by zone and route."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    row_number,
)

from tripstrata.dictionary import AIRPORT_RATE_CODES
from tripstrata.functions.clock import month_label, month_start
from tripstrata.functions.measures import (
    exact_sum,
    mean,
    partial_mean_aggregates,
    percent,
    ratio,
    rounded_mean,
)
from tripstrata.layers.gold import DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE
from tripstrata.operators.star import join_dimension

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")


def top_pickup_zones(
    fact: DataFrame, dim_zone: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` busiest pickup zone groups with their rank (``place``), mean miles and mean minutes.

    Zones are grouped by the label columns in ``by``, so IDs with the same labels are merged. Those
    columns also break ties in the ranking.
    """
    zone_totals = fact.groupBy("pickup_location_id").agg(
        count("*").alias("trips"),
        *partial_mean_aggregates("trip_distance_miles", "trip_duration_minutes"),
    )
    sort_order = [desc("trips"), *map(asc_nulls_last, by)]
    return (
        join_dimension(zone_totals, PICKUP_ZONE, dim_zone, by)
        .groupBy(*by)
        .agg(
            F.sum("trips").alias("trips"),
            rounded_mean("trip_distance_miles", 10, 2).alias("mean_miles"),
            rounded_mean("trip_duration_minutes", 10, 1).alias("mean_minutes"),
        )
        .orderBy(*sort_order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("place"), "*")
    )


def borough_flows(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Return the borough origin-destination matrix, with each flow's share of its origin's trips."""
    routes = fact.groupBy(*ROUTE_KEY).agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        *partial_mean_aggregates("trip_distance_miles"),
    )
    routes = join_dimension(routes, PICKUP_ZONE, dim_zone, ["borough"], "pickup_")
    routes = join_dimension(routes, DROPOFF_ZONE, dim_zone, ["borough"], "dropoff_")
    flows = routes.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("trips"),
        exact_sum("revenue").alias("revenue"),
        mean("trip_distance_miles").alias("mean_miles"),
    )
    origin_total = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return flows.withColumn("origin_share_pct", percent(col("trips"), origin_total))


def airport_traffic(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Summarize monthly trips from and to each airport. A trip between two airports counts for both."""
    month = month_start("pickup_datetime").alias("month")
    routes = fact.groupBy(*ROUTE_KEY, month).agg(
        count("*").alias("trips"),
        count_if(col("rate_code_id").isin(*AIRPORT_RATE_CODES)).alias(
            "airport_rate_trips"
        ),
        F.sum("airport_fee_amount").alias("airport_fees"),
        F.sum("total_amount").alias("revenue"),
        *partial_mean_aggregates("trip_duration_minutes"),
    )
    unpivot_sql = "stack(2, 'from', pickup_location_id, 'to', dropoff_location_id) AS (direction, zone)"
    return (
        routes.filter("month IS NOT NULL")
        .selectExpr("*", unpivot_sql)
        .join(dim_zone.filter("is_airport"), expr("zone = location_id"))
        .groupBy(
            "location_id",
            "direction",
            month_label("month").alias("year_month"),
            "zone_name",
        )
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("airport_rate_trips").alias("airport_rate_trips"),
            exact_sum("airport_fees").alias("airport_fees"),
            exact_sum("revenue").alias("revenue"),
            mean("trip_duration_minutes").alias("mean_minutes"),
        )
    )


def rush_hour_speed(
    fact: DataFrame, dim_zone: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Compute average speed during and outside rush hour as total distance divided by total duration."""
    moving_trips = fact.filter("trip_distance_miles > 0 AND trip_duration_minutes > 0")
    is_weekend = expr("weekday(date(pickup_datetime)) >= 5 AS is_weekend")
    zone_hour_totals = moving_trips.groupBy(
        "pickup_location_id", "pickup_time_key", is_weekend
    ).agg(
        count("*").alias("trips"),
        F.sum("trip_distance_miles").alias("miles"),
        F.sum("trip_duration_minutes").alias("minutes"),
    )
    zone_hour_totals = join_dimension(
        zone_hour_totals, PICKUP_ZONE, dim_zone, ["borough"]
    )
    zone_hour_totals = join_dimension(
        zone_hour_totals, PICKUP_TIME, dim_time, ["is_rush_hour_window"]
    )
    return (
        zone_hour_totals.groupBy("borough", "is_weekend", "is_rush_hour_window")
        .agg(
            F.sum("trips").alias("trips"),
            exact_sum("miles").alias("total_miles"),
            exact_sum("minutes").alias("total_minutes"),
        )
        .withColumn("mph", ratio(expr("60 * total_miles"), col("total_minutes")))
    )


def route_durations(fact: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile trip duration for each route.

    Trips are pre-aggregated by duration. Valid durations are whole seconds up to one day, so even
    the busiest route's window partition has at most 86,401 rows.
    """
    timestamped_trips = fact.filter(
        "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
    )
    duration_counts = timestamped_trips.groupBy(
        *ROUTE_KEY, col("trip_duration_minutes").alias("minutes")
    ).count()
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("minutes")
    window_counts = {
        name: F.sum("count").over(
            route_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name, frame_end in (
            ("so_far", Window.currentRow),
            ("trips", Window.unboundedFollowing),
        )
    }
    percentiles = (
        expr(
            f"double(min(minutes) FILTER (WHERE 100 * so_far >= {p} * trips)) AS minutes_p{p}"
        )
        for p in (50, 90)
    )
    return (
        duration_counts.withColumns(window_counts)
        .groupBy(*ROUTE_KEY, "trips")
        .agg(*percentiles)
    )
