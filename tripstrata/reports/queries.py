"""Report queries with a ``(spark, folder)`` signature, where ``folder`` is a warehouse or an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.extract import open_tables
from tripstrata.layers.gold import PICKUP_DATE, PICKUP_TIME
from tripstrata.operators.reshape import union_with_label
from tripstrata.reports import demand, occupancy, revenue, wide, zones


def _read_star_tables(
    spark: SparkSession, folder: str, *dimensions: str
) -> list[DataFrame]:
    tables = open_tables(spark, folder)
    return [tables.read(name) for name in ("fact_trips", *dimensions)]


def revenue_by_month_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip count and revenue per pickup month and payment type."""
    return revenue.revenue_by_month_payment(
        *_read_star_tables(spark, folder, "dim_date", "dim_payment_type")
    )


def payment_growth(
    spark: SparkSession,
    folder: str,
    base_month: str = "2025-01",
    later_month: str = "2026-07",
) -> DataFrame:
    """Return trip count growth per payment type between two months."""
    return revenue.payment_growth(
        revenue_by_month_payment(spark, folder), base_month, later_month
    )


def revenue_components_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up fares, tips, tolls, taxes and surcharges by year, quarter and vendor, with subtotals."""
    return revenue.components_rollup(*_read_star_tables(spark, folder, "dim_date"))


def demand_by_day_part(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip count, mean tip and mean total by day part and weekend flag."""
    return demand.demand_by_day_part(
        *_read_star_tables(spark, folder, "dim_date", "dim_time")
    )


def daily_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily trip count and revenue, with a moving average and the prior-year trip count."""
    return demand.daily_trend(*_read_star_tables(spark, folder, "dim_date"))


def calendar_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full date dimension with pickup count and revenue for each day."""
    fact, dim_date = _read_star_tables(spark, folder, "dim_date")
    return demand.activity_by_dimension(fact, PICKUP_DATE, dim_date)


def hour_of_day_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full time dimension with pickup count and revenue for each hour."""
    fact, dim_time = _read_star_tables(spark, folder, "dim_time")
    return demand.activity_by_dimension(fact, PICKUP_TIME, dim_time)


def trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return peak concurrent trips and total occupied time per hour."""
    return occupancy.trips_in_progress(*_read_star_tables(spark, folder))


def request_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly breakdown of trips by request source."""
    return demand.request_source_mix(*_read_star_tables(spark, folder))


def top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten busiest pickup zones by borough and name, and the five busiest by name alone."""
    star_tables = _read_star_tables(spark, folder, "dim_zone")
    rankings = {
        "borough_zone": zones.top_pickup_zones(
            *star_tables, by=["borough", "zone_name"], k=10
        ),
        "zone_name": zones.top_pickup_zones(*star_tables, by=["zone_name"], k=5),
    }
    return union_with_label("ranking", rankings)


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the origin-destination matrix between boroughs."""
    return zones.borough_flows(*_read_star_tables(spark, folder, "dim_zone"))


def airport_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize monthly trips from and to each airport."""
    return zones.airport_traffic(*_read_star_tables(spark, folder, "dim_zone"))


def rush_hour_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return average speed during and outside rush hour, by borough and weekend flag."""
    return zones.rush_hour_speed(
        *_read_star_tables(spark, folder, "dim_zone", "dim_time")
    )


def route_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and 90th percentile trip duration for each pickup and dropoff zone pair."""
    return zones.route_durations(*_read_star_tables(spark, folder))


def star_wide_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips denormalized with the labels of all their dimensions."""
    return wide.denormalize_trips(open_tables(spark, folder, wide=True).read)
