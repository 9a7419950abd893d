"""Model entry points that take ``(spark, folder)``, where ``folder`` is a warehouse or an extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstrata.extract import open_tables
from tripstrata.models.duration import fit_duration
from tripstrata.models.flow_rank import rank_zones
from tripstrata.models.forecast import forecast_month
from tripstrata.models.tariff import fit_tariffs
from tripstrata.models.zone_clusters import cluster_zones


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by PageRank over trip flows."""
    return rank_zones(open_tables(spark, folder).read("fact_trips"))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand, e.g. office, residential, nightlife."""
    return cluster_zones(open_tables(spark, folder).read("fact_trips"))


def tariff_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's base fare and per-mile and per-minute rates from metered trips."""
    return fit_tariffs(open_tables(spark, folder).read("fact_trips"))


def trip_duration_model(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 6, 1)
) -> DataFrame:
    """Train on trips before ``cutoff`` and predict the duration of trips on or after it."""
    fact = (
        open_tables(spark, folder)
        .read("fact_trips")
        .filter("trip_duration_minutes IS NOT NULL")
    )
    is_train = col("pickup_datetime").cast("date") < cutoff
    model = fit_duration(fact.filter(is_train))
    return fact.filter(~is_train).select(
        "trip_key",
        "pickup_datetime",
        "pickup_location_id",
        "dropoff_location_id",
        "trip_distance_miles",
        "trip_duration_minutes",
        model.predicted_minutes().alias("predicted_minutes"),
    )


def demand_forecast(
    spark: SparkSession, folder: str, month: date = date(2026, 7, 1)
) -> DataFrame:
    """Forecast hourly pickups per borough for ``month`` from earlier trips."""
    read_table = open_tables(spark, folder).read
    return forecast_month(read_table("fact_trips"), read_table("dim_zone"), month)
