"""Trip demand reports by time period and request source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lag

from tripstrata.dictionary import UPFRONT_PAYMENT_TYPE
from tripstrata.functions.measures import (
    partial_mean_aggregates,
    percent,
    rounded_mean,
    sum_or_zero,
)
from tripstrata.layers.gold import PICKUP_DATE, PICKUP_TIME
from tripstrata.operators.star import DimensionRole, join_dimension

# Offset to the same weekday one year earlier.
DAYS_IN_52_WEEKS = 364


def demand_by_day_part(
    fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Return trip count, mean tip and mean total by day part and weekend flag."""
    hourly = fact.groupBy("pickup_date_key", "pickup_time_key").agg(
        count("*").alias("trips"),
        *partial_mean_aggregates("tip_amount", "total_amount"),
    )
    hourly = join_dimension(hourly, PICKUP_DATE, dim_date, ["is_weekend"])
    hourly = join_dimension(hourly, PICKUP_TIME, dim_time, ["day_part"])
    return (
        hourly.groupBy("day_part", "is_weekend")
        .agg(
            F.sum("trips").alias("trips"),
            rounded_mean("tip_amount", 12, 2).alias("mean_tip"),
            rounded_mean("total_amount", 12, 2).alias("mean_total"),
        )
        .orderBy("day_part", "is_weekend")
    )


def activity_by_dimension(
    fact: DataFrame, role: DimensionRole, dimension: DataFrame
) -> DataFrame:
    """Add ``trips`` and ``revenue`` to every dimension row, defaulting to 0 for rows without trips."""
    totals_by_key = fact.groupBy(col(role.foreign_key).alias(role.key)).agg(
        count("*").alias("trips"), sum_or_zero("total_amount").alias("revenue")
    )
    return dimension.join(totals_by_key, role.key, "left").fillna(
        0, ["trips", "revenue"]
    )


def daily_trend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return a gap-filled daily series with a 7-day moving average and the prior-year trip count.

    Days in a missing month are zero-filled. The window runs over one row per calendar day, not per trip.
    """
    date_window = Window.orderBy("full_date")
    return activity_by_dimension(fact, PICKUP_DATE, dim_date).select(
        "full_date",
        "trips",
        "revenue",
        avg("trips").over(date_window.rowsBetween(-6, 0)).alias("mean_trips_7d"),
        lag("trips", DAYS_IN_52_WEEKS).over(date_window).alias("trips_year_before"),
    )


def request_source_mix(fact: DataFrame) -> DataFrame:
    """Return each request source's trip count and share of monthly trips."""
    is_upfront = col("payment_type_id").eqNullSafe(UPFRONT_PAYMENT_TYPE)
    source_counts = fact.groupBy("source_period", "request_source").agg(
        count_if(is_upfront).alias("upfront_trips"),
        count_if(~is_upfront).alias("other_trips"),
    )
    # request_source is free text, so a month may have too many values for one window partition.
    # Join the monthly totals back instead. Both branches use both counts, so Spark reuses the
    # exchange and shuffles the trips only once.
    source_counts = source_counts.withColumn(
        "trips", expr("upfront_trips + other_trips")
    )
    monthly_totals = source_counts.groupBy(col("source_period").alias("month")).agg(
        F.sum("trips").alias("total")
    )
    return source_counts.join(monthly_totals, expr("source_period <=> month")).select(
        "source_period",
        "request_source",
        "trips",
        "upfront_trips",
        percent(col("trips"), col("total")).alias("share_pct"),
    )
