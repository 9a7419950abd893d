"""Gold layer: a star schema with one fact table and six dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    day,
    expr,
    format_string,
    hour,
    month,
    quarter,
    weekofyear,
    year,
)

from tripstrata import dictionary as d
from tripstrata.functions.clock import date_key, duration_minutes, month_label
from tripstrata.functions.predicates import in_domain_sql, literal
from tripstrata.operators.star import DimensionRole, with_unknown_member

PICKUP_DATE = DimensionRole("pickup_date_key", "dim_date", "date_key")
PICKUP_TIME = DimensionRole("pickup_time_key", "dim_time", "time_key")
PICKUP_ZONE = DimensionRole("pickup_location_id", "dim_zone", "location_id")
DROPOFF_DATE = DimensionRole("dropoff_date_key", "dim_date", "date_key")
DROPOFF_TIME = DimensionRole("dropoff_time_key", "dim_time", "time_key")
DROPOFF_ZONE = DimensionRole("dropoff_location_id", "dim_zone", "location_id")
VENDOR = DimensionRole("vendor_id", "dim_vendor", "vendor_id")
RATE_CODE = DimensionRole("rate_code_id", "dim_rate_code", "rate_code_id")
PAYMENT_TYPE = DimensionRole("payment_type_id", "dim_payment_type", "payment_type_id")
ROLES = (
    PICKUP_DATE,
    PICKUP_TIME,
    PICKUP_ZONE,
    DROPOFF_DATE,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    VENDOR,
    RATE_CODE,
    PAYMENT_TYPE,
)


def calendar_keys(pickup_col: str, dropoff_col: str) -> list[Column]:
    """Return the date and time dimension keys for pickup and dropoff."""
    return [
        date_key(pickup_col).alias(PICKUP_DATE.foreign_key),
        hour(pickup_col).alias(PICKUP_TIME.foreign_key),
        date_key(dropoff_col).alias(DROPOFF_DATE.foreign_key),
        hour(dropoff_col).alias(DROPOFF_TIME.foreign_key),
    ]


def fact_trips(silver_df: DataFrame) -> DataFrame:
    """Build one fact row per Silver trip. All keys are natural or derived, so no joins are needed."""
    timestamp_cols = ("pickup_datetime", "dropoff_datetime")
    return silver_df.select(
        col("trip_id").alias("trip_key"),
        *calendar_keys(*timestamp_cols),
        "*",
        duration_minutes(*timestamp_cols).alias("trip_duration_minutes"),
    ).drop("trip_id", "source_file", "loaded_at")


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` inclusive. Weekdays and weeks follow ISO 8601."""
    offsets_df = spark.range((end - start).days + 1, numPartitions=1)
    dates_df = offsets_df.selectExpr(f"date_add(DATE '{start}', int(id)) AS full_date")
    return dates_df.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        month("full_date").alias("month"),
        _label_at("month(full_date) - 1", d.MONTH_NAMES).alias("month_name"),
        month_label("full_date").alias("year_month"),
        day("full_date").alias("day_of_month"),
        expr("weekday(full_date) + 1 AS day_of_week"),
        _label_at("weekday(full_date)", d.DAY_NAMES).alias("day_name"),
        weekofyear("full_date").alias("iso_week"),
        expr("weekday(full_date) >= 5 AS is_weekend"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build one row per hour of the day. The rush-hour window applies to every day of the week."""
    day_parts = [part for part, hours in d.DAY_PARTS.items() for _ in hours]
    hours_df = spark.range(24, numPartitions=1).selectExpr("int(id) AS time_key")
    return hours_df.select(
        "time_key",
        col("time_key").alias("hour_of_day"),
        format_string("%1$02d:00-%1$02d:59", "time_key").alias("hour_label"),
        _label_at("time_key", day_parts).alias("day_part"),
        expr(in_domain_sql("time_key", d.RUSH_HOURS)).alias("is_rush_hour_window"),
    )


def dim_zone(lookup_df: DataFrame, airport_names: Sequence[str]) -> DataFrame:
    """Build the zone dimension, flagging airports by exact name and unknown zones by ID."""
    flags = {
        "is_airport": col("zone_name").isin(*airport_names),
        "is_unknown_zone": col("location_id").isin(*d.UNKNOWN_ZONE_IDS),
    }
    return lookup_df.withColumnRenamed("locationid", "location_id").withColumns(flags)


def dim_vendor(lookup_df: DataFrame) -> DataFrame:
    """Build the vendor dimension, adding the unknown member that only the vendor lookup lacks."""
    return with_unknown_member(
        lookup_df, vendor_id=d.UNKNOWN_VENDOR, vendor_name=d.UNKNOWN_VENDOR_NAME
    )


def dim_rate_code(lookup_df: DataFrame) -> DataFrame:
    """Build the rate code dimension, flagging airport rates."""
    is_airport_rate = col("rate_code_id").isin(*d.AIRPORT_RATE_CODES)
    return lookup_df.withColumn("is_airport_rate", is_airport_rate)


def dim_payment_type(lookup_df: DataFrame) -> DataFrame:
    """Build the payment type dimension, flagging the types that indicate a paid trip."""
    is_paid_trip = col("payment_type_id").isin(*d.PAID_PAYMENT_TYPES)
    return lookup_df.withColumn("is_paid_trip", is_paid_trip)


def _label_at(index: str, labels: Sequence[str]) -> Column:
    return expr(f"array({', '.join(map(literal, labels))})[{index}]")
