"""Forecast a month of hourly pickups per borough from a weekly profile and a seasonal factor."""

from __future__ import annotations

import calendar
from collections import Counter
from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tripstrata.functions.clock import timestamp_at_hour
from tripstrata.layers.gold import PICKUP_ZONE
from tripstrata.operators.star import join_dimension
from tripstrata.session import materialized

DAYS_IN_52_WEEKS = 364
# Minimum number of days needed to estimate seasonality or trend.
MIN_DAYS = 14


def count_hourly_pickups(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Count ``trips`` by ``borough``, ``day`` and ``hour``. Hours without trips are omitted."""
    time_cols = expr("date(pickup_datetime) AS day"), col("pickup_time_key").alias(
        "hour"
    )
    with_borough = join_dimension(
        fact, PICKUP_ZONE, dim_zone.filter("borough IS NOT NULL"), ["borough"]
    )
    valid_trips = with_borough.filter("pickup_datetime IS NOT NULL")
    return valid_trips.groupBy("borough", *time_cols).agg(count("*").alias("trips"))


def forecast_month(fact: DataFrame, dim_zone: DataFrame, month: date) -> DataFrame:
    """Forecast every hour of ``month`` for each borough, using only trips before that month.

    The result has ``forecast_trips``, ``actual_trips`` (where available in Gold) and the flat hourly
    mean ``baseline_trips``. A date without any trips is treated as missing data, not zero demand.
    """
    start = month.replace(day=1)
    hours = 24 * calendar.monthrange(start.year, start.month)[1]
    pickups = materialized(count_hourly_pickups(fact, dim_zone), "hourly-pickups")
    history = pickups.filter(col("day") < start)

    daily_trips = dict(history.groupBy("day").sum("trips").collect())
    weekday_counts = Counter(day.weekday() for day in daily_trips)
    observed_days = lit([weekday_counts[weekday] for weekday in range(7)])[
        col("weekday")
    ]
    total_days = max(len(daily_trips), 1)

    # Smooth with one pseudo-observation at the hour's overall mean to handle rare and unseen weekdays.
    hourly_mean = (
        F.sum("trips").over(Window.partitionBy("borough", "hour")) / total_days
    )
    smoothed_mean = (col("trips") + hourly_mean) / (observed_days + 1)
    estimates = {
        "baseline_trips": F.sum("trips").over(Window.partitionBy("borough"))
        / (24 * total_days),
        "forecast_trips": smoothed_mean * estimate_seasonal_factor(daily_trips, start),
    }
    first_offset = f"pmod(weekday - {start.weekday()}, 7) * 24 + hour"
    return (
        _build_weekly_profile(history)
        .withColumns(estimates)
        .withColumn(
            "offset", expr(f"explode(sequence({first_offset}, {hours - 1}, 7 * 24))")
        )
        .withColumn("day", expr(f"date_add(DATE '{start}', int(offset DIV 24))"))
        .join(
            pickups.withColumnRenamed("trips", "actual"),
            ["borough", "day", "hour"],
            "left",
        )
        .select(
            "borough",
            timestamp_at_hour("day", "hour").alias("pickup_hour"),
            expr("coalesce(actual, 0) AS actual_trips"),
            *estimates,
        )
    )


def estimate_seasonal_factor(daily_trips: Mapping[date, int], month: date) -> float:
    """Estimate daily demand in ``month`` relative to the historical median; 1 if data is insufficient.

    The estimate is the same month of the previous year times year-over-year growth. Both use medians
    to be robust to holidays and one-off spikes.
    """
    last_year = [
        n
        for day, n in daily_trips.items()
        if (day.year + 1, day.month) == (month.year, month.month)
    ]
    if len(last_year) < MIN_DAYS:
        return 1.0
    lagged = {day.toordinal() + DAYS_IN_52_WEEKS: n for day, n in daily_trips.items()}
    ratios = [
        n / lagged[day.toordinal()]
        for day, n in daily_trips.items()
        if day.toordinal() in lagged
    ]
    growth = median(ratios) if len(ratios) >= MIN_DAYS else 1.0
    return growth * median(last_year) / median(daily_trips.values())


def _build_weekly_profile(history: DataFrame) -> DataFrame:
    """Sum ``trips`` per borough for all 168 hours of the week, filling missing hours with 0."""
    by_hour_of_week = history.groupBy(
        "borough", F.weekday("day").alias("weekday"), "hour"
    )
    return (
        history.select("borough")
        .distinct()
        .selectExpr("borough", "explode(sequence(0, 7 * 24 - 1)) AS slot")
        .selectExpr("borough", "int(slot DIV 24) AS weekday", "pmod(slot, 24) AS hour")
        .join(
            by_hour_of_week.agg(F.sum("trips").alias("trips")),
            ["borough", "weekday", "hour"],
            "left",
        )
        .fillna(0, ["trips"])
    )
