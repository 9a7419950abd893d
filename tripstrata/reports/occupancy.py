"""Cab occupancy, measured as concurrent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tripstrata.functions.clock import hour_start, seconds_between

SECONDS_PER_HOUR = 3_600


def trips_in_progress(fact: DataFrame) -> DataFrame:
    """Return active trips, peak concurrency, peak time and occupied seconds per clock hour.

    Each trip is the half-open interval [pickup, dropoff) in whole seconds. Intervals are split at hour
    boundaries so that a sweep line can process each hour independently. Start and end events are
    pre-aggregated per second, so a window partition has at most 3,601 rows regardless of trip volume.
    """
    intervals = fact.withColumn("first_hour", hour_start("pickup_datetime")).select(
        "first_hour",
        seconds_between("first_hour", "pickup_datetime").alias("begins"),
        seconds_between("first_hour", "dropoff_datetime").alias("ends"),
    )
    offset_seconds = expr(f"explode(sequence(0L, ends - 1, {SECONDS_PER_HOUR}))")
    hourly_segments = intervals.filter("ends > begins").withColumn(
        "shift", offset_seconds
    )
    events = hourly_segments.selectExpr(
        "first_hour + shift * INTERVAL '1' SECOND AS hour_start",
        f"stack(2, greatest(begins - shift, 0), 1, least(ends - shift, {SECONDS_PER_HOUR}), -1) AS (second, change)",
    )
    deltas_by_second = events.groupBy("hour_start", "second").agg(
        F.sum("change").alias("change"), count_if(col("change") > 0).alias("entering")
    )
    concurrent_trips = F.sum("change").over(
        Window.partitionBy("hour_start").orderBy("second")
    )
    return (
        deltas_by_second.withColumn("level", concurrent_trips)
        .groupBy("hour_start")
        .agg(
            expr("sum(entering) AS active_trips"),
            expr("max(level) AS peak_trips"),
            expr(
                "hour_start + max_by(second, (level, -second)) * INTERVAL '1' SECOND AS peak_at"
            ),
            expr("-sum(change * second) AS busy_seconds"),
        )
    )
