"""Accounting reversals: records that cancel a trip by repeating it with a negative total.

Cleaning rejects the reversal but keeps the original trip. Both sides are aggregated by match key
before matching, which avoids a many-to-many join when keys are duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from tripstrata.dictionary import NEGATIVE_TOTAL
from tripstrata.functions.clock import month_label
from tripstrata.functions.measures import SUM_TYPE, sum_or_zero
from tripstrata.session import materialized

# Join key between a reversal and its original trip. Nulls never match.
MATCH_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "magnitude",
)


def with_match_key(trips: DataFrame) -> DataFrame:
    """Add ``magnitude``, the absolute total used in ``MATCH_KEY``, to standardized trips."""
    return trips.withColumn("magnitude", F.abs("total_amount"))


def match_reversals(audit: DataFrame) -> DataFrame:
    """Count rows rejected for a negative total per month, and how many match a positive row.

    The reversal keys are materialized first so that Spark has size statistics for them. If they are
    small enough to broadcast, only matching positive rows are shuffled; otherwise, one row per
    positive key is shuffled.
    """
    keyed_trips = with_match_key(audit)
    join_keys = list(MATCH_KEY)
    negative_trips = keyed_trips.filter(col("rejection_reason") == NEGATIVE_TOTAL)
    reversals = materialized(
        negative_trips.groupBy("source_period", *join_keys).count(), "reversals"
    )
    matched_keys = (
        keyed_trips.filter("total_amount > 0")
        .select(join_keys)
        .distinct()
        .join(reversals, join_keys, "left_semi")
    )
    return (
        reversals.join(
            matched_keys.withColumn("has_twin", lit(True)), join_keys, "left"
        )
        .withColumn("matched", expr("if(has_twin, count, 0)"))
        .groupBy("source_period")
        .agg(
            F.sum("count").alias("reversals"),
            F.sum("matched").alias("matched_reversals"),
            sum_or_zero(expr("-magnitude * matched")).alias("matched_amount"),
        )
    )


def compute_net_revenue(deduplicated_trips: DataFrame) -> DataFrame:
    """Compute Gold revenue per pickup month, before and after reversals.

    ``deduplicated_trips`` holds the audit rows with duplicate rank 1. Each reversal cancels at most
    one trip.
    """
    keyed_trips = with_match_key(deduplicated_trips).filter(
        "pickup_datetime IS NOT NULL"
    )
    counts_by_key = keyed_trips.groupBy(*MATCH_KEY).agg(
        expr("count_if(rejection_reason IS NULL) AS trips"),
        expr(
            "count_if(total_amount < 0 AND dropoff_datetime IS NOT NULL) AS reversals"
        ),
    )
    return (
        counts_by_key.filter("trips > 0")
        .withColumn("reversed", least("trips", "reversals"))
        .groupBy(month_label("pickup_datetime").alias("year_month"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("reversed").alias("reversed_trips"),
            sum_or_zero(expr("magnitude * trips")).alias("gross_revenue"),
            sum_or_zero(expr("magnitude * reversed")).alias("reversed_amount"),
        )
        .withColumn(
            "net_revenue", expr("gross_revenue - reversed_amount").cast(SUM_TYPE)
        )
    )
