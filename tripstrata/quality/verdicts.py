"""Reports on cleaning results: rejections, duplicates, retained anomalies and vendor data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    max_by,
    struct,
)

from tripstrata import dictionary as d
from tripstrata.functions.clock import duration_minutes, month_start
from tripstrata.functions.measures import percent
from tripstrata.layers.bronze import restore_lineage_names
from tripstrata.layers.silver import (
    CHARGE_COLUMNS,
    TRIP_IDENTITY,
    validate_trips,
    audit_status,
)
from tripstrata.operators.copies import (
    FINGERPRINT_COLUMNS,
    DedupSpec,
    count_copies,
    dedup_priority,
    with_fingerprint,
)
from tripstrata.quality.suite import IMPLAUSIBLE_TRIP
from tripstrata.schemas import ROW_ID


def quality_totals(summary: DataFrame) -> DataFrame:
    """Compute row counts and shares of the eight quality results across all months, largest first."""
    totals = summary.groupBy("quality_result").agg(
        F.sum("row_count").alias("row_count")
    )
    share = percent(col("row_count"), F.sum("row_count").over(Window.partitionBy()))
    return totals.withColumn("share_pct", share).orderBy(
        desc("row_count"), "quality_result"
    )


def count_rejections_by(audit: DataFrame, by: str = "payment_type_id") -> DataFrame:
    """Count rejected rows by rejection reason and a categorical column to trace their source."""
    rejected = audit.filter("rejection_reason IS NOT NULL")
    counts = rejected.groupBy("rejection_reason", by).agg(
        F.count("*").alias("row_count")
    )
    reason_total = F.sum("row_count").over(Window.partitionBy("rejection_reason"))
    return counts.withColumn("share_pct", percent(col("row_count"), reason_total))


def profile_anomalies(silver: DataFrame) -> DataFrame:
    """Count the three anomaly types that cleaning intentionally retains, by payment type."""
    charges_sum_sql = " + ".join(f"coalesce({column}, 0)" for column in CHARGE_COLUMNS)
    return silver.groupBy("payment_type_id").agg(
        expr("count(*) AS trips"),
        expr("count_if(trip_distance_miles = 0) AS zero_distance"),
        expr("count_if(fare_amount < 0 AND total_amount >= 0) AS negative_fare"),
        expr(f"count_if(total_amount != {charges_sum_sql}) AS total_mismatch"),
    )


def score_vendor_quality(audit: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Count valid, rejected, duplicate, late-arriving and early rows per vendor and source month."""
    pickup_month = month_start("pickup_datetime")
    counts = {
        "row_count": F.count("*"),
        "valid_rows": count_if(audit_status() == d.VALID),
        "rejected_rows": F.count("rejection_reason"),
        "repeated_rows": count_if(audit_status() == d.EXACT_DUPLICATE),
        "late_rows": count_if(pickup_month < col("source_period")),
        "early_rows": count_if(pickup_month > col("source_period")),
    }
    rejected_pct = percent(col("rejected_rows"), col("row_count")).alias("rejected_pct")
    return (
        audit.groupBy("source_period", "vendor_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(dim_vendor, "vendor_id", "left")
        .select("source_period", "vendor_id", "vendor_name", *counts, rejected_pct)
    )


def duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Return one row per group of exact duplicates, identified by its top-ranked row.

    ``is_lost`` flags a valid trip that is missing from Silver because a rejected duplicate ranks first.
    Trips are grouped by fingerprint, so only fingerprints, lineage and validated columns are shuffled.
    """
    keyed_trips = with_fingerprint(restore_lineage_names(bronze), TRIP_IDENTITY)
    keyed_trips = keyed_trips.withColumn("trip", struct(*FINGERPRINT_COLUMNS)).drop(
        *FINGERPRINT_COLUMNS
    )
    duplicates = validate_trips(
        count_copies(keyed_trips, DedupSpec(["trip"], TRIP_IDENTITY.anchor)).filter(
            "copies > 1"
        )
    )
    groups = duplicates.groupBy("trip").agg(
        max_by(struct(*ROW_ID, "rejection_reason"), dedup_priority()).alias("first"),
        F.count("*").alias("copies"),
        count_distinct("source_file").alias("files"),
        expr("bool_or(rejection_reason IS NULL) AS has_sound_copy"),
    )
    is_lost = "first.rejection_reason IS NOT NULL AND has_sound_copy AS is_lost"
    return groups.selectExpr("first.*", "copies", "files", is_lost)


def find_implausible_trips(audit: DataFrame) -> DataFrame:
    """Return audit rows that would violate the fact table's limits if not filtered out in Silver."""
    # Rejected trips can span years, so their duration needs higher precision than in the fact table.
    minutes = duration_minutes("pickup_datetime", "dropoff_datetime", precision=12)
    measures = audit.select(
        *ROW_ID,
        col("trip_id").alias("trip_key"),
        minutes.alias("trip_duration_minutes"),
        "total_amount",
        "trip_distance_miles",
        "passenger_count",
    )
    return measures.filter(IMPLAUSIBLE_TRIP)
