"""Data profiling, validation and reconciliation queries with a ``(spark, folder)`` signature.

``folder`` is a warehouse root or an extract. Queries that compare RAW with a snapshot, a landing
file listing or load requests require an extract, since those tables only exist there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstrata import dictionary as d
from tripstrata.extract import Extract, open_tables
from tripstrata.functions import keys
from tripstrata.functions.clock import minutes_between, seconds_between
from tripstrata.layers import bronze, silver
from tripstrata.operators import clipping, compare, copies, profiling, rules, violations
from tripstrata.quality import (
    deliveries,
    offenders,
    orphans,
    reconcile,
    reversals,
    suite,
    verdicts,
)
from tripstrata.schemas import ROW_ID, TRIP_COLUMNS

CODE_LISTS = {
    "vendorid": d.VENDORS,
    "ratecodeid": d.RATE_CODES,
    "payment_type": d.PAYMENT_TYPES,
    "passenger_count": d.VALID_PASSENGER_COUNTS,
}
# Categorical raw columns, as opposed to measures.
CODE_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "request_source",
)
# Raw columns that Silver requires and cleaning cannot impute.
REQUIRED_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
)
# Raw columns that are null for upfront-priced trips.
OFTEN_NULL_COLUMNS = (
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
)


def _read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return open_tables(spark, folder).read("trips_raw")


def _read_extract_tables(
    spark: SparkSession, folder: str, *names: str
) -> list[DataFrame]:
    return [Extract(spark, folder).read(name) for name in names]


def standardize_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Apply Silver standardization to every RAW row, without validating or deduplicating."""
    standardized = silver.standardize(
        _read_raw(spark, folder).select(*TRIP_COLUMNS, *ROW_ID)
    )
    return standardized.selectExpr(*ROW_ID, f"* EXCEPT ({', '.join(ROW_ID)})")


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each RAW row's trip ID, that ID's row count, and a surrogate key of its code columns."""
    with_copy_counts = copies.count_copies(
        _read_raw(spark, folder), silver.TRIP_IDENTITY
    )
    code_key = keys.surrogate_key(CODE_COLUMNS).alias("code_key")
    return with_copy_counts.select(*ROW_ID, silver.trip_id(), "copies", code_key)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize RAW row counts and load timestamps per month."""
    return deliveries.load_summary(_read_raw(spark, folder))


def plan_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned outcome of each load request without running it."""
    return deliveries.plan_loads(
        *_read_extract_tables(
            spark, folder, "load_requests", "trips_raw", "landing_files"
        )
    )


def reconcile_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each published file's row count with its row count in RAW."""
    return deliveries.compare_source_counts(
        *_read_extract_tables(
            spark, folder, "trips_raw", "landing_files", "landing_trips"
        )
    )


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and unexpected columns in each published file."""
    return deliveries.detect_schema_drift(
        *_read_extract_tables(spark, folder, "landing_files", "landing_trips")
    )


def republished_file_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each published file against RAW to show what a reload would keep, remove and add."""
    return deliveries.diff_republished_files(
        *_read_extract_tables(
            spark, folder, "trips_raw", "landing_files", "landing_trips"
        )
    )


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that refreshing the snapshot from RAW would replace."""
    return compare.find_changed_files(
        *_read_extract_tables(spark, folder, "trips_raw", "trips_snapshot")
    )


def reconcile_raw_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Return files whose row counts differ between RAW and a Bronze table built from the snapshot."""
    raw, snapshot = _read_extract_tables(spark, folder, "trips_raw", "trips_snapshot")
    return reconcile.raw_against_bronze(raw, bronze.to_bronze(snapshot))


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, distinct files and distinct trips in each layer."""
    return reconcile.layer_counts(open_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return landing records with a null in a column that Silver requires."""
    records = Extract(spark, folder).read("landing_trips")
    return violations.find_null_values(
        records, ("file_name", "row_in_file"), REQUIRED_COLUMNS
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate row IDs in the snapshot."""
    return violations.find_duplicate_keys(
        Extract(spark, folder).read("trips_snapshot"), ROW_ID
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw values that are not in their accepted code lists, with occurrence counts."""
    domains = {**CODE_LISTS, "store_and_fwd_flag": d.VALID_FLAGS}
    return violations.find_unaccepted_values(_read_raw(spark, folder), domains)


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw trips whose codes have no match in the lookup tables."""
    return orphans.find_unmatched_codes(open_tables(spark, folder).read)


def check_business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that would violate the fact table's business rules if not filtered out in Silver."""
    return verdicts.find_implausible_trips(open_tables(spark, folder).assessed_trips())


def failed_check_rows(
    spark: SparkSession, folder: str, check: str | None = None
) -> DataFrame:
    """Return violations for all checks or one named check, e.g. ``unique(fact_trips.trip_key)``."""
    checks = [
        candidate for candidate in suite.CHECKS if check in (None, str(candidate))
    ]
    if not checks:
        raise ValueError(f"no such check: {check}")
    return offenders.find_violating_rows(open_tables(spark, folder), checks)


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips with no matching dimension row per foreign key, before and after cleaning."""
    return orphans.orphan_counts(open_tables(spark, folder).read)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls in every RAW trip column."""
    return profiling.null_profile(_read_raw(spark, folder), TRIP_COLUMNS)


def null_profile_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Profile RAW nulls by raw payment type, which shows that upfront pricing causes them."""
    return profiling.profile_nulls_by(
        _read_raw(spark, folder), "payment_type", OFTEN_NULL_COLUMNS
    )


def domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw codes and passenger counts against their accepted values."""
    domains = {**CODE_LISTS, "pulocationid": d.ZONES, "dolocationid": d.ZONES}
    return profiling.domain_profile(_read_raw(spark, folder), domains)


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts per file and column to detect drops or spikes in cardinality."""
    return profiling.profile_cardinality(
        _read_raw(spark, folder), "source_file", TRIP_COLUMNS
    )


def tail_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return upper percentiles and maxima of raw distance, total and minutes to help set thresholds."""
    measures = _read_raw(spark, folder).select(
        col("trip_distance").alias("distance"),
        col("total_amount").alias("total"),
        minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias(
            "minutes"
        ),
    )
    return profiling.tail_profile(
        measures, {"distance": 0.99, "total": 0.999, "minutes": 0.99}
    )


def clipped_outlier_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outlier limits by sigma clipping, for comparison with the fixed validity limits."""
    audit = open_tables(spark, folder).assessed_trips()
    measures = audit.select(
        col("trip_distance_miles").alias("miles"),
        col("total_amount").alias("total"),
        seconds_between("pickup_datetime", "dropoff_datetime").alias("seconds"),
    )
    return clipping.compute_sigma_clip_limits(measures, measures.columns)


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows failing each validity rule: in total, as their first failure and as their only one."""
    return rules.rule_overlap(
        open_tables(spark, folder).assessed_trips(), silver.validity_rules()
    )


def quality_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and share of each quality result across all months."""
    return verdicts.quality_totals(
        open_tables(spark, folder).read("silver_quality_summary")
    )


def rejection_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows by rejection reason and payment type."""
    return verdicts.count_rejections_by(open_tables(spark, folder).assessed_trips())


def anomaly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the anomalies that cleaning intentionally retains, by payment type."""
    return verdicts.profile_anomalies(open_tables(spark, folder).read("silver_trips"))


def vendor_quality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return data quality metrics per vendor and source month."""
    read = open_tables(spark, folder).read
    return verdicts.score_vendor_quality(read("silver_audit"), read("dim_vendor"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact duplicate groups, flagging valid trips dropped because a rejected row ranks first."""
    return verdicts.duplicate_groups(open_tables(spark, folder).read("bronze_trips"))


def match_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with a negative total that match a trip with a positive total."""
    return reversals.match_reversals(open_tables(spark, folder).assessed_trips())


def net_revenue_after_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly Gold revenue before and after reversals."""
    return reversals.compute_net_revenue(open_tables(spark, folder).leading_trips())
