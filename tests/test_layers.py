"""Tests for audit results and dimensions on boundary cases, with hard-coded expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.support import make_raw_rows, month_file_path, make_raw_df, make_trip
from tripstrata import dictionary as d
from tripstrata.layers import gold, silver
from tripstrata.layers.bronze import to_bronze


def build_audit(spark, rows):
    return silver.audit_trips(to_bronze(make_raw_df(spark, rows)))


def test_rejection_reason_is_first_violated_rule(spark):
    cases = [
        (make_trip("2025-06-30 23:59:59", seconds=-1), d.OUTSIDE_PERIOD),
        (make_trip("2024-07-10 12:00"), d.OUTSIDE_PERIOD),
        (make_trip("2025-07-31 23:55"), None),
        (make_trip(seconds=0, total_amount=-5.0), d.NON_POSITIVE_DURATION),
        (make_trip("2025-07-10 12:00:00.1", seconds=0.8), None),
        (make_trip(seconds=86_400.9), None),
        (make_trip(seconds=86_449), d.DURATION_OVER_24H),
        (make_trip(total_amount=-0.004), None),
        (make_trip(total_amount=-0.005), d.NEGATIVE_TOTAL),
        (make_trip(total_amount=1000.004, trip_distance=500.004), None),
        (make_trip(total_amount=1000.005, trip_distance=900.0), d.EXTREME_TOTAL),
        (make_trip(trip_distance=500.005), d.EXTREME_DISTANCE),
        (make_trip(None, total_amount=None, trip_distance=None), None),
        (make_trip(trip_distance=0.0, fare_amount=-3.0), None),
    ]
    audit_df = build_audit(
        spark, make_raw_rows("2025-07", [record for record, _ in cases])
    )
    reasons = [
        row.rejection_reason for row in audit_df.orderBy("source_row_number").collect()
    ]
    assert reasons == [reason for _, reason in cases]


def test_rejected_duplicate_from_later_load_supersedes_valid_record(spark):
    audit_df = build_audit(
        spark,
        make_raw_rows("2025-07", [make_trip()])
        + make_raw_rows("2025-08", [make_trip()], hours_later=1),
    )
    summary = {
        row.quality_result: row.row_count
        for row in silver.quality_summary(audit_df).collect()
    }
    assert summary == {d.OUTSIDE_PERIOD: 1, d.EXACT_DUPLICATE: 1}
    assert silver.valid_trips(audit_df).isEmpty()


def test_deduplication_breaks_load_time_ties_by_descending_path(spark):
    audit_df = build_audit(
        spark,
        make_raw_rows("2025-06", [make_trip()])
        + make_raw_rows("2025-07", [make_trip()]),
    )
    assert silver.valid_trips(audit_df).first().source_file == month_file_path(
        "2025-07"
    )


def test_near_duplicates_get_distinct_trip_ids(spark):
    records = [
        make_trip(),
        make_trip(store_and_fwd_flag="n"),
        make_trip(tip_amount=2.001),
        make_trip(seconds=600.000001),
    ]
    trips_df = silver.valid_trips(build_audit(spark, make_raw_rows("2025-07", records)))
    assert trips_df.select("trip_id").distinct().count() == len(records)


def test_rows_with_same_trip_id_are_ranked_as_duplicates(spark):
    records = [
        make_trip(),
        make_trip(tolls_amount=-0.0),
        make_trip(request_source="_null_"),
    ]
    audit_rows = build_audit(spark, make_raw_rows("2025-07", records)).collect()
    assert len({row.trip_id for row in audit_rows}) == 1
    assert sorted(row.duplicate_rank for row in audit_rows) == [1, 2, 3]


def test_trip_spanning_midnight_has_date_keys_for_both_days(spark):
    audit_df = build_audit(
        spark, make_raw_rows("2025-07", [make_trip("2025-07-31 23:55", seconds=601)])
    )
    fact_row = gold.fact_trips(silver.valid_trips(audit_df)).first()
    assert fact_row[1:5] == (20250731, 23, 20250801, 0)
    assert fact_row.trip_duration_minutes == Decimal("10.02")


def test_dim_date_covers_requested_range_with_calendar_years_and_iso_weeks(spark):
    dates_df = gold.dim_date(spark, date(2024, 1, 1), date(2029, 6, 22))
    assert dates_df.count() == 2_000
    date_row = (
        dates_df.filter("date_key = 20251229").drop("date_key", "full_date").first()
    )
    assert tuple(date_row) == (
        2025,
        4,
        12,
        "Diciembre",
        "2025-12",
        29,
        1,
        "Lunes",
        1,
        False,
    )


def test_dim_time_rush_hour_overlaps_night_day_part(spark):
    hours_df = (
        gold.dim_time(spark)
        .filter("time_key BETWEEN 18 AND 20")
        .drop("time_key", "hour_of_day")
    )
    assert list(map(tuple, hours_df.collect())) == [
        ("18:00-18:59", "Tarde", True),
        ("19:00-19:59", "Noche", True),
        ("20:00-20:59", "Noche", False),
    ]
