"""Report tests on small synthetic datasets with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.odd_rows import write_edge_case_extract
from tests.support import make_raw_rows, month_file_path, make_trip
from tripstrata.catalog import REPORTS
from tripstrata.extract import Extract

JULY = date(2025, 7, 1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, raw: list[dict], columns: str = "*") -> list[tuple]:
        result = REPORTS[name](spark, write_edge_case_extract(tmp_path, raw))
        return sorted(map(tuple, result.select(columns.split()).collect()), key=str)

    return run_report


def test_reversal_with_multiple_matches_cancels_one_trip(report):
    three_trips = [make_trip(tip_amount=tip) for tip in (1.0, 2.0, 3.0)]
    duplicate_reversals = [make_trip(total_amount=-20.0)] * 2
    one_trip = [make_trip("2025-07-11 12:00", total_amount=7.5)]
    two_reversals = [
        make_trip("2025-07-11 12:00", total_amount=-7.5, tip_amount=tip)
        for tip in (1.0, 2.0)
    ]
    unmatched_reversal = [make_trip(total_amount=-10.0)]
    raw = make_raw_rows(
        "2025-07",
        three_trips
        + duplicate_reversals
        + one_trip
        + two_reversals
        + unmatched_reversal,
    )
    assert report("net_revenue_after_reversals", raw) == [
        ("2025-07", 4, 2, 67.5, 27.5, 40)
    ]
    assert report("match_reversals", raw) == [(JULY, 5, 4, -55)]


def test_top_zones_group_by_name_and_rank_null_names_last_on_ties(report):
    zones_and_miles = [(10, 1.0), (11, 1.01), (12, None), (30, 3.0), (41, 4.0)]
    raw = make_raw_rows(
        "2025-07",
        [
            make_trip(pulocationid=zone, trip_distance=miles)
            for zone, miles in zones_and_miles
        ],
    )
    assert report(
        "top_pickup_zones", raw, "ranking place borough zone_name trips mean_miles"
    ) == [
        ("borough_zone", 1, "North", "Mill Lane", 2, Decimal("1.01")),
        ("borough_zone", 2, "North", "Velmora Airport", 1, 3),
        ("borough_zone", 3, "North", None, 1, 4),
        ("borough_zone", 4, "Süd", "Mill Lane", 1, None),
        ("zone_name", 1, None, "Mill Lane", 3, Decimal("1.01")),
        ("zone_name", 2, None, "Velmora Airport", 1, 3),
        ("zone_name", 3, None, None, 1, 4),
    ]


def test_trip_between_two_airports_counts_at_both(report):
    inter_airport_trip = make_trip(
        pulocationid=30,
        dolocationid=31,
        ratecodeid=2,
        airport_fee=1.75,
        total_amount=70.0,
    )
    raw = make_raw_rows(
        "2025-07",
        [
            inter_airport_trip,
            make_trip(seconds=1200, pulocationid=30),
            make_trip(pulocationid=32),
        ],
    )
    assert report("airport_traffic", raw) == [
        (30, "from", "2025-07", "Velmora Airport", 2, 1, 1.75, 90, 15),
        (31, "to", "2025-07", "Quillon Airport", 1, 1, 1.75, 70, 10),
    ]


def test_rollup_subtotals_sum_to_parent_level(report):
    raw = make_raw_rows(
        "2025-07",
        [make_trip(), make_trip(vendorid=9, payment_type=3, total_amount=5.0)],
    )
    raw += make_raw_rows("2025-10", [make_trip("2025-10-01 00:00", total_amount=1.0)])
    raw += make_raw_rows("2026-01", [make_trip("2026-01-01 00:00", total_amount=None)])
    raw += make_raw_rows("2027-01", [make_trip("2027-01-01 00:00")])
    columns = "rollup_level pickup_year pickup_quarter vendor_id trips paid_trips total_amount"
    assert report("revenue_components_rollup", raw, columns) == [
        ("all", None, None, None, 4, 3, 26),
        ("quarter", 2025, 3, None, 2, 1, 25),
        ("quarter", 2025, 4, None, 1, 1, 1),
        ("quarter", 2026, 1, None, 1, 1, None),
        ("vendor", 2025, 3, -1, 1, 0, 5),
        ("vendor", 2025, 3, 1, 1, 1, 20),
        ("vendor", 2025, 4, 1, 1, 1, 1),
        ("vendor", 2026, 1, 1, 1, 1, None),
        ("year", 2025, None, None, 3, 2, 26),
        ("year", 2026, None, None, 1, 1, None),
    ]


def test_late_rejected_duplicate_supersedes_valid_trip(report):
    raw = make_raw_rows(
        "2025-07",
        [
            make_trip(),
            make_trip(),
            make_trip(tip_amount=3.0),
            make_trip("2025-08-01 00:00"),
        ],
    )
    raw += make_raw_rows("2025-08", [make_trip()], hours_later=1)
    assert report("duplicate_groups", raw) == [
        (month_file_path("2025-08"), 1, "PICKUP_FUERA_DEL_PERIODO", 3, 2, True)
    ]
    assert report("vendor_quality_by_month", raw) == [
        (JULY, 1, "Meters, Ltd.", 4, 1, 1, 2, 0, 1, 25.0),
        (date(2025, 8, 1), 1, "Meters, Ltd.", 1, 0, 1, 0, 1, 0, 100.0),
    ]


def test_reports_republished_file_diff_and_schema_drift(report):
    march_file = "yellow_tripdata_2025-03.parquet"
    raw = make_raw_rows(
        "2025-03", [make_trip("2025-03-09 02:30"), make_trip("2025-03-09 02:31")]
    )
    assert (march_file, 1, 1, 2) in report("republished_file_diff", raw)
    drift = report("schema_drift_report", raw)
    assert [
        row[1:] for row in drift if "2026-08" in row[0] and row[2] != "matched"
    ] == [
        ("ride_pass_credit", "undeclared", "Ride_Pass_Credit", 1),
        ("unheard_of", "undeclared", "Unheard_Of", 0),
        ("vendorid", "missing", None, 0),
    ]


def test_trip_overlap_excludes_dropoff_time(report):
    intervals = [
        ("12:50", 1200),
        ("12:55", 300),
        ("13:00", 300),
        ("13:10", 60),
        ("15:00:00.1", 0.5),
    ]
    raw = make_raw_rows(
        "2025-07",
        [make_trip(f"2025-07-10 {start}", seconds) for start, seconds in intervals],
    )
    assert report("trips_in_progress", raw) == [
        (datetime(2025, 7, 10, 12), 2, 2, datetime(2025, 7, 10, 12, 55), 900),
        (datetime(2025, 7, 10, 13), 3, 2, datetime(2025, 7, 10, 13, 0), 960),
    ]


def test_rows_with_delimiter_collision_share_surrogate_key(spark, report, tmp_path):
    columns = list(make_trip())
    middle_columns = columns[columns.index("store_and_fwd_flag") + 1 : -1]
    nulls = dict.fromkeys(middle_columns)
    serialized_nulls = "|_null_" * len(middle_columns) + "|"
    trips = [
        make_trip(
            **nulls, store_and_fwd_flag=f"a{serialized_nulls}b", request_source="c"
        ),
        make_trip(
            **nulls, store_and_fwd_flag="a", request_source=f"b{serialized_nulls}c"
        ),
        make_trip(**nulls, store_and_fwd_flag="a|b", request_source="c"),
    ]
    keys = report(
        "surrogate_key",
        make_raw_rows("2025-07", trips),
        "source_row_number copies trip_id",
    )
    assert [key[1] for key in keys] == [2, 2, 1] and keys[0][2] == keys[1][2] != keys[
        2
    ][2]
    audit = Extract(spark, str(tmp_path)).read("silver_audit")
    assert dict(audit.select("source_row_number", "duplicate_rank").collect()) == {
        1: 1,
        2: 2,
        3: 1,
    }
