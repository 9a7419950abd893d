"""Tests that jobs shuffle no more trip data than necessary."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.support import cost_of, make_raw_rows, generate_trips, make_raw_df, make_trip
from tripstrata.extract import Extract
from tripstrata.operators.checks import NotNull
from tripstrata.plans import fact_merge
from tripstrata.plans.build import build
from tripstrata.plans.rule_change import rebuild_with_rules
from tripstrata.quality.offenders import find_violating_rows
from tripstrata.reports.queries import star_wide_trips
from tripstrata.session import get_shuffle_partitions
from tripstrata.streaming.distinct import deduplicate_trips
from tripstrata.streaming.reversals import track_reversal_matches
from tripstrata.streaming.runs import read_stream
from tripstrata.streaming.silver import maintain_silver
from tripstrata.warehouse import CLEANED_TABLES, Warehouse

TRIP_COUNT = 20_000


@pytest.fixture
def warehouse(untuned, tmp_path) -> Warehouse:
    """Build the trip tables from ``TRIP_COUNT`` valid trips and one trip with a null total."""
    invalid_df = make_raw_df(
        untuned,
        make_raw_rows("2025-08", [make_trip("2025-08-01 10:00", total_amount=None)]),
    )
    trip_warehouse = Warehouse(
        untuned,
        str(tmp_path),
        raw=generate_trips(untuned, TRIP_COUNT).union(invalid_df),
    )
    build(trip_warehouse, select=["bronze_trips", *CLEANED_TABLES], checked=False)
    return trip_warehouse


def test_merge_scales_shuffle_partitions_with_row_count(
    untuned, warehouse, monkeypatch
):
    partition_counts = []
    merge_rows = fact_merge.merge_rows

    def merge_rows_spy(*args, **kwargs) -> None:
        partition_counts.append(get_shuffle_partitions(untuned))
        merge_rows(*args, **kwargs)

    monkeypatch.setattr(fact_merge, "merge_rows", merge_rows_spy)
    monkeypatch.setattr(fact_merge, "ROWS_PER_TASK", TRIP_COUNT // 40)
    report = fact_merge.merge_fact(
        warehouse.table("fact_trips"), generate_trips(untuned, TRIP_COUNT)
    )
    assert sorted(row[1:4] for row in report.collect()) == [
        (0, 0, TRIP_COUNT),
        (0, 1, 0),
    ]
    assert partition_counts == [40] and get_shuffle_partitions(untuned) == 8


def test_silver_stream_shuffles_new_trips_once(untuned, tmp_path):
    generate_trips(untuned, TRIP_COUNT).write.parquet(
        input_dir := str(tmp_path / "inbox")
    )
    with cost_of(untuned) as metrics:
        silver_df = maintain_silver(
            read_stream(untuned, input_dir), str(tmp_path / "output")
        )
    assert silver_df.count() == TRIP_COUNT and metrics.shuffled < 45 * TRIP_COUNT


def test_rule_change_joins_only_rejected_records(untuned, warehouse, odd_extract):
    strict_rules = {"TOTAL_ATIPICO": col("total_amount").isNull()}
    build(
        warehouse,
        Extract(untuned, odd_extract).lookups(),
        checked=False,
        rules=strict_rules,
    )
    result = rebuild_with_rules(
        warehouse, {"TOTAL_ATIPICO": col("total_amount") > 1000}
    )
    with cost_of(untuned) as metrics:
        transitions = result.to_frame().collect()
    assert {row[1:4] for row in transitions} == {
        ("VALIDO", "VALIDO", TRIP_COUNT),
        ("TOTAL_ATIPICO", "VALIDO", 1),
    }
    assert metrics.shuffled < TRIP_COUNT


def test_traces_violation_to_source_without_shuffling_audit_table(untuned, warehouse):
    with cost_of(untuned) as metrics:
        (violation,) = find_violating_rows(
            warehouse, [NotNull("fact_trips", "total_amount")]
        ).collect()
    assert "2025-08" in violation.source_file and violation.source_row_number == 1
    assert metrics.shuffled < TRIP_COUNT


def test_wide_table_sorts_only_candidate_duplicates(spark, odd_extract, tmp_path):
    for name, lookup_df in Extract(spark, odd_extract).lookups().items():
        lookup_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    generate_trips(spark, TRIP_COUNT).write.parquet(str(tmp_path / "trips_raw.parquet"))
    with cost_of(spark) as metrics:
        wide_table = star_wide_trips(spark, str(tmp_path)).toArrow()
    assert wide_table.num_rows == TRIP_COUNT and metrics.shuffled < 16 * TRIP_COUNT


def test_streaming_deduplication_shuffles_new_trips_once(untuned, tmp_path):
    generate_trips(untuned, TRIP_COUNT).write.parquet(
        input_dir := str(tmp_path / "inbox")
    )
    with cost_of(untuned) as metrics:
        deduplicated_df = deduplicate_trips(
            read_stream(untuned, input_dir), str(tmp_path / "output")
        )
    assert deduplicated_df.count() == TRIP_COUNT and metrics.shuffled < 45 * TRIP_COUNT


def test_late_reversal_does_not_shuffle_other_trips_from_same_day(untuned, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")
    trips_df = generate_trips(untuned, 40_000)
    trips_df.write.parquet(input_dir)
    track_reversal_matches(read_stream(untuned, input_dir), output_dir)
    reversal_df = trips_df.filter("source_row_number = 7").withColumn(
        "total_amount", -trips_df.total_amount
    )
    reversal_df.write.parquet(input_dir, mode="append")
    with cost_of(untuned) as metrics:
        matches_df = track_reversal_matches(read_stream(untuned, input_dir), output_dir)
    assert [(row.source_row_number, row.twins) for row in matches_df.collect()] == [
        (7, 1)
    ]
    assert metrics.shuffled < 40_000
