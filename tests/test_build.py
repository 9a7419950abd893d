"""Tests for the monthly pipeline, its quality gates, the fact table merge and the CLI."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.odd_rows import LOOKUPS, write_lookup_files
from tests.support import (
    assert_tables_equal,
    month_file_path,
    write_landing_file,
    make_trip,
)
from tripstrata.cli import main
from tripstrata.layers.silver import validity_rules
from tripstrata.plans.build import build
from tripstrata.plans.fact_merge import merge_fact
from tripstrata.plans.ingest import ingest_months
from tripstrata.plans.monthly import run_monthly
from tripstrata.plans.rule_change import rebuild_with_rules
from tripstrata.quality.coverage import summarize_settings_coverage
from tripstrata.quality.queries import failed_check_rows
from tripstrata.sources.lookups import read_lookups
from tripstrata.streaming.ingest import ingest_and_build
from tripstrata.warehouse import CLEANED_TABLES, TABLES, Warehouse, select_tables

MONTHS = ["2025-05", "2025-06", "2025-07", "2025-08"]
TRIP_TABLES = ["bronze_trips", "silver", "fact_trips"]


@pytest.fixture
def landing(tmp_path) -> Path:
    write_landing_file(tmp_path / "landing", "2025-06", [make_trip("2025-06-01 10:00")])
    write_landing_file(
        tmp_path / "landing",
        "2025-07",
        [make_trip(), make_trip(), make_trip(tip_amount=3.0), make_trip(seconds=0)],
    )
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(warehouse, landing, tmp_path):
    def run_pipeline(**lookups):
        return run_monthly(
            warehouse, str(landing), write_lookup_files(tmp_path, **lookups), MONTHS
        )

    return run_pipeline


def non_ok_statuses(report) -> dict[str, str]:
    return {name: status for name, status in report.statuses.items() if status != "ok"}


def month_outcomes(report) -> list[tuple]:
    return list(map(tuple, report.months_frame().drop("last_loaded_at").collect()))


def trip_files(warehouse) -> set[str]:
    table_names = ["trips_raw", "bronze_trips", *CLEANED_TABLES]
    return {file for name in table_names for file in warehouse.read(name).inputFiles()}


def test_initial_run_builds_all_tables_and_rerun_is_idempotent(run, warehouse):
    first_report = run()
    assert first_report.succeeded and len(first_report.results) == 79
    summary = first_report.to_frame().toArrow()
    counts = {row["table_name"]: row["row_count"] for row in summary.to_pylist()}
    assert counts.keys() == TABLES.keys()
    expected = {"trips_raw": 5, "silver_audit": 5, "fact_trips": 3, "dim_date": 730}
    assert counts.items() >= expected.items()

    assert month_outcomes(first_report) == [
        ("2025-05", "unpublished", 0, 0, 0, 0),
        ("2025-06", "loaded", 1, 1, 1, 20),
        ("2025-07", "loaded", 4, 4, 2, 40),
        ("2025-08", "unpublished", 0, 0, 0, 0),
    ]

    files_before = trip_files(warehouse)
    second_report = run()
    assert_tables_equal(second_report.to_frame(), summary)
    assert month_outcomes(second_report)[2] == ("2025-07", "skipped", 4, 0, 2, 40)
    assert len(second_report.results) == 79 and trip_files(warehouse) == files_before


def test_run_without_trips_creates_all_tables(warehouse, landing, tmp_path):
    report = run_monthly(
        warehouse, str(landing), write_lookup_files(tmp_path), ["2030-01"]
    )
    assert report.succeeded
    fact_summary = report.to_frame().filter("table_name = 'fact_trips'").first()
    assert (fact_summary.row_count, fact_summary.total_sum) == (0, None)


def test_invalid_data_fails_silver_checks_and_leaves_fact_table_unchanged(
    run, warehouse, landing
):
    run()
    fact_before = warehouse.read("fact_trips").toArrow()
    write_landing_file(
        landing, "2025-08", [make_trip("2025-08-01 10:00", total_amount=None)]
    )
    report = run()
    assert not report.succeeded
    assert non_ok_statuses(report) == {
        "silver_trips": "failed",
        "fact_trips": "skipped",
    }
    assert [str(failure.check) for failure in report.failures] == [
        "not_null(silver_trips.total_amount)"
    ]
    assert warehouse.read("silver_trips").count() == 4
    count_mismatch, null_violation = sorted(
        failed_check_rows(warehouse.spark, warehouse.root).collect()
    )
    assert count_mismatch[:3] + count_mismatch[-2:] == (
        "fact_trips",
        "*",
        "reconcile",
        3,
        4,
    )
    assert null_violation[:5] == (
        "silver_trips",
        "total_amount",
        "not_null",
        month_file_path("2025-08"),
        1,
    )

    retry_report = build(
        Warehouse(warehouse.spark, warehouse.root), select=["fact_trips"]
    )
    assert not retry_report.succeeded and retry_report.blocked_by == {
        "fact_trips": "silver_trips"
    }
    assert_tables_equal(warehouse.read("fact_trips"), fact_before)

    write_landing_file(landing, "2025-08", [make_trip("2025-08-01 10:00")])
    ingest_months(warehouse.table("trips_raw"), str(landing), ["2025-08"], force=True)
    assert build(warehouse, select=["bronze_trips", "silver"]).succeeded
    assert build(warehouse, select=["fact_trips"]).succeeded
    assert warehouse.read("fact_trips").count() == 4


def test_unchecked_upstream_table_is_validated_before_downstream_build(
    warehouse, landing
):
    write_landing_file(
        landing, "2025-08", [make_trip("2025-08-01 10:00", total_amount=None)]
    )
    ingest_months(warehouse.table("trips_raw"), str(landing), MONTHS)
    build(warehouse, select=["bronze_trips", "silver"], checked=False)
    assert build(warehouse, select=["fact_trips"]).blocked_by == {
        "fact_trips": "silver_trips"
    }
    assert not warehouse.has("fact_trips")


def test_rule_change_reclassifies_records_without_rewriting_bronze(run, warehouse):
    run()
    bronze_version = warehouse.table("bronze_trips").edition()
    result = rebuild_with_rules(
        warehouse, {**validity_rules(), "TOTAL_ATIPICO": col("tip_amount") > 2}
    )
    assert (
        result.build.succeeded
        and warehouse.table("bronze_trips").edition() == bronze_version
    )
    transitions = result.to_frame().collect()
    assert (
        sum(row.row_count for row in transitions) == 5
        and warehouse.read("fact_trips").count() == 2
    )
    reclassified = [
        tuple(row) for row in transitions if row.verdict_before != row.verdict_after
    ]
    assert reclassified == [(date(2025, 7, 1), "VALIDO", "TOTAL_ATIPICO", 1, 20)]


def test_settings_and_lookups_persist_until_updated(
    spark, warehouse, landing, tmp_path
):
    def run_cli(*args: str) -> int:
        return main([*args, "--root", warehouse.root], spark)

    ingest_months(warehouse.table("trips_raw"), str(landing), MONTHS)
    lookup_args = ("--lookups", write_lookup_files(tmp_path))
    short_calendar_args = ("--calendar", "2025-06-01", "2025-06-30")
    assert (
        run_cli("build", *lookup_args, *short_calendar_args, "--airports", "Mill Lane")
        == 1
    )
    assert summarize_settings_coverage(warehouse).first()[2:] == (30, 3, 3, 2)
    check_name = "relationships(fact_trips.pickup_date_key)"
    output_path = str(tmp_path / "failures")
    assert run_cli("failures", "--check", check_name, "--output", output_path) == 0
    assert [row.bad_value for row in spark.read.parquet(output_path).collect()] == [
        "20250710"
    ] * 2

    (tmp_path / "zone_lookup.csv").write_text("10,North,Mill Lane,Core\n")
    assert run_cli("lookups", *lookup_args) == 1
    assert run_cli("settings", "--calendar", "2025-06-01", "2025-07-31") == 0
    assert run_cli("build", "--select", "gold") == 0
    assert summarize_settings_coverage(warehouse).first()[2:] == (61, 3, 3, 0)


def test_stream_builds_after_each_file_until_checks_fail(spark, warehouse, tmp_path):
    landing = tmp_path / "arrivals"
    os.utime(write_landing_file(landing, "2025-07", [make_trip()]), (0, 1e9))
    write_landing_file(
        landing, "2025-06", [make_trip("2025-06-01 10:00", total_amount=None)]
    )
    lookups = read_lookups(spark, write_lookup_files(tmp_path))
    report = ingest_and_build(
        warehouse, str(landing), lookups, str(tmp_path / "checkpoint")
    )
    assert report.blocked_by == {"fact_trips": "silver_trips"}
    assert (
        warehouse.read("silver_trips").count(),
        warehouse.read("fact_trips").count(),
    ) == (2, 1)


def test_invalid_lookup_blocks_dimension_and_fails_fact_checks(run, warehouse):
    report = run(vendor_lookup=LOOKUPS["vendor_lookup"] * 2)
    assert non_ok_statuses(report) == {
        "vendor_lookup": "failed",
        "dim_vendor": "skipped",
        "fact_trips": "failed",
    }
    dim_summary = report.to_frame().filter("table_name = 'dim_vendor'").first()
    assert (dim_summary.failed_checks, dim_summary.row_count) == (None, None)


def test_emptied_month_blocks_build_until_full_refresh(run, warehouse, landing):
    run()
    write_landing_file(landing, "2025-06", [])
    ingest_months(warehouse.table("trips_raw"), str(landing), ["2025-06"], force=True)
    report = build(warehouse, select=TRIP_TABLES)
    assert (
        report.statuses["bronze_trips"] == "failed"
        and report.statuses["fact_trips"] == "skipped"
    )

    refresh_report = build(
        warehouse, select=["bronze_trips", "silver"], full_refresh=True
    )
    assert refresh_report.succeeded
    assert {refresh_report.statuses[name] for name in select_tables(["gold"])} == {
        "not_selected"
    }
    assert (
        warehouse.read("silver_trips").count(),
        warehouse.read("fact_trips").count(),
    ) == (2, 3)


def test_failed_load_aborts_run_before_build(run, warehouse, landing):
    write_landing_file(landing, "2025-08", []).write_bytes(b"a made-up broken upload")
    with pytest.raises(Exception, match="2025-08.parquet"):
        run()
    assert [name for name in TABLES if warehouse.has(name)] == ["trips_raw"]


def test_build_rejects_invalid_arguments(warehouse):
    with pytest.raises(ValueError, match="no such layer or table: platinum"):
        build(warehouse, select=["platinum"])
    with pytest.raises(ValueError, match="needs the lookups"):
        build(warehouse)


@pytest.mark.parametrize("scoped", [True, False])
def test_merge_matches_rebuild_without_rewriting_unchanged_partitions(
    warehouse, landing, scoped
):
    raw = warehouse.table("trips_raw")
    fact = warehouse.table("fact_trips")
    write_landing_file(landing, "2025-05", [make_trip("2025-05-01 10:00")])
    write_landing_file(
        landing, "2025-08", [make_trip(None), make_trip("2025-08-01 10:00")]
    )
    ingest_months(raw, str(landing), MONTHS)
    build(warehouse, select=TRIP_TABLES, checked=False)
    may_files = fact.read([date(2025, 5, 1)]).inputFiles()

    # Duplicates in September's file supersede June's only trip and August's trip with null timestamps.
    write_landing_file(landing, "2025-07", [make_trip(), make_trip(tip_amount=4.0)])
    write_landing_file(
        landing, "2025-09", [make_trip("2025-06-01 10:00"), make_trip(None)]
    )
    ingest_result = ingest_months(raw, str(landing), ["2025-07", "2025-09"], force=True)
    report = merge_fact(
        fact, ingest_result.raw, ingest_result.touched_rows() if scoped else None
    )
    merge_counts = {row.source_period.month: row[1:5] for row in report.collect()}
    assert merge_counts == {
        5: (0, 0, 1, 1),
        6: (0, 1, 0, 0),
        7: (1, 1, 1, 2),
        8: (0, 1, 1, 1),
        9: (1, 0, 0, 1),
    }
    assert fact.read([date(2025, 5, 1)]).inputFiles() == may_files

    merged = fact.read().toArrow()
    merged_files = fact.read().inputFiles()
    assert (
        merge_fact(fact, ingest_result.raw).filter("inserted + deleted > 0").isEmpty()
    )
    assert set(fact.read().inputFiles()) == set(merged_files)
    build(warehouse, select=TRIP_TABLES, checked=False)
    assert_tables_equal(merged, fact.read())


def test_cli_runs_pipeline_checks_and_queries(
    spark, warehouse, landing, tmp_path, capsys
):
    def run_cli(*args: str) -> int:
        return main([*args, "--root", warehouse.root], spark)

    source_args = ("--landing", str(landing), "--lookups", write_lookup_files(tmp_path))
    assert (
        run_cli(
            "run",
            *source_args,
            "--months",
            "2025-05..2025-07",
            "--airports",
            "Mill Lane",
        )
        == 0
    )
    assert (
        run_cli("report", "airport_traffic", "--output", str(tmp_path / "traffic")) == 0
    )
    traffic = spark.read.parquet(str(tmp_path / "traffic")).collect()
    assert {row.zone_name for row in traffic} == {"Mill Lane"}
    assert (
        run_cli(
            "report",
            "payment_growth",
            "--set",
            "base_month=2025-07",
            "later_month=2025-06",
        )
        == 0
    )
    assert "-50.0" in capsys.readouterr().out.rpartition("growth_pct")[2]
    assert run_cli("sql", "SELECT sum(total_amount) FROM fact_trips") == 0
    assert "60.00" in capsys.readouterr().out.rpartition("sum(total_amount)")[2]

    write_landing_file(landing, "2025-08", [make_trip("2025-08-01 10:00")])
    assert run_cli("ingest", "--landing", str(landing), "--months", "2025-08") == 0
    assert run_cli("check") == 1
    assert run_cli("build", "--select", *TRIP_TABLES) == 0
    assert run_cli("correct", *source_args, "--month", "2025-07") == 0
    assert run_cli("retired") == 0
    assert f"{warehouse.root}/gold/_changes/fact_trips/" in capsys.readouterr().out


def test_cli_ingests_without_explicit_months(spark, warehouse, landing):
    path_args = ["--root", warehouse.root, "--landing", str(landing)]
    assert main(["stream", *path_args], spark) == 0
    write_landing_file(landing, "2025-08", pa.table({"Credit": [1.5]}))
    assert main(["append", *path_args, "--declare", "credit double"], spark) == 0
    assert tuple(
        warehouse.read("trips_raw").selectExpr("count(*)", "sum(credit)").first()
    ) == (6, 1.5)


def test_cli_rejects_malformed_month(spark, warehouse, landing, capsys):
    path_args = ["--root", warehouse.root, "--landing", str(landing)]
    with pytest.raises(SystemExit):
        main(["ingest", *path_args, "--months", "2025-13"], spark)
    assert "YYYY-MM" in capsys.readouterr().err
