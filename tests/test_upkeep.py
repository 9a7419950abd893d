"""Incremental builds rewrite only changed months and produce the same rows as full rebuilds."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from tests.odd_rows import write_lookup_files
from tests.support import (
    assert_tables_equal,
    make_raw_rows,
    write_landing_file,
    make_raw_df,
    make_trip,
)
from tripstrata.layers.silver import audit_trips, validity_rules
from tripstrata.plans.build import build
from tripstrata.plans.ingest import ingest_months
from tripstrata.plans.monthly import run_monthly
from tripstrata.sources.lookups import read_lookups
from tripstrata.streaming.ingest import ingest_and_build
from tripstrata.warehouse import CLEANED_TABLES, Warehouse


def assert_tables_up_to_date(warehouse: Warehouse, rules=None) -> None:
    expected_df = audit_trips(warehouse.read("bronze_trips"), rules)
    assert_tables_equal(warehouse.read("silver_audit"), expected_df)
    for name in ("silver_trips", "fact_trips"):
        expected_df = warehouse.derive(name, expected_df)
        assert_tables_equal(warehouse.read(name), expected_df)


def test_new_file_rewrites_only_affected_months(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = tmp_path / "landing"
    lookups = read_lookups(spark, write_lookup_files(tmp_path))

    def list_may_files() -> list[set[str]]:
        return [
            set(warehouse.table(name).read([date(2025, 5, 1)]).inputFiles())
            for name in CLEANED_TABLES
        ]

    write_landing_file(landing, "2025-05", [make_trip("2025-05-01 10:00")] * 2)
    write_landing_file(landing, "2025-06", [make_trip("2025-06-01 10:00")])
    ingest_months(warehouse.table("trips_raw"), str(landing), ["2025-05", "2025-06"])
    build(warehouse, lookups, checked=False)
    files_before = list_may_files()

    # A duplicate in the July file supersedes the only June trip.
    write_landing_file(landing, "2025-07", [make_trip(), make_trip("2025-06-01 10:00")])
    report = ingest_and_build(
        warehouse, str(landing), lookups, str(tmp_path / "checkpoint")
    )
    assert report.succeeded and len(report.results) == 79
    assert list_may_files() == files_before
    assert warehouse.table("fact_trips").partitions() == {"2025-05-01", "2025-07-01"}
    assert_tables_up_to_date(warehouse)


def test_stale_table_is_refreshed_and_new_rules_apply_to_all_months(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    all_tables = ["bronze_trips", *CLEANED_TABLES]

    def load_and_build(rows: list[dict], select: list[str]) -> None:
        warehouse.table("trips_raw").replace_partitions(make_raw_df(spark, rows))
        build(warehouse, select=select, changed_only=True, checked=False)

    june_trip = make_trip("2025-06-01 10:00")
    undated_rows = make_raw_rows("", [make_trip(None)], path="undated.parquet")
    load_and_build(
        make_raw_rows("2025-06", [june_trip])
        + make_raw_rows("2025-07", [make_trip(), june_trip], 1)
        + undated_rows,
        all_tables,
    )
    load_and_build(
        make_raw_rows("2025-07", [make_trip(), make_trip(tip_amount=3.0)], 2),
        all_tables[:-1],
    )
    load_and_build(
        make_raw_rows("", [make_trip(None, tip_amount=1.0)], 3, path="undated.parquet"),
        all_tables,
    )
    assert_tables_up_to_date(warehouse)

    rules = {**validity_rules(), "TOTAL_ATIPICO": col("tip_amount") == 2}
    build(warehouse, select=all_tables, changed_only=True, checked=False, rules=rules)
    assert_tables_up_to_date(warehouse, rules)


def test_subsequent_monthly_run_rewrites_only_affected_months(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = tmp_path / "landing"
    run_args = (
        warehouse,
        str(landing),
        write_lookup_files(tmp_path),
        ["2025-05", "2025-06", "2025-07"],
    )

    def list_may_files() -> list[set[str]]:
        return [
            set(warehouse.table(name).read([date(2025, 5, 1)]).inputFiles())
            for name in CLEANED_TABLES
        ]

    write_landing_file(landing, "2025-05", [make_trip("2025-05-01 10:00")] * 2)
    write_landing_file(landing, "2025-06", [make_trip("2025-06-01 10:00")])
    run_monthly(*run_args)
    files_before = list_may_files()

    # A duplicate in the July file supersedes the only June trip.
    write_landing_file(landing, "2025-07", [make_trip(), make_trip("2025-06-01 10:00")])
    report = run_monthly(*run_args)
    assert report.succeeded and len(report.results) == 79
    assert list_may_files() == files_before
    assert warehouse.table("fact_trips").partitions() == {"2025-05-01", "2025-07-01"}
    assert_tables_up_to_date(warehouse)
