"""Tests for RAW ingestion and Bronze refresh: reruns, reloads, emptied months, schema drift and failures."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from tests.support import (
    LOAD_TIME,
    assert_tables_equal,
    files_read,
    make_raw_rows,
    month_file_path,
    write_landing_file,
    make_raw_df,
    make_trip,
)
from tripstrata.layers.bronze import to_bronze
from tripstrata.plans.ingest import append_new_files, ingest_months
from tripstrata.plans.refresh import refresh_bronze
from tripstrata.quality.deliveries import plan_loads
from tripstrata.sources.landing import list_published_files
from tripstrata.sources.literals import create_local_df
from tripstrata.warehouse import Warehouse

MONTHS = ["2025-06", "2025-07", "2025-08"]
LATER_LOAD_TIME = LOAD_TIME + timedelta(days=1)


@pytest.fixture
def landing(tmp_path):
    write_landing_file(tmp_path / "landing", "2025-06", [make_trip("2025-06-01 10:00")])
    write_landing_file(
        tmp_path / "landing",
        "2025-07",
        [make_trip(), make_trip(), make_trip(tip_amount=3.0)],
    )
    return tmp_path / "landing"


@pytest.fixture
def raw(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).table("trips_raw")


@pytest.fixture
def bronze(spark, tmp_path):
    return Warehouse(spark, str(tmp_path)).table("bronze_trips")


def rows_per_month(table) -> dict[str, int]:
    return {
        path[-15:-8]: n
        for path, n in table.read().groupBy(table.partition_by).count().collect()
    }


def test_backfill_loads_published_months_and_rerun_skips_them(raw, landing, caplog):
    first_run = ingest_months(raw, str(landing), MONTHS, loaded_at=LOAD_TIME)
    assert [
        tuple(row.values()) for row in first_run.to_frame().toArrow().to_pylist()
    ] == [
        ("2025-06", "loaded", 1, LOAD_TIME),
        ("2025-07", "loaded", 3, LOAD_TIME),
        ("2025-08", "unpublished", 0, None),
    ]
    assert "2025-08 is not published" in caplog.text

    second_run = ingest_months(raw, str(landing), MONTHS)
    assert list(second_run.statuses.values()) == ["skipped", "skipped", "unpublished"]
    assert set(second_run.raw.inputFiles()) == set(first_run.raw.inputFiles())


@pytest.mark.parametrize("force", [False, True])
def test_dry_run_statuses_match_actual_ingest(spark, raw, landing, force):
    raw.overwrite(
        make_raw_df(
            spark,
            make_raw_rows("2025-07", [make_trip()])
            + make_raw_rows("2025-08", [make_trip()]),
        )
    )
    months = [*MONTHS, "2025-09"]
    schema = "request_id long, load_month string, force_reload boolean"
    requests_df = create_local_df(
        spark, [(n, month, force) for n, month in enumerate(months)], schema
    )
    listing_df = create_local_df(
        spark, zip(list_published_files(spark, str(landing))), "file_name string"
    )
    planned = dict(
        plan_loads(requests_df, raw.read(), listing_df)
        .select("load_month", "status")
        .collect()
    )
    actual = ingest_months(raw, str(landing), months, force=force).statuses
    assert planned == {
        month: status.replace("loaded", "load") for month, status in actual.items()
    }


def test_malformed_month_is_rejected_before_any_write(raw, landing):
    with pytest.raises(ValueError):
        ingest_months(raw, str(landing), ["2025-06", "2025-13"])
    assert not raw.exists()


def test_forced_reload_replaces_month_across_all_source_paths(spark, raw, landing):
    alternate_path_rows = make_raw_rows(
        "2025-07", [make_trip()] * 5, path="elsewhere/yellow_tripdata_2025-07.parquet"
    )
    default_path_rows = make_raw_rows("2025-07", [make_trip()] * 5) + make_raw_rows(
        "2025-01", [make_trip()]
    )
    raw.overwrite(make_raw_df(spark, alternate_path_rows + default_path_rows))
    report = ingest_months(raw, str(landing), ["2025-07"], force=True)
    assert raw.partitions() == {month_file_path("2025-01"), month_file_path("2025-07")}
    assert rows_per_month(raw) == {"2025-01": 1, "2025-07": 3}
    assert report.touched_rows().count() == 13


# Both payloads are deliberately invalid Parquet, to simulate a corrupt upload.
@pytest.mark.parametrize("stand_in", [b"not parquet at all", b""])
def test_corrupt_file_fails_load_and_rerun_recovers(raw, landing, stand_in):
    ingest_months(raw, str(landing), ["2025-06"])
    write_landing_file(landing, "2025-08", []).write_bytes(stand_in)
    with pytest.raises(Exception, match="2025-08.parquet"):
        ingest_months(raw, str(landing), MONTHS)
    assert rows_per_month(raw) == {"2025-06": 1}

    write_landing_file(landing, "2025-08", [make_trip()] * 2)
    ingest_months(raw, str(landing), MONTHS)
    assert rows_per_month(raw) == {"2025-06": 1, "2025-07": 3, "2025-08": 2}


def test_new_column_is_dropped_until_declared_then_propagates_to_bronze(
    raw, bronze, landing
):
    table_with_credit = pa.table({"VendorID": [1], "Credit": [1.5]})
    write_landing_file(landing, "2025-08", table_with_credit)
    initial_raw_df = ingest_months(raw, str(landing), MONTHS).raw
    refresh_bronze(initial_raw_df, bronze)
    assert "credit" not in initial_raw_df.columns

    write_landing_file(landing, "2025-09", table_with_credit)
    appended_files = append_new_files(
        raw, str(landing), new_columns=StructType.fromDDL("credit double")
    )
    assert appended_files == ["yellow_tripdata_2025-09.parquet"]
    assert set(initial_raw_df.inputFiles()) < set(raw.read().inputFiles())

    write_landing_file(landing, "2025-10", table_with_credit)
    refresh_bronze(ingest_months(raw, str(landing), ["2025-10"]).raw, bronze)
    rows_with_credit = bronze.read().filter("credit = 1.5").collect()
    assert {row._source_file for row in rows_with_credit} == {
        month_file_path("2025-09"),
        month_file_path("2025-10"),
    }


def test_incremental_refresh_processes_only_reloaded_files_and_matches_full_refresh(
    raw, bronze, landing
):
    ingest_months(raw, str(landing), MONTHS, loaded_at=LOAD_TIME)
    assert refresh_bronze(raw.read(), bronze) == {
        month_file_path("2025-06"),
        month_file_path("2025-07"),
    }
    june_files = bronze.read([month_file_path("2025-06")]).inputFiles()
    assert refresh_bronze(raw.read(), bronze) == set()

    write_landing_file(landing, "2025-07", [make_trip()])
    ingest_months(raw, str(landing), ["2025-07"], force=True, loaded_at=LATER_LOAD_TIME)
    assert refresh_bronze(raw.read(), bronze) == {month_file_path("2025-07")}
    assert bronze.read([month_file_path("2025-06")]).inputFiles() == june_files
    assert_tables_equal(
        *(
            df.drop("_bronze_processed_at")
            for df in (bronze.read(), to_bronze(raw.read()))
        )
    )


def test_refresh_reads_only_pending_files_when_another_partition_has_long_path(
    spark, raw, bronze, monkeypatch
):
    long_path_rows = make_raw_rows(
        "2025-05", [make_trip()], path="archive/" * 9 + month_file_path("2025-05")
    )
    raw.overwrite(
        make_raw_df(spark, long_path_rows + make_raw_rows("2025-06", [make_trip()]))
    )
    refresh_bronze(raw.read(), bronze)
    raw.append(make_raw_df(spark, make_raw_rows("2025-07", [make_trip()])))
    written_dfs = []
    monkeypatch.setattr(bronze, "replace_partitions", written_dfs.append)
    refresh_bronze(raw.read(), bronze)
    assert list(map(files_read, written_dfs)) == [1]


def test_emptied_month_is_removed_from_bronze_only_on_full_refresh(
    raw, bronze, landing
):
    refresh_bronze(ingest_months(raw, str(landing), MONTHS).raw, bronze)
    write_landing_file(landing, "2025-07", [])
    ingest_months(raw, str(landing), ["2025-07"], force=True)
    assert rows_per_month(raw) == {"2025-06": 1}

    refresh_bronze(raw.read(), bronze)
    assert rows_per_month(bronze) == {"2025-06": 1, "2025-07": 3}
    refresh_bronze(raw.read(), bronze, full_refresh=True)
    assert rows_per_month(bronze) == {"2025-06": 1}


def test_interrupted_refresh_resumes_with_remaining_files(
    spark, bronze, stop_publishing
):
    refresh_bronze(
        make_raw_df(spark, make_raw_rows("2025-07", [make_trip()] * 4, hours_later=-1)),
        bronze,
    )
    raw_df = make_raw_df(
        spark,
        [row for month in MONTHS for row in make_raw_rows(month, [make_trip()] * 2)],
    )
    with stop_publishing(after=1):
        refresh_bronze(raw_df, bronze, files_per_step=1)
    assert rows_per_month(bronze) == {"2025-06": 2, "2025-07": 4}

    assert refresh_bronze(raw_df, bronze, files_per_step=1) == {
        month_file_path("2025-07"),
        month_file_path("2025-08"),
    }
    assert rows_per_month(bronze) == dict.fromkeys(MONTHS, 2)
