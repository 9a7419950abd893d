"""Streaming jobs match their batch counterparts regardless of arrival order or restarts."""

from __future__ import annotations

import os
import random
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests.odd_rows import RAW_ROWS
from tests.support import (
    LOAD_TIME,
    to_arrow_table,
    assert_tables_equal,
    make_raw_rows,
    write_landing_file,
    run_sql,
    make_trip,
)
from tripstrata.definitions import get_sql_definition
from tripstrata.extract import Extract
from tripstrata.plans.ingest import ingest_months
from tripstrata.schemas import LINEAGE_COLUMNS, RAW_SCHEMA
from tripstrata.sources.landing import scan_landing
from tripstrata.sources.table import Table
from tripstrata.streaming.demand import track_hourly_demand
from tripstrata.streaming.distinct import deduplicate_trips
from tripstrata.streaming.ingest import ingest_new_files
from tripstrata.streaming.reversals import track_reversal_matches
from tripstrata.streaming.runs import read_stream
from tripstrata.streaming.silver import maintain_silver
from tripstrata.streaming.validation import validate_and_quarantine
from tripstrata.warehouse import Warehouse


class Inbox:
    """A file stream source for RAW rows. Each delivered batch becomes one file and one micro-batch."""

    def __init__(self, spark, root: Path):
        self.folder = root / "inbox"
        self.output = str(root / "output")
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), maxFilesPerTrigger=1)

    def deliver(self, *batches: list[dict]) -> None:
        for rows in batches:
            path = self.folder / f"{len(os.listdir(self.folder))}.parquet"
            pq.write_table(to_arrow_table(rows, RAW_SCHEMA), path)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path)


@pytest.fixture
def jobs(spark, odd_extract) -> dict:
    """Return the streaming jobs, keyed by the name of the SQL definition of their output."""
    zones = Extract(spark, odd_extract).read("zone_lookup")
    return {
        "distinct_trips": lambda stream, output: deduplicate_trips(stream, output).drop(
            *LINEAGE_COLUMNS
        ),
        "hourly_demand": lambda stream, output: track_hourly_demand(
            stream, zones, output
        ),
        "reversal_matches": track_reversal_matches,
        "silver_trips": maintain_silver,
        "validated_records": validate_and_quarantine,
    }


def shuffled_batches(seed: int) -> list[list[dict]]:
    rows = random.Random(seed).sample(RAW_ROWS, len(RAW_ROWS))
    return [rows[:30], rows[30:60], rows[60:]]


@contextmanager
def dying_after_its_writes():
    """Fail a job after a micro-batch is written but before Spark commits it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(self, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return original_foreach_batch(self, write_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield


@pytest.mark.usefixtures("daylight_saving_zone")
@pytest.mark.parametrize(
    "name",
    [
        "distinct_trips",
        "hourly_demand",
        "reversal_matches",
        "silver_trips",
        "validated_records",
    ],
)
def test_final_table_matches_sql_definition(inbox, jobs, odd_extract, name):
    assert jobs[name](inbox.stream, inbox.output).isEmpty()
    first, *remaining = shuffled_batches(seed=1)
    inbox.deliver(first)
    jobs[name](inbox.stream, inbox.output)
    inbox.deliver([], *remaining)
    assert_tables_equal(
        jobs[name](inbox.stream, inbox.output),
        run_sql(get_sql_definition(name), odd_extract),
    )


@pytest.mark.parametrize(
    ("name", "writes"),
    [
        ("distinct_trips", 1),
        ("hourly_demand", 1),
        ("reversal_matches", 3),
        ("silver_trips", 2),
    ],
)
def test_batch_replay_is_idempotent(
    inbox, jobs, odd_extract, stop_publishing, name, writes
):
    first, second, third = shuffled_batches(seed=2)
    inbox.deliver(first)
    jobs[name](inbox.stream, inbox.output)
    inbox.deliver(second + third)
    with stop_publishing(after=writes - 1):
        jobs[name](inbox.stream, inbox.output)
    with dying_after_its_writes():
        jobs[name](inbox.stream, inbox.output)
    assert_tables_equal(
        jobs[name](inbox.stream, inbox.output),
        run_sql(get_sql_definition(name), odd_extract),
    )


def test_silver_reflects_highest_ranked_duplicate(inbox):
    def ingest_and_get_load_hours(month: str, hours_later: int) -> list[int]:
        inbox.deliver(make_raw_rows(month, [make_trip()], hours_later))
        load_times = (
            maintain_silver(inbox.stream, inbox.output)
            .toArrow()["loaded_at"]
            .to_pylist()
        )
        return [(loaded_at - LOAD_TIME).seconds // 3600 for loaded_at in load_times]

    assert ingest_and_get_load_hours("2025-07", 1) == [1]
    assert ingest_and_get_load_hours("2025-07", 2) == [
        2
    ], "a later sound copy replaces the trip"
    assert (
        ingest_and_get_load_hours("2025-08", 4) == []
    ), "a later rejected copy retracts it"
    assert (
        ingest_and_get_load_hours("2025-07", 3) == []
    ), "a sound copy below the rejected one stays out"
    assert ingest_and_get_load_hours("2025-07", 5) == [5]


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    raw = Warehouse(spark, str(tmp_path)).table("trips_raw")
    landing = tmp_path / "landing"

    def run_ingest() -> set[str]:
        ingest_new_files(raw, str(landing), str(tmp_path / "checkpoint"))
        return set(raw.read().inputFiles())

    write_landing_file(landing, "2025-07", [make_trip(), make_trip()])
    initial_files = run_ingest()
    assert run_ingest() == initial_files

    write_landing_file(landing, "2025-08", [])
    os.utime(write_landing_file(landing, "2025-01", [make_trip(None)]), (0, 1e9))
    with dying_after_its_writes():
        run_ingest()
    assert run_ingest() > initial_files
    expected_df = scan_landing(spark, str(landing), LOAD_TIME)
    assert_tables_equal(raw.read().drop("loaded_at"), expected_df.drop("loaded_at"))
    assert (
        raw.read().select("source_file", "loaded_at").dropna().distinct().count() == 2
    )


def test_new_stream_skips_already_loaded_months(spark, tmp_path):
    raw = Warehouse(spark, str(tmp_path)).table("trips_raw")
    landing = tmp_path / "landing"
    write_landing_file(landing, "2025-07", [make_trip(), make_trip()])
    july_rows = ingest_months(
        raw, str(landing), ["2025-07"], loaded_at=LOAD_TIME
    ).raw.toArrow()

    write_landing_file(landing, "2025-07", [make_trip(total_amount=None)])
    write_landing_file(landing, "2025-08", [make_trip()])
    ingest_new_files(raw, str(landing), str(tmp_path / "checkpoint"))
    assert_tables_equal(raw.read().filter("source_file LIKE '%2025-07%'"), july_rows)
    assert raw.read().count() == 3


@pytest.mark.parametrize("name", ["distinct_trips", "reversal_matches", "silver_trips"])
def test_late_row_reads_and_rewrites_only_its_partition(inbox, jobs, monkeypatch, name):
    days = ["2025-07-09", "2025-07-10", "2025-07-11"]
    records = [
        make_trip(f"{day} 12:00", total_amount=total)
        for day in days
        for total in (20.0, -20.0)
    ]
    inbox.deliver(make_raw_rows("2025-07", records))
    jobs[name](inbox.stream, inbox.output)
    files_before = set(Path(inbox.output).glob("*/pickup_day=*/*.parquet"))

    scanned_partitions, original_read = [], Table.read

    def spy_read(table, *args):
        df = original_read(table, *args)
        scanned_partitions.append({Path(file).parent.name for file in df.inputFiles()})
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    late_trip = make_trip(tip_amount=9.0) if name == "distinct_trips" else make_trip()
    inbox.deliver(make_raw_rows("2025-09", [late_trip], hours_later=1))
    jobs[name](inbox.stream, inbox.output)
    *batch_scans, _result_scan = scanned_partitions
    changed_files = files_before ^ set(
        Path(inbox.output).glob("*/pickup_day=*/*.parquet")
    )
    assert set().union(*batch_scans) == {"pickup_day=2025-07-10"}
    assert {file.parent.name for file in changed_files} == {"pickup_day=2025-07-10"}
