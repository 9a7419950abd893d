"""Table writes produce compact Parquet files without sorting, even on an untuned session."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import cost_of, generate_trips
from tripstrata.plans.build import build
from tripstrata.plans.queries import bronze_trips
from tripstrata.session import run_concurrently
from tripstrata.sources.table import Table
from tripstrata.warehouse import Warehouse


def read_compression_codecs(folder: Path) -> set[str]:
    footers = map(pq.read_metadata, folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_compression_defaults_to_zstd_unless_session_sets_codec(untuned, tmp_path):
    Table(untuned, str(tmp_path / "default")).overwrite(untuned.range(9))
    untuned.conf.set("spark.sql.parquet.compression.codec", "gzip")
    Table(untuned, str(tmp_path / "named")).overwrite(untuned.range(9))
    assert (
        read_compression_codecs(tmp_path / "default"),
        read_compression_codecs(tmp_path / "named"),
    ) == ({"ZSTD"}, {"GZIP"})


def test_concurrent_writes_restore_session_config(untuned, tmp_path):
    original_conf = untuned.conf.getAll
    tables = [Table(untuned, str(tmp_path / str(n))) for n in range(6)]
    run_concurrently(
        untuned, [partial(table.overwrite, untuned.range(9)) for table in tables]
    )
    assert untuned.conf.getAll == original_conf


def test_bronze_write_does_not_buffer_rows(untuned, tmp_path):
    generate_trips(untuned, 1_000).write.parquet(str(tmp_path / "trips_raw.parquet"))
    with cost_of(untuned) as metrics:
        bronze = bronze_trips(untuned, str(tmp_path))
    assert bronze.count() == 1_000 and metrics.memory == 0


def test_build_uses_multiple_write_tasks_per_core_and_restores_session_config(
    untuned, tmp_path
):
    cores = untuned.sparkContext.defaultParallelism
    path = str(tmp_path / "delivered")
    generate_trips(untuned, 100 * cores).repartition(4 * cores).write.parquet(path)
    warehouse = Warehouse(untuned, str(tmp_path), raw=untuned.read.parquet(path))
    original_conf = untuned.conf.getAll
    build(warehouse, select=["bronze_trips"], checked=False)
    bronze = warehouse.read("bronze_trips")
    assert bronze.count() == 100 * cores and len(bronze.inputFiles()) > 2 * cores
    assert untuned.conf.getAll == original_conf


def test_increasing_timestamps_and_row_numbers_are_delta_encoded(untuned, tmp_path):
    trips = generate_trips(untuned, 100_000).coalesce(1)
    table = Table(untuned, str(tmp_path / "trips"))
    table.overwrite(trips)
    (file,) = (tmp_path / "trips").glob("*.parquet")
    assert file.stat().st_size < 100_000
    assert table.read().count() == 100_000 and trips.exceptAll(table.read()).isEmpty()


def test_dictionary_encoding_applies_to_codes_but_not_timestamp_ntz(untuned, tmp_path):
    pickup_expr = "TIMESTAMP_NTZ '2025-07-10 12:00:00' + make_dt_interval(0, 0, 0, id DIV 10) AS pickup"
    df = untuned.range(1_000, numPartitions=1).selectExpr("id % 3 AS code", pickup_expr)
    Table(untuned, str(tmp_path / "trips")).overwrite(df)
    (file,) = (tmp_path / "trips").glob("*.parquet")
    columns = map(pq.read_metadata(file).row_group(0).column, range(2))
    assert [column.has_dictionary_page for column in columns] == [True, False]
