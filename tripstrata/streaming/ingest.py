"""Incremental ingestion of landing files as they arrive, without an explicit list of months."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripstrata.plans.build import BuildReport, build
from tripstrata.plans.ingest import get_source_schema
from tripstrata.schemas import RAW_SCHEMA
from tripstrata.sources.landing import (
    SOURCE_PREFIX,
    list_published_files,
    require_readable,
    with_source_metadata,
)
from tripstrata.sources.table import Table
from tripstrata.streaming.runs import process_pending_batches, read_stream
from tripstrata.warehouse import Warehouse


def ingest_new_files(raw_table: Table, landing_dir: str, checkpoint_dir: str) -> None:
    """Load each file that has arrived since the last run into RAW, exactly once.

    Files already in RAW are skipped, even with a new checkpoint or when a batch is replayed after
    an interruption. To reload a republished file, use a forced ``ingest_months``.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        raw_table.append(batch_df.withColumn("loaded_at", lit(datetime.now(UTC))))

    process_pending_batches(
        _stream_new_records(raw_table, landing_dir), checkpoint_dir, load_batch
    )


def ingest_and_build(
    warehouse: Warehouse,
    landing_dir: str,
    lookups: Mapping[str, DataFrame],
    checkpoint_dir: str,
    get_load_time: Callable[[str], datetime] = lambda _file_name: datetime.now(UTC),
) -> BuildReport:
    """Load files like ``ingest_new_files``, but one at a time, with a quality-gated build after each.

    Each build writes the new file's month and any months where it changes the rank of a duplicate.

    Returns the last build's report. If there are no new files, one build still runs to complete any
    run that was interrupted after a load; otherwise that build writes no trips.
    """
    raw_table = warehouse.table("trips_raw")
    reports = []

    def load_and_build(batch_df: DataFrame, _batch_id: int) -> None:
        if first_row := batch_df.select("source_file").first():
            loaded_at = get_load_time(first_row.source_file.removeprefix(SOURCE_PREFIX))
            raw_table.append(batch_df.withColumn("loaded_at", lit(loaded_at)))
            reports.append(build(warehouse, lookups, changed_only=True))

    process_pending_batches(
        _stream_new_records(raw_table, landing_dir, maxFilesPerTrigger=1),
        checkpoint_dir,
        load_and_build,
    )
    return reports[-1] if reports else build(warehouse, lookups, changed_only=True)


def _stream_new_records(
    raw_table: Table, landing_dir: str, **options: int
) -> DataFrame:
    """Stream records from files not yet in RAW. Already loaded files are pruned without being opened."""
    published_files = list_published_files(raw_table.spark, landing_dir)
    raw_table.declare(RAW_SCHEMA)
    loaded_paths = raw_table.partitions() - {None}
    loaded_files = {path.rpartition("/")[2] for path in loaded_paths}
    loaded_files |= {
        name
        for name in published_files
        if any(path.endswith(name) for path in loaded_paths)
    }
    require_readable(
        raw_table.spark,
        landing_dir,
        [name for name in published_files if name not in loaded_files],
    )
    source_schema = get_source_schema(raw_table)
    stream_df = read_stream(
        raw_table.spark,
        landing_dir,
        source_schema,
        pathGlobFilter="*.parquet",
        **options,
    )
    return with_source_metadata(
        stream_df.filter(~col("_metadata.file_name").isin(sorted(loaded_files)))
    )
