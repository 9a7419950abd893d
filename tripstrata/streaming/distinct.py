"""Streaming deduplication of RAW rows. Exact duplicates are dropped however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstrata.operators.copies import (
    FINGERPRINT_COLUMNS,
    DedupSpec,
    first_copies,
    split_duplicate_candidates,
    with_fingerprint,
)
from tripstrata.operators.merge import collect_distinct_values
from tripstrata.schemas import TRIP_COLUMNS
from tripstrata.sources.table import Table
from tripstrata.streaming.runs import (
    DAY,
    get_or_create_daily_table,
    process_pending_batches,
    with_pickup_day,
)

TRIP_DEDUP_SPEC = DedupSpec(
    TRIP_COLUMNS,
    anchor="tpep_pickup_datetime",
    marks=("tpep_dropoff_datetime", "total_amount"),
)


def deduplicate_trips(raw_rows: DataFrame, folder: str) -> DataFrame:
    """Write deduplicated trips to ``<folder>/trips`` and return that table."""
    trips_df = with_pickup_day(raw_rows, TRIP_DEDUP_SPEC.anchor)
    trips_table = get_or_create_daily_table(
        with_fingerprint(trips_df, TRIP_DEDUP_SPEC), f"{folder}/trips"
    )
    process_pending_batches(
        trips_df,
        f"{folder}/checkpoint",
        lambda batch_df, _: _append_new_trips(trips_table, batch_df),
    )
    return trips_table.read().drop(DAY, *FINGERPRINT_COLUMNS)


def _append_new_trips(trips_table: Table, batch_df: DataFrame) -> None:
    """Idempotently append trips not yet in the table. Only duplicate candidates are ranked and joined."""
    existing_df = trips_table.read(collect_distinct_values(batch_df, DAY))
    candidates_df, unique_df = split_duplicate_candidates(
        batch_df, TRIP_DEDUP_SPEC, existing_df
    )
    deduplicated_df = with_fingerprint(
        first_copies(candidates_df, TRIP_DEDUP_SPEC), TRIP_DEDUP_SPEC
    )
    new_df = deduplicated_df.join(
        existing_df.select(*FINGERPRINT_COLUMNS), list(FINGERPRINT_COLUMNS), "left_anti"
    ).drop(*FINGERPRINT_COLUMNS)
    trips_table.append(
        with_fingerprint(
            unique_df.unionByName(new_df).hint("rebalance", DAY), TRIP_DEDUP_SPEC
        )
    )
