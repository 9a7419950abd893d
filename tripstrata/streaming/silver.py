"""Incrementally maintain the Silver table so it matches a full rebuild from all rows seen so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tripstrata.layers.silver import TRIP_IDENTITY
from tripstrata.operators.copies import DedupSpec, first_copies, dedup_priority
from tripstrata.operators.merge import append_rows, collect_distinct_values, merge_rows
from tripstrata.operators.sieve import build_duplicate_filter
from tripstrata.schemas import LINEAGE_COLUMNS
from tripstrata.session import cached
from tripstrata.sources.table import Table
from tripstrata.streaming.runs import (
    DAY,
    get_or_create_daily_table,
    process_pending_batches,
    with_pickup_day,
)
from tripstrata.streaming.validation import validate_by_file_month

TOP_RANKED_COLUMNS = (DAY, "trip_id", *LINEAGE_COLUMNS)
_TRIP_ID_DEDUP_SPEC = DedupSpec(["trip_id"], anchor="trip_id")


def maintain_silver(raw_rows: DataFrame, folder: str) -> DataFrame:
    """Upsert and delete trips in ``<folder>/silver_trips``, and return that table.

    Duplicates are ranked by lineage, not arrival order. ``<folder>/leaders`` tracks every record
    that has ranked first for its trip. This includes rejected records, because they still
    suppress valid but lower-priority duplicates.
    """
    dated_df = with_pickup_day(raw_rows, TRIP_IDENTITY.anchor)
    validated_df = validate_by_file_month(dated_df)
    silver_table = get_or_create_daily_table(
        _filter_valid(validated_df), f"{folder}/silver_trips"
    )
    top_ranked_table = get_or_create_daily_table(
        validated_df.select(*TOP_RANKED_COLUMNS), f"{folder}/leaders"
    )
    process_pending_batches(
        dated_df,
        f"{folder}/checkpoint",
        lambda batch_df, _: _upsert_batch(silver_table, top_ranked_table, batch_df),
    )
    return silver_table.read().drop(DAY)


def _upsert_batch(
    silver_table: Table, top_ranked_table: Table, batch_df: DataFrame
) -> None:
    """Upsert a micro-batch into Silver and record its top-ranked rows.

    Silver is written first: until the top-ranked table is updated, a replay selects the same rows
    to upsert.

    The batch is shuffled once, by day. Trips that are unique in the batch and absent from both
    tables are inserted directly; only the remaining rows are ranked and joined.
    """
    id_hash = xxhash64("trip_id")
    with cached(
        validate_by_file_month(batch_df.hint("rebalance", DAY))
    ) as validated_df:
        days = collect_distinct_values(validated_df, DAY)
        top_ranked_df = top_ranked_table.read(days)
        existing_hashes_df = top_ranked_df.select(id_hash).union(
            silver_table.read(days).select(id_hash)
        )
        duplicate_filter = build_duplicate_filter(
            validated_df.select(id_hash), existing_hashes_df
        )
        (candidates_df, new_df), (existing_df, _) = duplicate_filter.split(
            validated_df, id_hash
        ), duplicate_filter.split(top_ranked_df, id_hash)
        with cached(_select_upsert_rows(candidates_df, existing_df)) as upsert_df:
            merge_rows(
                silver_table,
                ["trip_id"],
                days,
                delete=upsert_df,
                insert=_filter_valid(upsert_df),
                arranged=_filter_valid(new_df),
            )
            append_rows(
                top_ranked_table,
                upsert_df.select(*TOP_RANKED_COLUMNS),
                arranged=new_df.select(*TOP_RANKED_COLUMNS),
            )


def _select_upsert_rows(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    deduplicated_df = first_copies(candidates_df, _TRIP_ID_DEDUP_SPEC).alias("new")
    existing_takes_precedence = expr("new.trip_id = old.trip_id") & (
        dedup_priority("old.") >= dedup_priority("new.")
    )
    return deduplicated_df.join(
        existing_df.alias("old"), existing_takes_precedence, "left_anti"
    )


def _filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("rejection_reason IS NULL").drop(
        "rejection_reason", "source_row_number"
    )
