"""Streaming job that matches reversals to the trips they cancel, regardless of arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tripstrata.layers.silver import standardize
from tripstrata.operators.merge import append_rows, collect_distinct_values, merge_rows
from tripstrata.operators.salting import salted_join
from tripstrata.operators.sieve import BloomFilter
from tripstrata.quality.reversals import MATCH_KEY, with_match_key
from tripstrata.schemas import ROW_ID
from tripstrata.session import cached, run_concurrently
from tripstrata.sources.table import Table
from tripstrata.streaming.runs import (
    DAY,
    get_or_create_daily_table,
    process_pending_batches,
    with_pickup_day,
)

_KEY = [DAY, *MATCH_KEY]


def track_reversal_matches(raw_rows: DataFrame, folder: str) -> DataFrame:
    """Upsert matched reversals into ``<folder>/matches`` and return that table.

    The ``twins`` column counts the positive-amount trips that share a reversal's match key.

    A stream-stream join would hold all rows in state and emit every pair. Instead, each batch appends
    its reversals and its positive trip counts per match key to two tables. Matches are recomputed only
    for the keys in the batch, and only daily partitions with a changed match are rewritten.
    """
    keyed_df = with_pickup_day(with_match_key(standardize(raw_rows)), "pickup_datetime")
    matchable_df = keyed_df.select(*_KEY, *ROW_ID, "total_amount").filter(
        "pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND total_amount != 0"
    )
    reversals_table = get_or_create_daily_table(
        _filter_reversals(_with_batch_id(matchable_df, 0)), f"{folder}/reversals"
    )
    trip_counts_table = get_or_create_daily_table(
        _count_positive_trips(_with_batch_id(matchable_df, 0)), f"{folder}/twins"
    )
    matches_table = get_or_create_daily_table(
        _join_reversals(reversals_table.read(()), trip_counts_table.read(())),
        f"{folder}/matches",
    )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(_with_batch_id(rows, batch_id)) as batch_df:
            days = collect_distinct_values(batch_df, DAY)
            appends = (reversals_table, _filter_reversals(batch_df)), (
                trip_counts_table,
                _count_positive_trips(batch_df),
            )
            run_concurrently(
                rows.sparkSession,
                [
                    partial(_append_idempotent, *args, days, batch_id)
                    for args in appends
                ],
            )
            with cached(reversals_table.read(days)) as reversals_df:
                upsert_matches(batch_df, reversals_df)

    def upsert_matches(batch_df: DataFrame, reversals_df: DataFrame) -> None:
        # Few trips are reversed, so a Bloom filter drops most rows before the joins sort them.
        key_hash = xxhash64(*MATCH_KEY)
        bloom_filter = BloomFilter(reversals_df.select(key_hash))
        batch_candidates_df, _ = bloom_filter.split(batch_df, key_hash)
        with cached(
            reversals_df.join(batch_candidates_df, _KEY, "left_semi")
        ) as affected_reversals_df:
            days = collect_distinct_values(affected_reversals_df, DAY)
            candidate_counts_df, _ = bloom_filter.split(
                trip_counts_table.read(days), key_hash
            )
            with cached(
                _join_reversals(affected_reversals_df, candidate_counts_df)
            ) as updates_df:
                merge_rows(
                    matches_table, MATCH_KEY, days, delete=updates_df, insert=updates_df
                )

    process_pending_batches(matchable_df, f"{folder}/checkpoint", process_batch)
    return matches_table.read().select(
        *ROW_ID, "pickup_datetime", "total_amount", "twins"
    )


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("long"))


def _append_idempotent(
    table: Table, rows: DataFrame, days: list, batch_id: int
) -> None:
    """Append a batch unless already committed. Appends are atomic, so finding one of its rows is enough."""
    if table.read(days).filter(col("batch_id") == batch_id).isEmpty():
        append_rows(table, rows)


def _filter_reversals(rows: DataFrame) -> DataFrame:
    return rows.filter("total_amount < 0")


def _count_positive_trips(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("total_amount > 0")
        .groupBy(*_KEY, "batch_id")
        .agg(count("*").alias("twins"))
    )


def _join_reversals(reversals_df: DataFrame, trip_counts_df: DataFrame) -> DataFrame:
    matched_counts_df = trip_counts_df.join(
        reversals_df.select(_KEY).distinct(), _KEY, "left_semi"
    )
    totals_df = matched_counts_df.groupBy(_KEY).agg(F.sum("twins").alias("twins"))
    return salted_join(reversals_df.drop("batch_id"), totals_df, _KEY, ROW_ID)
