"""Incrementally merge RAW changes into the fact table, which is cheaper than a full rebuild.

A merge bypasses the quality gates and does not update Bronze or Silver, so the layers only reconcile
again after the next build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tripstrata.functions.clock import date_key
from tripstrata.functions.measures import exact_sum
from tripstrata.layers import bronze, gold, silver
from tripstrata.operators.merge import (
    collect_distinct_values,
    isin_null_safe,
    merge_rows,
)
from tripstrata.operators.reshape import combine_aggregates
from tripstrata.session import cached, configured, get_shuffle_partitions
from tripstrata.sources.literals import create_local_df
from tripstrata.sources.table import Table

# The diff sorts full trip rows, so roughly cap the rows per task regardless of the session config.
ROWS_PER_TASK = 500_000


def merge_fact(
    fact: Table, raw: DataFrame, changed_rows: DataFrame | None = None
) -> DataFrame:
    """Insert and delete trips so ``fact`` matches a rebuild from ``raw``; return a per-period report.

    ``changed_rows`` holds the RAW rows added or removed since the table was last in sync, such as both
    versions of a reloaded file. Duplicates share a pickup time, so only the pickup dates of those rows
    are deduplicated and compared. If it is omitted, all dates are processed. Unchanged months are not
    rewritten, a month with no remaining trips is dropped, and the merge is idempotent.
    """
    fact.recover()
    existing = fact.read()
    if changed_rows is not None:
        raw_date_key = date_key("tpep_pickup_datetime")
        affected_dates = collect_distinct_values(changed_rows, raw_date_key)
        raw = raw.filter(isin_null_safe(raw_date_key, affected_dates))
        existing = existing.filter(
            isin_null_safe(col("pickup_date_key"), affected_dates)
        )
    deduplicated = silver.leading_trips(bronze.to_bronze(raw), in_place=True)
    expected = gold.fact_trips(silver.valid_trips(deduplicated))
    num_partitions = max(
        get_shuffle_partitions(fact.spark), raw.count() // ROWS_PER_TASK
    )

    with (
        configured(fact.spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        cached(_diff_trips(existing, expected)) as changes,
    ):
        per_period = changes.groupBy("source_period")
        counts = per_period.agg(count("is_wanted"), count("is_stored")).collect()
        if counts:
            merge_rows(
                fact,
                ["trip_key"],
                [row.source_period for row in counts],
                delete=changes.filter("is_stored"),
                insert=changes.filter("is_wanted").select(expected.columns),
            )
    change_counts = create_local_df(
        fact.spark, counts, "source_period date, inserted long, deleted long"
    )
    return _build_merge_report(change_counts, fact.read())


def _diff_trips(existing: DataFrame, expected: DataFrame) -> DataFrame:
    """Return trips present on only one side. A change of period yields a delete and an insert."""
    existing_keys = existing.selectExpr(
        "trip_key AS held_key", "source_period AS held_in", "true AS is_stored"
    )
    join_condition = expr("trip_key = held_key AND source_period <=> held_in")
    coalesced_keys = {
        "trip_key": coalesce("trip_key", "held_key"),
        "source_period": coalesce("source_period", "held_in"),
    }
    joined = expected.withColumn("is_wanted", lit(True)).join(
        existing_keys, join_condition, "full"
    )
    return joined.filter("is_wanted IS NULL OR is_stored IS NULL").withColumns(
        coalesced_keys
    )


def _build_merge_report(moves: DataFrame, fact: DataFrame) -> DataFrame:
    totals_after = fact.groupBy("source_period").agg(
        count("*").alias("rows_after"), exact_sum("total_amount").alias("revenue_after")
    )
    periods = combine_aggregates(moves, totals_after, by=["source_period"]).fillna(0)
    kept_expr = "rows_after - inserted AS kept"
    return periods.selectExpr(*moves.columns, kept_expr, "rows_after", "revenue_after")
