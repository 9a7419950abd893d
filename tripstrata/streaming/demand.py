"""Streaming aggregation of hourly trip counts and revenue per pickup borough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tripstrata.functions.clock import hour_start, month_start
from tripstrata.functions.measures import exact_sum
from tripstrata.operators.merge import collect_distinct_values, merge_rows
from tripstrata.session import cached, configured
from tripstrata.sources.table import Table
from tripstrata.streaming.runs import create_available_now_writer
from tripstrata.streaming.validation import validate_by_file_month

DEMAND_KEY = ("pickup_hour", "borough")
# The aggregate's size does not depend on trip volume, so a monthly partition is cheap to rewrite.
MONTH_COLUMN = "pickup_month"
# A query opens one state store per shuffle partition, and that count is fixed on its first run.
# Tasks shuffle only partial aggregates per key, so a few partitions are enough at any scale.
STATE_PARTITIONS = 8


def track_hourly_demand(
    raw_rows: DataFrame, zone_lookup: DataFrame, folder: str
) -> DataFrame:
    """Aggregate valid records, including duplicates, into ``<folder>/demand`` and return that table.

    Streaming state is one row per hour and borough, regardless of trip volume. Each batch upserts
    the full totals for the hours it changed, so replays are idempotent.
    """
    boroughs_df = zone_lookup.selectExpr("locationid AS pickup_location_id", "borough")
    totals_df = (
        validate_by_file_month(raw_rows)
        .filter("rejection_reason IS NULL AND pickup_datetime IS NOT NULL")
        .join(boroughs_df, "pickup_location_id", "left")
        .groupBy(hour_start("pickup_datetime").alias("pickup_hour"), "borough")
        .agg(count("*").alias("trips"), exact_sum("total_amount").alias("revenue"))
    )
    demand_df = totals_df.withColumn(MONTH_COLUMN, month_start("pickup_hour"))
    demand_table = Table(raw_rows.sparkSession, f"{folder}/demand", MONTH_COLUMN)
    demand_table.declare(demand_df.schema)

    def upsert(updates_df: DataFrame, _batch_id: int) -> None:
        with cached(updates_df):
            if months := collect_distinct_values(updates_df, MONTH_COLUMN):
                merge_rows(
                    demand_table,
                    DEMAND_KEY,
                    months,
                    delete=updates_df,
                    insert=updates_df,
                )

    writer = (
        create_available_now_writer(demand_df, f"{folder}/checkpoint")
        .outputMode("update")
        .foreachBatch(upsert)
    )
    with configured(
        raw_rows.sparkSession, "spark.sql.shuffle.partitions", str(STATE_PARTITIONS)
    ):
        query = writer.start()
    query.awaitTermination()
    return demand_table.read().drop(MONTH_COLUMN)
