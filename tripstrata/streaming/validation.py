"""Validate incoming records and route them to the accepted or quarantine sink."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tripstrata.functions.paths import period_from_path
from tripstrata.layers.silver import validate_trips
from tripstrata.operators.reshape import union_with_label
from tripstrata.streaming.runs import create_available_now_writer

SINK_FILTERS = {
    "accepted": "rejection_reason IS NULL",
    "quarantine": "rejection_reason IS NOT NULL",
}


def validate_by_file_month(
    records: DataFrame, file_column: str = "source_file"
) -> DataFrame:
    """Standardize raw records and validate them against the month in their source file name."""
    columns = records.columns
    columns.insert(
        columns.index(file_column) + 1,
        period_from_path(file_column).alias("source_period"),
    )
    return validate_trips(records.select(columns))


def validate_and_quarantine(
    records: DataFrame, folder: str, file_column: str = "source_file"
) -> DataFrame:
    """Append valid records to ``<folder>/accepted`` and invalid ones to ``<folder>/quarantine``.

    Validation is row-level and needs no shuffle, so duplicates are not removed. Both tables are
    file sinks with exactly-once semantics. Returns their union with a ``destination`` column.
    """
    validated_df = validate_by_file_month(records, file_column).drop("trip_id")
    with ExitStack() as stack:
        queries = []
        for name, condition in SINK_FILTERS.items():
            writer = create_available_now_writer(
                validated_df.filter(condition), f"{folder}/checkpoints/{name}"
            )
            queries.append(writer.start(f"{folder}/{name}", format="parquet"))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()
    sink_dfs = {
        name: records.sparkSession.read.schema(validated_df.schema).parquet(
            f"{folder}/{name}"
        )
        for name in SINK_FILTERS
    }
    return union_with_label("destination", sink_dfs)
