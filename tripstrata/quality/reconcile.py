"""Reconciliation checks that detect missing or duplicated rows between layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr

from tripstrata.dictionary import VALID
from tripstrata.functions.paths import matching_suffixes
from tripstrata.layers.bronze import restore_lineage_names
from tripstrata.operators.compare import find_count_mismatches, row_count
from tripstrata.operators.profiling import count_rows_and_distinct
from tripstrata.operators.reshape import combine_aggregates, union_with_label
from tripstrata.sources.landing import file_name_for_month
from tripstrata.sources.literals import create_local_df
from tripstrata.warehouse import Tables


def raw_against_bronze(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return files whose RAW and Bronze row counts differ, including files in only one layer."""
    return find_count_mismatches(
        "source_file", raw_rows=raw, bronze_rows=restore_lineage_names(bronze)
    )


def check_file_integrity(df: DataFrame, by: str = "source_file") -> DataFrame:
    """Compute per-file metrics to detect partial loads. More rows than row numbers means duplicates."""
    return df.groupBy(by).agg(
        count("*").alias("row_count"),
        count_distinct("source_row_number").alias("distinct_row_numbers"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.sum("total_amount").alias("total_sum"),
    )


def check_month_integrity(raw: DataFrame, months: Sequence[str]) -> DataFrame:
    """Run ``check_file_integrity`` per requested ``load_month``, with counts of 0 if missing from RAW."""
    file_names = {month: file_name_for_month(month) for month in months}
    matched_rows = raw.withColumn(
        "file_name", explode(matching_suffixes("source_file", file_names.values()))
    )
    requested_files = create_local_df(
        raw.sparkSession, file_names.items(), "load_month string, file_name string"
    )
    metrics = requested_files.join(
        check_file_integrity(matched_rows, "file_name"), "file_name", "left"
    )
    return metrics.drop("file_name").fillna(0, ["row_count", "distinct_row_numbers"])


def reconcile_bronze_silver(
    bronze: DataFrame, summary: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return one row with ``passed`` true if the summary's total matches Bronze and its valid count Silver.

    An empty summary counts as 0 rows, so the check fails if Bronze is not empty.
    """
    summary_counts = summary.selectExpr(
        "coalesce(sum(row_count), 0) AS classified_rows",
        f"coalesce(sum(row_count) FILTER (WHERE quality_result = '{VALID}'), 0) AS valid_rows",
    )
    counts = combine_aggregates(
        row_count(bronze, "bronze_rows"),
        summary_counts,
        row_count(silver, "silver_rows"),
    )
    passed = expr("bronze_rows = classified_rows AND valid_rows = silver_rows")
    return counts.withColumn("passed", passed)


def reconcile_silver_fact(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row with ``passed`` true if the Silver and fact table row counts match."""
    counts = combine_aggregates(
        row_count(silver, "silver_rows"), row_count(fact, "fact_rows")
    )
    return counts.withColumn("passed", expr("silver_rows = fact_rows"))


def layer_counts(tables: Tables) -> DataFrame:
    """Count rows, distinct files and distinct trips per trip table, with null where the key is absent."""
    distinct_columns = {"distinct_files": "source_file", "distinct_trips": "trip_id"}
    counts = {
        "trips_raw": count_rows_and_distinct(
            tables.read("trips_raw"), distinct_files="source_file"
        ),
        "bronze_trips": count_rows_and_distinct(
            tables.read("bronze_trips"), distinct_files="_source_file"
        ),
        "silver_audit": count_rows_and_distinct(
            tables.assessed_trips(), **distinct_columns
        ),
        "silver_trips": count_rows_and_distinct(
            tables.read("silver_trips"), **distinct_columns
        ),
        "fact_trips": count_rows_and_distinct(
            tables.read("fact_trips"), distinct_trips="trip_key"
        ),
    }
    return union_with_label("table_name", counts)
