"""Table comparisons. Each side is aggregated first to keep hot keys from skewing a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from tripstrata.functions.paths import ends_with_any, matching_suffixes
from tripstrata.operators.reshape import combine_aggregates


def row_count(df: DataFrame, output_column: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias(output_column))


def count_by(df: DataFrame, key: str, output_column: str = "row_count") -> DataFrame:
    """Count rows grouped by ``key``."""
    return df.groupBy(key).agg(count("*").alias(output_column))


def count_tables_by(key: str, **tables: DataFrame) -> DataFrame:
    """Count rows by ``key``, with one column per named table. The count is null for a missing key."""
    return combine_aggregates(
        *(count_by(df, key, name) for name, df in tables.items()), by=[key]
    )


def find_count_mismatches(key: str, **tables: DataFrame) -> DataFrame:
    """Return the rows of ``count_tables_by`` where the counts differ between tables."""
    first, *others = tables
    return count_tables_by(key, **tables).filter(
        " OR ".join(f"NOT {first} <=> {name}" for name in others)
    )


def summarize_file_loads(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` and ``last_loaded_at`` for each ``source_file``."""
    return df.groupBy("source_file").agg(
        count("*").alias("row_count"), F.max("loaded_at").alias("last_loaded_at")
    )


def summarize_loads_by_file_name(df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` and ``last_loaded_at`` for each file name, matched by path suffix."""
    loads_df = summarize_file_loads(df.filter(ends_with_any("source_file", file_names)))
    matched_df = loads_df.withColumn(
        "file_name", explode(matching_suffixes("source_file", file_names))
    )
    return matched_df.groupBy("file_name").agg(
        F.sum("row_count").alias("row_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def find_changed_files(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the source files that are missing from the target or have an older load time there.

    Files deleted from the source are not reported; only a full refresh removes them.
    """
    source_files_df = summarize_file_loads(source_df).toDF(
        "source_file", "rows_to_insert", "source_loaded_at"
    )
    target_files_df = summarize_file_loads(target_df).toDF(
        "held_file", "held_rows", "target_loaded_at"
    )
    return (
        source_files_df.join(target_files_df, expr("source_file <=> held_file"), "left")
        .filter("target_loaded_at IS NULL OR source_loaded_at > target_loaded_at")
        .selectExpr(
            "source_file",
            "if(held_rows IS NULL, 'new', 'reloaded') AS reason",
            "source_loaded_at",
            "target_loaded_at",
            "rows_to_insert",
            "coalesce(held_rows, 0) AS rows_to_delete",
        )
    )


def count_record_changes(
    old_df: DataFrame, new_df: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Count the records kept, removed and added from ``old_df`` to ``new_df``, grouped by ``by``.

    Records are compared on ``columns`` with null-safe equality. Duplicates are counted individually.
    """
    combined_df = old_df.selectExpr(by, *columns, "1 AS old", "0 AS new").union(
        new_df.selectExpr(by, *columns, "0 AS old", "1 AS new")
    )
    counts_df = combined_df.groupBy(by, *columns).agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    return counts_df.groupBy(by).agg(
        expr("sum(least(old, new)) AS kept_rows"),
        expr("sum(greatest(old - new, 0)) AS removed_rows"),
        expr("sum(greatest(new - old, 0)) AS added_rows"),
    )
