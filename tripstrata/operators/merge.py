"""Key-based deletes and inserts for partitioned tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripstrata.sources.table import Table


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a partition column or date."""
    return [value for (value,) in df.select(column).distinct().collect()]


def isin_null_safe(column: Column, values: Collection) -> Column:
    """Like ``isin``, but a ``None`` among the values matches null."""
    is_match = column.isin([value for value in values if value is not None])
    return is_match | column.isNull() if None in values else is_match


def filter_by_keys(df: DataFrame, keys_df: DataFrame, *, keep: bool) -> DataFrame:
    """Keep or drop rows matching ``keys_df``, using a null-safe semi or anti join on all its columns."""
    join_condition = " AND ".join(
        f"rows.{column} <=> keys.{column}" for column in keys_df.columns
    )
    join_type = "left_semi" if keep else "left_anti"
    return df.alias("rows").join(keys_df.alias("keys"), expr(join_condition), join_type)


def merge_rows(
    table: Table,
    key: Sequence[str],
    partitions: Collection,
    *,
    delete: DataFrame,
    insert: DataFrame,
    arranged: DataFrame | None = None,
) -> None:
    """Delete the existing rows whose key is in ``delete`` and append ``insert`` in one operation.

    Both DataFrames must include the partition column and fall within ``partitions``. Only the keys
    of those partitions are scanned, and only partitions with deleted rows are rewritten; the others
    have new files appended. ``delete`` is evaluated twice, so cache it if it is expensive.
    Pre-partitioned rows in ``arranged`` are also inserted, as in ``append_rows``.
    """
    delete_keys_df = delete.select(table.partition_by, *key)
    matched_df = filter_by_keys(table.read(partitions), delete_keys_df, keep=True)
    partitions_to_rewrite = collect_distinct_values(matched_df, table.partition_by)
    retained_df = filter_by_keys(
        table.read(partitions_to_rewrite), delete_keys_df, keep=False
    )
    append_rows(
        table,
        retained_df.unionByName(insert),
        dropping=partitions_to_rewrite,
        arranged=arranged,
    )


def append_rows(
    table: Table,
    df: DataFrame,
    dropping: Collection = (),
    arranged: DataFrame | None = None,
) -> None:
    """Rebalance before ``Table.append``, so small partitions get one file and large ones split by size.

    ``arranged`` holds additional rows that are already grouped by partition and skip the shuffle.
    """
    df = df.hint("rebalance", table.partition_by)
    table.append(df if arranged is None else df.unionByName(arranged), dropping)
