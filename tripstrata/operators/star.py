"""Joins between a fact table and its dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tripstrata.operators.reshape import union_by_name

# Foreign key column -> single-column DataFrame of valid parent keys.
ParentKeys = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DimensionRole:
    """One role of a dimension: the fact table's ``foreign_key`` references ``dimension.key``."""

    foreign_key: str
    dimension: str
    key: str


def join_dimension(
    fact_df: DataFrame,
    role: DimensionRole,
    dim_df: DataFrame,
    attributes: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Inner-join a dimension's attributes to the fact table.

    ``prefix`` distinguishes the roles of a role-playing dimension, as in ``pickup_borough``.
    """
    attribute_exprs = (
        f"{attribute} AS {prefix}{attribute}" for attribute in attributes
    )
    return fact_df.join(
        dim_df.selectExpr(f"{role.key} AS {role.foreign_key}", *attribute_exprs),
        role.foreign_key,
    )


def with_unknown_member(dim_df: DataFrame, **member: int | str) -> DataFrame:
    """Append the unknown member that undocumented codes map to. Existing rows are left unchanged."""
    member_cols = (lit(value).alias(column) for column, value in member.items())
    unknown_df = dim_df.sparkSession.range(1, numPartitions=1).select(*member_cols)
    return dim_df.unionByName(unknown_df, allowMissingColumns=True)


def find_orphan_rows(
    df: DataFrame, id_columns: Sequence[str], parent_keys: ParentKeys
) -> DataFrame:
    """Return one row per record and non-null foreign key that has no matching parent key."""
    keys_df = df.select(*id_columns, _explode_foreign_keys(parent_keys)).filter(
        "missing_key IS NOT NULL"
    )
    return _anti_join_parents(keys_df, parent_keys).select(
        *id_columns, "column_name", "missing_key"
    )


def count_orphan_keys(df: DataFrame, parent_keys: ParentKeys) -> DataFrame:
    """Return the ``row_count`` for each orphaned foreign key value, including null.

    All foreign keys share one scan. Rows are counted per value before the join, which reduces a hot
    key to a single row.
    """
    keys_df = df.select(_explode_foreign_keys(parent_keys))
    counts_df = keys_df.groupBy("position", "missing_key").agg(
        count("*").alias("row_count")
    )
    return _anti_join_parents(counts_df, parent_keys).select(
        "column_name", "missing_key", "row_count"
    )


def _explode_foreign_keys(parent_keys: ParentKeys) -> Column:
    """Explode to one row per foreign key, identified by position (much cheaper to hash than a name)."""
    return expr(
        f"posexplode(array({', '.join(parent_keys)})) AS (position, missing_key)"
    )


def _anti_join_parents(keys_df: DataFrame, parent_keys: ParentKeys) -> DataFrame:
    valid_keys_df = union_by_name(
        parent_df.toDF("missing_key").selectExpr(
            f"{position} AS position", "*", "true AS is_known"
        )
        for position, parent_df in enumerate(parent_keys.values())
    )
    # Use a left join and null filter, because Spark would push an anti join below the aggregation.
    unmatched_df = keys_df.join(
        valid_keys_df, ["position", "missing_key"], "left"
    ).filter("is_known IS NULL")
    return unmatched_df.withColumn(
        "column_name", lit(list(parent_keys))[col("position")]
    )
