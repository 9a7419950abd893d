"""Union and unpivot helpers that let multiple aggregations share one scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from tripstrata.functions.predicates import literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Like ``union_by_name``, with a leading ``label_column`` identifying each row's source DataFrame."""
    return union_by_name(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def combine_aggregates(*aggregate_dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames that have one row per ``by`` key, or a single row, without a join.

    Null keys match each other. If a DataFrame lacks a key, its columns are null for that key.
    """
    combined_df = union_by_name(aggregate_dfs)
    measures = (
        expr(f"max({name}) AS {name}") for name in combined_df.columns if name not in by
    )
    return combined_df.groupBy(*by).agg(*measures)


def aggregate_and_unpivot(
    df: DataFrame,
    label_column: str,
    metrics_by_label: Mapping[str, Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute multiple aggregates in one pass and unpivot them to one row per label and group.

    ``metrics_by_label`` maps each value of ``label_column`` to its named SQL aggregate expressions.
    """
    structs = (
        f"struct({literal(label)} AS {label_column}, "
        + ", ".join(f"{aggregate} AS {name}" for name, aggregate in metrics.items())
        + ")"
        for label, metrics in metrics_by_label.items()
    )
    struct_array = expr(f"array({', '.join(structs)})").alias("lines")
    return df.groupBy(*by).agg(struct_array).select(*by, inline("lines"))
