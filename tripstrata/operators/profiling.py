"""Column profiles, each computed in one scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from tripstrata.functions.predicates import Domain, in_domain_sql
from tripstrata.operators.reshape import combine_aggregates, aggregate_and_unpivot

# A KLL sketch of this size has a normalized rank error below 1 in 20,000.
TAIL_SKETCH_SIZE = 65_535
# With 2**14 registers, distinct counts have a standard error of 0.8 percent.
SKETCH_BITS = 14
# Sketches are merged in two stages: within groups of this many scan tasks, then across groups.
SKETCH_FAN_IN = 1_024


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the table's ``row_count`` and the ``null_count`` for each ``column_name``."""
    metrics = {
        column: {"row_count": "count(*)", "null_count": f"count(*) - count({column})"}
        for column in columns
    }
    return aggregate_and_unpivot(df, "column_name", metrics)


def profile_nulls_by(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Count rows and nulls per group, largest group first, to help trace nulls to their source."""
    null_counts = (
        expr(f"count(*) - count({column}) AS null_{column}") for column in columns
    )
    counts_df = df.groupBy(key).agg(count("*").alias("row_count"), *null_counts)
    return counts_df.orderBy(desc("row_count"), key)


def domain_profile(df: DataFrame, domains: Mapping[str, Domain]) -> DataFrame:
    """Count in-domain, out-of-domain and null values for each ``column_name``."""
    metrics = {
        column: {
            "inside_rows": f"count_if({in_domain_sql(column, domain)})",
            "outside_rows": f"count_if(NOT {in_domain_sql(column, domain)})",
            "null_rows": f"count(*) - count({column})",
        }
        for column, domain in domains.items()
    }
    return aggregate_and_unpivot(df, "column_name", metrics)


def profile_cardinality(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Return the non-null count and approximate distinct count per group and ``column_name``.

    Fixed-size HyperLogLog sketches are shuffled instead of the values.
    """

    def partial_agg_sql(column: str) -> str:
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"struct(count({column}) AS filled, {sketch} AS sketch) AS {column}"

    metrics = {
        column: {
            "filled_rows": f"sum({column}.filled)",
            "approx_distinct": f"hll_sketch_estimate(hll_union_agg({column}.sketch))",
        }
        for column in columns
    }
    return aggregate_and_unpivot(
        _partial_aggregate(df, map(partial_agg_sql, columns), by),
        "column_name",
        metrics,
        by=[by],
    )


def tail_profile(df: DataFrame, percentiles: Mapping[str, float]) -> DataFrame:
    """Return one row with each column's approximate percentile and maximum, ignoring nulls and NaN.

    ``{"total": 0.999}`` produces the columns ``total_p999`` and ``total_max``.
    """
    partial_aggs, final_aggs = [], []
    for column, quantile in percentiles.items():
        value = f"if(isnan({column}), NULL, {column})"
        sketch = f"kll_sketch_agg_double(double({value}), {TAIL_SKETCH_SIZE})"
        partial_aggs.append(
            f"struct(max({value}) AS greatest, {sketch} AS sketch) AS {column}"
        )
        merged_sketch = f"kll_merge_agg_double({column}.sketch, {TAIL_SKETCH_SIZE})"
        max_value = f"max({column}.greatest)"
        percentile = f"if({max_value} IS NULL, NULL, kll_sketch_get_quantile_double({merged_sketch}, {quantile}))"
        suffix = f"{100 * quantile:g}".replace(".", "")
        final_aggs += [
            f"{percentile} AS {column}_p{suffix}",
            f"{max_value} AS {column}_max",
        ]
    return _partial_aggregate(df, partial_aggs).selectExpr(*final_aggs)


def count_rows_and_distinct(df: DataFrame, **distinct_columns: str) -> DataFrame:
    """Return one row with ``row_count`` and an exact distinct count for each ``alias=column`` pair.

    Rows are counted per value before the shuffle, so a hot key is shuffled only once per task.
    """

    def count_distinct(alias: str, column: str) -> DataFrame:
        counts_df = df.groupBy(column).count()
        return counts_df.selectExpr(
            "coalesce(sum(count), 0) AS row_count", f"count({column}) AS {alias}"
        )

    return combine_aggregates(
        *(count_distinct(alias, column) for alias, column in distinct_columns.items())
    )


def _partial_aggregate(df: DataFrame, aggregates: Iterable[str], *by: str) -> DataFrame:
    """Aggregate within groups of scan tasks, so that no single task has to merge every sketch."""
    bucketed_df = df.withColumn(
        "_lane", expr(f"spark_partition_id() DIV {SKETCH_FAN_IN}")
    )
    return bucketed_df.groupBy("_lane", *by).agg(*map(expr, aggregates))
