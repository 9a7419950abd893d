"""Exact sums and means of decimal measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

SUM_TYPE = "decimal(22,2)"


def exact_sum(measure: Column | str) -> Column:
    """Sum a scale-2 decimal measure, or return null if it has no values. Rollups keep the same type."""
    return F.sum(measure).cast(SUM_TYPE)


def sum_or_zero(measure: Column | str) -> Column:
    """Like ``exact_sum``, but return 0 if there are no values."""
    return coalesce(F.sum(measure), lit(0)).cast(SUM_TYPE)


def partial_mean_aggregates(*measures: str) -> list[Column]:
    """Aggregate measures to ``<measure>_sum`` and ``<measure>_count``.

    Unlike means, these can be re-aggregated, using ``mean`` or ``rounded_mean``.
    """
    return [
        expr(f"{agg_func}({measure}) AS {measure}_{agg_func}")
        for measure in measures
        for agg_func in ("sum", "count")
    ]


def mean(measure: str) -> Column:
    """Return the unrounded mean from ``partial_mean_aggregates``, or null if there are no values."""
    return ratio(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def rounded_mean(measure: str, precision: int, scale: int) -> Column:
    """Like ``mean``, but round once, half away from zero. ``round(avg(...))`` would round twice."""
    exact_mean = try_divide(exact_sum(f"{measure}_sum"), F.sum(f"{measure}_count"))
    return exact_mean.cast(f"decimal({precision},{scale})")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or null if the total is 0."""
    return ratio(part * 100, total)
