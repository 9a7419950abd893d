"""Revenue by month, payment type and vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, when

from tripstrata.dictionary import PAID_PAYMENT_TYPES
from tripstrata.functions.measures import exact_sum, percent
from tripstrata.layers.gold import PAYMENT_TYPE, PICKUP_DATE
from tripstrata.layers.silver import AMOUNT_COLUMNS
from tripstrata.operators.star import join_dimension


def revenue_by_month_payment(
    fact: DataFrame, dim_date: DataFrame, dim_payment_type: DataFrame
) -> DataFrame:
    """Return trip count and revenue per pickup month and payment type, each month's most used first."""
    daily = fact.groupBy("pickup_date_key", "payment_type_id").agg(
        count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    daily = join_dimension(daily, PICKUP_DATE, dim_date, ["year_month"])
    daily = join_dimension(
        daily, PAYMENT_TYPE, dim_payment_type, ["payment_type_description"]
    )
    return (
        daily.groupBy("year_month", "payment_type_description")
        .agg(F.sum("trips").alias("trips"), exact_sum("revenue").alias("revenue"))
        .withColumn(
            "revenue_millions", expr("CAST(revenue * 0.000001 AS decimal(16,2))")
        )
        .orderBy("year_month", desc("trips"), "payment_type_description")
    )


def payment_growth(monthly: DataFrame, base_month: str, later_month: str) -> DataFrame:
    """Compute trip count growth per payment type between two months of ``revenue_by_month_payment``."""
    month_by_alias = {"base_trips": base_month, "later_trips": later_month}
    trip_count_exprs = (
        F.sum(when(col("year_month") == month, col("trips")).otherwise(0)).alias(name)
        for name, month in month_by_alias.items()
    )
    return (
        monthly.filter(col("year_month").isin(base_month, later_month))
        .groupBy("payment_type_description")
        .agg(*trip_count_exprs)
        .withColumn(
            "growth_pct", percent(expr("later_trips - base_trips"), col("base_trips"))
        )
    )


def components_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up all ten amount columns by year, quarter and vendor, with subtotals and a grand total."""
    daily = fact.groupBy("pickup_date_key", "vendor_id").agg(
        count("*").alias("trips"),
        count_if(col("payment_type_id").isin(*PAID_PAYMENT_TYPES)).alias("paid_trips"),
        *(expr(f"sum({amount}) AS {amount}") for amount in AMOUNT_COLUMNS),
    )
    # grouping_id sets one bit per rolled-up column, so the bit count gives the rollup level.
    rollup_level = expr(
        "array('vendor', 'quarter', 'year', 'all')[bit_count(grouping_id())]"
    )
    return (
        join_dimension(daily, PICKUP_DATE, dim_date, ["year", "quarter"], "pickup_")
        .rollup("pickup_year", "pickup_quarter", "vendor_id")
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("trips").alias("trips"),
            F.sum("paid_trips").alias("paid_trips"),
            *(exact_sum(amount).alias(amount) for amount in AMOUNT_COLUMNS),
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )
