"""Ordered validation rules. Each rule maps a label to the condition under which a row fails it.

A condition that evaluates to null is not a failure, so a missing value alone fails no rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, when

from tripstrata.operators.reshape import aggregate_and_unpivot

Rules = Mapping[str, Column]


def first_failed_rule(rules: Rules) -> Column:
    """Return the label of the first rule that a row fails, or null if it passes them all."""
    (first_label, first_condition), *remaining_rules = rules.items()
    failed_rule = when(first_condition, first_label)
    for label, condition in remaining_rules:
        failed_rule = failed_rule.when(condition, label)
    return failed_rule


def rule_overlap(df: DataFrame, rules: Rules) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and fail only it, in one scan."""
    rule_bits = {label: 1 << position for position, label in enumerate(rules)}
    failure_mask = sum(
        when(rules[label], bit).otherwise(0) for label, bit in rule_bits.items()
    )
    mask_counts_df = df.groupBy(failure_mask.alias("broken")).agg(
        count("*").alias("size")
    )

    def count_where_sql(condition: str) -> str:
        return f"coalesce(sum(size) FILTER (WHERE {condition}), 0)"

    metrics = {
        label: {
            "rule_order": str(bit.bit_length()),
            "rows_breaking": count_where_sql(f"broken & {bit} = {bit}"),
            "rows_first": count_where_sql(f"broken & {2 * bit - 1} = {bit}"),
            "rows_only": count_where_sql(f"broken = {bit}"),
        }
        for label, bit in rule_bits.items()
    }
    return aggregate_and_unpivot(mask_counts_df, "rule_label", metrics)
