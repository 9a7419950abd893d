"""Queries for the rows and values that fail data quality checks. An empty result means a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from tripstrata.functions.predicates import Domain, in_domain_sql, literal


def find_violations(
    df: DataFrame,
    conditions: Mapping[str, str],
    value_columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns, ``label`` and ``value`` for each record and condition it matches.

    ``value_columns`` optionally maps a label to the column to report as a string. The conditions are
    pushed down as one filter, so Parquet statistics let the scan skip row groups with no violations.
    """
    value_columns = value_columns or {}
    structs = ", ".join(
        f"struct({condition} AS found, {literal(label)} AS label, "
        f"string({value_columns.get(label, 'NULL')}) AS value)"
        for label, condition in conditions.items()
    )
    invalid_df = df.filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    )
    return (
        invalid_df.selectExpr(*keep, f"inline(array({structs}))")
        .filter("found")
        .drop("found")
    )


def find_null_values(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``id_columns`` and ``column_name`` for each null value in ``columns``."""
    violations_df = find_violations(
        df, {column: f"{column} IS NULL" for column in columns}, keep=id_columns
    )
    return violations_df.select(*id_columns, col("label").alias("column_name"))


def find_unaccepted_values(df: DataFrame, domains: Mapping[str, Domain]) -> DataFrame:
    """Return each value outside its column's domain, with its row count. Nulls are ignored."""
    conditions = {
        column: f"NOT {in_domain_sql(column, domain)}"
        for column, domain in domains.items()
    }
    violations_df = find_violations(
        df, conditions, {column: column for column in domains}
    )
    return (
        violations_df.groupBy("label", "value")
        .count()
        .toDF("column_name", "bad_value", "row_count")
    )


def find_duplicate_hashes(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate 8-byte hashes of non-null values. An empty result means the column is unique.

    For a long string key, this shuffles far less data than ``find_duplicate_keys``.
    """
    hashes_df = df.filter(f"{column} IS NOT NULL").select(
        xxhash64(column).alias("hash")
    )
    return find_duplicate_keys(hashes_df, ["hash"]).select("hash")


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``occurrences``. Keys containing a null are ignored."""
    non_null_df = df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    )
    return (
        non_null_df.groupBy(*key_columns)
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
