"""Column expressions and join helpers shared by the operators, using only Spark built-ins."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# With a few numeric columns per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def extract_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null input yields an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def row_key() -> Column:
    """Build a composite key of ID and text hash to distinguish documents with null or duplicate IDs."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def join_findings(docs_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left join ``findings_df`` to the documents. Unmatched documents get nulls.

    ``findings_df`` must be unique on ``key``, which is a ``row_key``. The key is computed before
    the join, so ``text`` is shuffled only if it is used downstream.
    """
    join_key = f"key_{uuid.uuid4().hex}"
    findings_df = findings_df.withColumnRenamed("key", join_key)
    return (
        docs_df.drop(*findings_df.columns)
        .withColumn(join_key, row_key())
        .join(findings_df, join_key, "left")
        .drop(join_key)
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows``. Expects materialized, fixed-width rows."""
    return broadcast(df) if df.count() <= max_rows else df
