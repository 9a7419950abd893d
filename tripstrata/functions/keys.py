"""Surrogate keys and fingerprints for records without a natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tripstrata.functions.inlining import prevent_inlining

# Delimiter and null placeholder used to concatenate key columns.
SEPARATOR = "|"
NULL_MARKER = "_null_"


def concat_key_columns(columns: Sequence[str]) -> Column:
    """Concatenate the columns into one string, preserving null positions: (1, null) != (null, 1)."""
    return expr(_concat_sql(columns))


def surrogate_key(columns: Sequence[str]) -> Column:
    """Return the MD5 hex digest of ``concat_key_columns``."""
    return expr(prevent_inlining(f"md5({_concat_sql(columns)})"))


def _concat_sql(columns: Sequence[str]) -> str:
    # Unlike array_join, concat_ws preallocates its result instead of growing it incrementally.
    parts = ", ".join(
        f"coalesce(string({column}), '{NULL_MARKER}')" for column in columns
    )
    return f"concat_ws('{SEPARATOR}', {parts})"


def fingerprint(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a 128-bit hash of the columns as two non-null longs, for grouping duplicate records.

    It does not cast numbers or timestamps to strings, so it is much cheaper than ``surrogate_key``,
    and it is half the size in a shuffle. The null flags are needed because ``xxhash64`` skips nulls.
    """
    values = ", ".join(columns)
    null_flags = ", ".join(f"isnull({column})" for column in columns)
    return expr(f"xxhash64({values}, {null_flags})"), expr(
        f"xxhash64({null_flags}, {values})"
    )
