"""Range-partition rows into shards along a Hilbert curve over multiple metadata columns.

A lexicographic sort only enables data skipping on the leading column. Hilbert clustering preserves
locality in all columns at once, so each shard, and each file within it, covers a narrow range of
every column. A filter on any of them can then skip most files using Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, floor, lit, when

from tripstrata.llm.ordering import with_positions
from tripstrata.session import materialized, run_concurrently


def hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int = 16,
    bits: int = 8,
    tie_break: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the row's zero-based position in its shard).

    ``dimensions`` are numeric, string, date or boolean columns. Each is quantised into ``2**bits``
    roughly equal-frequency buckets, with nulls first. Shards are contiguous ranges of the curve whose
    row counts differ by at most one, so a skewed grid cell is split across shards in ``tie_break``
    order. Duplicate rows each get their own slot. If there are fewer rows than shards, some shards
    are empty.
    """
    if shards < 1 or bits < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "give at least one shard and one dimension, and at most 63 bits in all"
        )

    @arrow_udf("long")
    def curve_index(*coords: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array([axis.to_numpy() for axis in coords]), bits)
        )

    quantisers = [partial(_quantile_cell, rows, column, bits) for column in dimensions]
    indexed = rows.withColumn(
        "curve_index", curve_index(*run_concurrently(rows.sparkSession, quantisers))
    )
    ranked, n_rows = with_positions(indexed, ["curve_index", *tie_break], "slot")
    shard_expr = f"(slot * {shards} div {max(n_rows, 1)})"
    shard_start_expr = f"({shard_expr} * {n_rows} + {shards - 1}) div {shards}"
    return ranked.withColumns(
        {
            "shard": expr(shard_expr).cast("int"),
            "slot": col("slot") - expr(shard_start_expr),
        }
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``hilbert_shards`` output partitioned by shard, with a contiguous curve range per file."""
    clustered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    clustered.write.partitionBy("shard").parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``rows`` count and ``min_``/``max_`` per dimension, for partition pruning."""
    min_exprs = [F.min(column).alias(f"min_{column}") for column in dimensions]
    max_exprs = [F.max(column).alias(f"max_{column}") for column in dimensions]
    return sharded.groupBy("shard").agg(
        count("*").alias("rows"), *min_exprs, *max_exprs
    )


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``coords``, which has one row per dimension.

    Implements the transform from Skilling, "Programming the Hilbert curve".
    """
    axes = coords.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code: XOR each with the previous index bit to decode it.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantile_cell(rows: DataFrame, column: str, bits: int) -> Column:
    """Map each value to a quantile bucket by exact rank, collecting at most one boundary per bucket."""
    counts = rows.groupBy(col(column).alias("value")).agg(count("*").alias("rows"))
    ranked, n_rows = with_positions(
        materialized(counts, "value-counts"), ["value"], "before", "rows"
    )
    bucket = floor((col("before") + col("rows") / 2) / max(n_rows, 1) * (1 << bits))
    bounds = ranked.dropna().groupBy(bucket.alias("cell")).agg(F.min("value")).collect()

    def build_binary_search(bounds: Sequence[tuple[int, object]]) -> Column:
        if len(bounds) == 1:
            return lit(bounds[0][0])
        mid = len(bounds) // 2
        in_upper_half = col(column) >= lit(bounds[mid][1])
        return when(in_upper_half, build_binary_search(bounds[mid:])).otherwise(
            build_binary_search(bounds[:mid])
        )

    return build_binary_search([(0, None), *sorted(bounds)])
