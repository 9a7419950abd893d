"""Skew-tolerant ranking, counting and removal of exact duplicates.

Duplicates are ranked by their lineage columns: ``loaded_at`` descending, then
``source_row_number`` ascending, then ``source_file`` descending.

A plain window sends all duplicates of a record to one task, causing severe skew when a stuck device
has produced a third of the table. ``rank_copies`` and ``count_copies`` therefore first build a
histogram of one column. If it shows no hot keys, the plan is one shuffle and one window. Otherwise
hot-key rows are split into slices that follow the ranking order. Each slice is processed by its own
task, and only the slice counts are combined. The histogram affects the plan, never the result.

The ``in_place`` variants are for callers that use every column of the result. They first shuffle one
hash per row, and then shuffle full rows only for duplicate candidates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    expr,
    get,
    lit,
    min_by,
    raise_error,
    rand,
    row_number,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tripstrata.functions.keys import SEPARATOR, fingerprint, concat_key_columns
from tripstrata.operators.salting import repartition_fixed
from tripstrata.operators.sieve import build_duplicate_filter
from tripstrata.session import materialized, get_shuffle_partitions

FINGERPRINT_COLUMNS = ("fingerprint_1", "fingerprint_2")
_SLICE_KEY = (*FINGERPRINT_COLUMNS, "_age", "_block")

# Groups up to this size fit easily in one task and are never treated as hot keys.
MIN_HOT_KEY_ROWS = 5_000
# A hash bucket is hot if it exceeds total rows / number of shares. The number of shares is the
# shuffle partition count clamped to these bounds, which also limit the histogram size.
MIN_SHARES, MAX_SHARES = 32, 16_384
BUCKETS_PER_SHARE = 48
# Smaller range partitions do not justify the overhead of a separate task and output file.
MIN_RANGE_ROWS = 20_000

MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class DedupSpec:
    """Deduplication key: rows are duplicates if they match on ``columns`` with null-safe equality.

    ``anchor`` is a high-cardinality key column, ideally the event time. It is the only column read
    for the histogram, and sorting by it first takes advantage of the existing order of the files.

    If ``joined_texts`` lists the key's string columns, rows are compared the same way as their
    surrogate keys: a separator inside a string is indistinguishable from one between two columns.

    ``marks`` are a few additional columns on which duplicates always match. Together with the anchor,
    they should distinguish most other rows at a fraction of the cost of reading and hashing all columns.
    """

    columns: Sequence[str]
    anchor: str
    joined_texts: Sequence[str] = ()
    marks: Sequence[str] = ()


def dedup_priority(prefix: str = "") -> Column:
    """Return a sort key that is highest for the top-ranked duplicate. ``prefix`` qualifies its columns."""
    return struct(
        col(f"{prefix}loaded_at").alias("loaded_at"),
        (-col(f"{prefix}source_row_number")).alias("negated_row_number"),
        col(f"{prefix}source_file").alias("source_file"),
    )


def with_fingerprint(rows: DataFrame, identity: DedupSpec) -> DataFrame:
    """Add the two ``FINGERPRINT_COLUMNS``, whose values are identical across duplicates."""
    hash_cols = dict(
        zip(FINGERPRINT_COLUMNS, fingerprint(identity.columns), strict=True)
    )
    if not identity.joined_texts:
        return rows.withColumns(hash_cols)
    # Only the rare rows with a separator in a string column incur the cost of string conversion.
    is_ambiguous = concat_ws("", *identity.joined_texts).contains(SEPARATOR)
    concat_key = col("_joined")
    fingerprint_cols = {
        name: when(concat_key.isNull(), hash_col).otherwise(
            xxhash64(lit(name), concat_key)
        )
        for name, hash_col in hash_cols.items()
    }
    keyed_df = rows.withColumn(
        "_joined", when(is_ambiguous, concat_key_columns(identity.columns))
    )
    return keyed_df.withColumns(fingerprint_cols).drop("_joined")


def first_copies(rows: DataFrame, identity: DedupSpec) -> DataFrame:
    """Deduplicate rows, keeping the top-ranked row for each key.

    Spark also applies the rank filter before the shuffle, so each task emits at most one row per
    key and no skew detection is needed.
    """
    rank = _rank_within(identity.anchor, *FINGERPRINT_COLUMNS)
    ranked_df = with_fingerprint(rows, identity).withColumn("_rank", rank)
    return ranked_df.filter("_rank = 1").drop("_rank", *FINGERPRINT_COLUMNS)


def rank_copies(
    rows: DataFrame, identity: DedupSpec, *, clustered: bool = False
) -> DataFrame:
    """Add ``duplicate_rank``, the 1-based rank of each row among its duplicates.

    The rank is always an int; overflow fails the job. With ``clustered``, rows are range-partitioned
    on the anchor column using bounds from the histogram. A table written from the result then has
    a few large files that each cover a narrow range.
    """
    unskewed_df, sliced_df, range_bounds = _split_hot_keys(rows, identity)
    window_keys = [identity.anchor, *FINGERPRINT_COLUMNS]
    if clustered:
        unskewed_df = _with_range_id(
            unskewed_df, identity.anchor, range_bounds
        ).repartitionById(len(range_bounds) + 1, "_range")
        window_keys.append("_range")
    ranked_df = with_fingerprint(unskewed_df, identity).withColumn(
        "duplicate_rank", _rank_within(*window_keys)
    )
    ranked_df = ranked_df.drop("_range")
    if sliced_df is not None:
        slice_window = Window.partitionBy(*FINGERPRINT_COLUMNS).orderBy(
            "_age", "_block"
        )
        rank_offset = (F.sum("count").over(slice_window) - col("count")).alias("_ahead")
        overflow_error = raise_error(
            "a record has more copies than duplicate_rank can number"
        )
        rank = coalesce(
            (col("_ahead") + _rank_within(*_SLICE_KEY)).try_cast("int"), overflow_error
        )
        skewed_df = _with_slice_value(sliced_df, rank_offset).withColumn(
            "duplicate_rank", rank
        )
        ranked_df = ranked_df.union(skewed_df.select(ranked_df.columns))
    return ranked_df.drop(*FINGERPRINT_COLUMNS)


def split_duplicate_candidates(
    rows: DataFrame, identity: DedupSpec, existing_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates (of each other or of ``existing_df``) and unique rows."""
    row_hash = xxhash64(identity.anchor, *identity.marks)
    bloom_filter = build_duplicate_filter(
        rows.select(row_hash),
        None if existing_df is None else existing_df.select(row_hash),
    )
    return bloom_filter.split(rows, row_hash)


def first_copies_in_place(rows: DataFrame, identity: DedupSpec) -> DataFrame:
    """Like ``first_copies``, but only duplicate candidates are shuffled and sorted."""
    candidates_df, unique_df = split_duplicate_candidates(rows, identity)
    return unique_df.union(first_copies(candidates_df, identity))


def rank_copies_in_place(rows: DataFrame, identity: DedupSpec) -> DataFrame:
    """Like ``rank_copies``, but only duplicate candidates are shuffled and sorted."""
    candidates_df, unique_df = split_duplicate_candidates(rows, identity)
    ranked_df = rank_copies(
        materialized(candidates_df, "copies"), identity, clustered=True
    )
    return unique_df.withColumn("duplicate_rank", lit(1)).union(ranked_df)


def count_copies(rows: DataFrame, identity: DedupSpec) -> DataFrame:
    """Add ``copies``, the number of rows with the same deduplication key, including the row itself."""
    unskewed_df, sliced_df, _ = _split_hot_keys(rows, identity)
    window = Window.partitionBy(identity.anchor, *FINGERPRINT_COLUMNS)
    counted_df = with_fingerprint(unskewed_df, identity).withColumn(
        "copies", count("*").over(window)
    )
    if sliced_df is not None:
        duplicate_count = (
            F.sum("count")
            .over(Window.partitionBy(*FINGERPRINT_COLUMNS))
            .alias("copies")
        )
        counted_df = counted_df.union(
            _with_slice_value(sliced_df, duplicate_count).select(counted_df.columns)
        )
    return counted_df.drop(*FINGERPRINT_COLUMNS)


def _rank_order() -> list[Column]:
    return [desc("loaded_at"), asc_nulls_last("source_row_number"), desc("source_file")]


def _rank_within(*window_keys: str) -> Column:
    return row_number().over(Window.partitionBy(*window_keys).orderBy(_rank_order()))


class _SkewSplit(NamedTuple):
    """Unskewed rows (``calm``), their range bounds (``cuts``) and sliced hot-key rows (``sliced``)."""

    calm: DataFrame
    sliced: DataFrame | None
    cuts: list[str]


def _split_hot_keys(rows: DataFrame, identity: DedupSpec) -> _SkewSplit:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_shares = min(max(num_partitions, MIN_SHARES), MAX_SHARES)
    bucket = expr(
        f"pmod(xxhash64({identity.anchor}), {num_shares * BUCKETS_PER_SHARE})"
    )
    by_bucket = rows.select(identity.anchor, rand(0).alias("draw")).groupBy(
        bucket.alias("bucket")
    )
    histogram = by_bucket.agg(
        count("*").alias("rows"), min_by(identity.anchor, "draw").alias("sample")
    )
    histogram = histogram.toArrow()
    total_rows = pc.sum(histogram["rows"]).as_py() or 0
    skew_threshold = max(total_rows // num_shares, MIN_HOT_KEY_ROWS)
    hot_buckets = histogram.filter(pc.field("rows") > skew_threshold)[
        "bucket"
    ].to_pylist()
    range_bounds = _compute_range_bounds(
        histogram.filter(pc.field("rows") <= skew_threshold), num_partitions
    )
    if not hot_buckets:
        return _SkewSplit(rows, None, range_bounds)

    is_hot = bucket.isin(hot_buckets)
    skewed_df = with_fingerprint(rows.filter(is_hot), identity)
    sliced_df = _slice_by_lineage(skewed_df, total_rows)
    slice_sizes_df = sliced_df.groupBy("_age", "_block").count()
    max_slice_rows, num_slices = slice_sizes_df.agg(F.max("count"), count("*")).first()
    if max(max_slice_rows, num_slices) > skew_threshold:
        sliced_df = _slice_by_sorting(skewed_df)
    return _SkewSplit(rows.filter(~is_hot), sliced_df, range_bounds)


def _compute_range_bounds(histogram: pa.Table, num_partitions: int) -> list[str]:
    """Return ascending anchor values, as strings, that split the rows into evenly sized ranges.

    Each sample is weighted by the row count of its bucket.
    """
    samples = histogram.drop_null().sort_by("sample")
    cumulative_rows = np.cumsum(samples["rows"].to_numpy())
    total_rows = cumulative_rows.max(initial=0)
    split_offsets = np.linspace(
        0, total_rows, min(num_partitions, total_rows // MIN_RANGE_ROWS) + 1
    )[1:-1]
    range_bounds = samples["sample"].take(
        np.unique(np.searchsorted(cumulative_rows, split_offsets))
    )
    return range_bounds.cast("string").to_pylist()


def _with_range_id(
    rows: DataFrame, anchor: str, range_bounds: Sequence[str]
) -> DataFrame:
    """Add ``_range``, the number of ``range_bounds`` below the anchor value, using binary search."""
    bounds_type = ArrayType(rows.schema[anchor].dataType)
    bounds_col = split(lit(",".join(range_bounds)), ",").try_cast(bounds_type)
    rows = rows.withColumn("_range", lit(0))
    range_id = col("_range")
    for bit in reversed(range(max(len(range_bounds), 1).bit_length())):
        candidate_id = range_id + (1 << bit)
        exceeds_bound = get(bounds_col, candidate_id - 1) < col(anchor)
        rows = rows.withColumn(
            "_range", when(exceeds_bound, candidate_id).otherwise(range_id)
        )
    return rows


def _slice_by_lineage(skewed_df: DataFrame, total_rows: int) -> DataFrame:
    """Slice by load time and blocks of sqrt(total_rows) row numbers, balancing slice size and count."""
    slice_cols = {
        "_age": expr(f"coalesce(-unix_micros(loaded_at), {MAX_LONG})"),
        "_block": expr(
            f"coalesce(source_row_number DIV {math.isqrt(total_rows)}, {MAX_LONG})"
        ),
    }
    return skewed_df.withColumns(slice_cols)


def _slice_by_sorting(skewed_df: DataFrame) -> DataFrame:
    """Slice by range partitioning, which works even when many rows have identical lineage.

    Ties are broken by input split. Unlike a row id, the split is stable across task retries, and it
    limits a slice to what one scan task handles. Spark may sample different range boundaries each
    time it runs the plan, so the slices are materialized before they are reused.
    """
    partitioned_df = skewed_df.withColumn(
        "_split", spark_partition_id()
    ).repartitionByRange(
        4 * get_shuffle_partitions(skewed_df.sparkSession),
        *FINGERPRINT_COLUMNS,
        *_rank_order(),
        "_split",
    )
    sliced_df = partitioned_df.withColumns(
        {"_age": lit(0), "_block": spark_partition_id()}
    )
    return materialized(sliced_df.drop("_split"), "crowds")


def _with_slice_value(sliced_df: DataFrame, value_col: Column) -> DataFrame:
    """Evaluate ``value_col`` over the per-slice ``count`` and join the result back to each row."""
    slice_values_df = (
        sliced_df.groupBy(*_SLICE_KEY).count().select(*_SLICE_KEY, value_col)
    )
    return repartition_fixed(sliced_df, _SLICE_KEY).join(
        slice_values_df, list(_SLICE_KEY)
    )
