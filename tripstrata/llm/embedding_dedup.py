"""Near-duplicate vector detection with a similarity join (Böhm et al., "Epsilon Grid Order").

Unit vectors with a cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each
other, as do their projections onto the leading principal axes. Vectors are sorted by their cell in a
grid of that width. The sorted sequence is self-joined by recursively splitting interval pairs and
pruning those whose bounding boxes are more than epsilon apart. Spark splits intervals down to
blocks, and each task continues the recursion within a block pair. The result is exact.

Pruning depends on the data. Vectors spread evenly over many dimensions allow little pruning, so the
cost becomes quadratic in the number of vectors per label, though they are still processed in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripstrata.llm.components import connected_components, relabel
from tripstrata.llm.ordering import with_positions
from tripstrata.session import materialized

_FAN_OUT = 8
_LEAF_ROWS = 256
# Maximum number of dimensions used for PCA. Any orthonormal axes keep the join exact.
_AXIS_WIDTH = 1024
# Added to epsilon so that projection rounding errors never prune a pair right at the threshold.
_TOLERANCE = 1e-6


def embedding_groups(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    grid_axes: int = 12,
    block_rows: int = 1024,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with equal labels and cosine similarity >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of directly linked rows),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has
    that id). Each task holds two blocks of ``block_rows`` vectors at a time and returns link counts
    and a spanning forest instead of every matching pair.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different lengths are not linked. Duplicate rows are linked
    like any identical vectors; different vectors sharing an id may have their links combined.
    """
    input_df = vectors.select("vec_id", "embedding", "label")
    valid_df = input_df.filter(_is_valid_vector())
    vector_counts = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = materialized(
        vector_counts.withColumn("fingerprint", _fingerprint()), "distinct-vectors"
    )

    epsilon = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + _TOLERANCE
    axes = _principal_axes(distinct_df, grid_axes)
    blocks, n_blocks = _blocks_in_grid_order(distinct_df, axes, epsilon, block_rows)
    members = blocks.select("block", "members")
    pairs = _near_intervals(blocks.drop("members"), n_blocks, axes.shape[1], epsilon)
    pairs = pairs.join(members.toDF("a", "of_a"), "a").join(
        members.toDF("b", "of_b"), "b"
    )

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, left, right in zip(
                *batch.select(["a", "b", "of_a", "of_b"]).columns, strict=True
            ):
                pair_members = (
                    left.values
                    if a == b
                    else pa.concat_arrays([left.values, right.values])
                )
                yield _join_block_pair(
                    pair_members, len(left), axes, epsilon, min_cosine
                )

    edges = materialized(
        pairs.mapInArrow(join_blocks, "a long, b long, links long"), "vector-links"
    )
    degrees = edges.groupBy(col("a").alias("first_id")).agg(
        F.sum("links").alias("links")
    )
    vector_groups = distinct_df.join(degrees, "first_id", "left").select(
        "fingerprint",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        col("first_id").cast("long").alias("component_id"),
    )
    vector_groups = relabel(vector_groups, "component_id", connected_components(edges))

    keyed_df = input_df.select(
        "vec_id", when(_is_valid_vector(), _fingerprint()).alias("fingerprint")
    )
    component_id = coalesce("component_id", "vec_id")
    return keyed_df.join(vector_groups, "fingerprint", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & is_finite & exists("embedding", lambda x: x != 0)


def _fingerprint() -> Column:
    return array(*(xxhash64(lit(seed), "label", "embedding") for seed in (0, 1)))


def _unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """Return a float64 matrix with one L2-normalized row per vector, zero-padding shorter vectors."""
    lengths = embeddings.value_lengths().to_numpy()
    value_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = embeddings.flatten().to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _principal_axes(distinct_df: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top ``n_axes`` principal axes of the normalized vectors as matrix columns."""
    width = min(distinct_df.agg(F.max(size("embedding"))).first()[0] or 1, _AXIS_WIDTH)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            normalized = _pad_or_truncate(_unit_vectors(batch["embedding"]), width)
            augmented = np.column_stack([normalized, np.ones(len(normalized))])
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    partials = distinct_df.select("embedding").mapInArrow(
        accumulate_moments, "cell long, value double"
    )
    indices, values = partials.groupBy("cell").sum("value").toArrow().columns
    moments = np.zeros((width + 1, width + 1))
    moments.flat[indices.to_numpy()] = values.to_numpy()
    sums = moments[-1, :-1]
    scatter = moments[:-1, :-1] - np.outer(sums, sums) / max(moments[-1, -1], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes].copy()


def _blocks_in_grid_order(
    distinct_df: DataFrame, axes: np.ndarray, epsilon: float, block_rows: int
) -> tuple[DataFrame, int]:
    """Sort vectors in grid order and return ``(block, members, box)`` rows and the block count.

    The label is the leading sort key, so labels with few vectors share a block and labels with many
    span multiple blocks.
    """

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _pad_or_truncate(_unit_vectors(embeddings), len(axes)) @ axes
        return pa.array(list(points), pa.list_(pa.float64()))

    points = distinct_df.select(
        xxhash64("label", size("embedding")).alias("label"),
        col("first_id").cast("long"),
        "copies",
        "embedding",
        project("embedding").alias("point"),
    ).withColumn("cells", transform("point", lambda x: floor(x / epsilon)))
    sorted_df, n_rows = with_positions(
        points, ["label", "cells", "first_id"], "position"
    )
    member = struct("position", "label", "first_id", "copies", "embedding")
    label, point = col("label"), col("point")
    blocks = sorted_df.groupBy(expr(f"position div {block_rows}").alias("block")).agg(
        sort_array(collect_list(member)).alias("members"),
        _bounding_box(label, label, point, point, axes.shape[1]),
    )
    return materialized(blocks, "vector-blocks"), math.ceil(n_rows / block_rows)


def _bounding_box(
    first_label: Column, last_label: Column, low: Column, high: Column, n_axes: int
) -> Column:
    return struct(
        F.min(first_label).alias("first_label"),
        F.max(last_label).alias("last_label"),
        array(*(F.min(low[axis]) for axis in range(n_axes))).alias("low"),
        array(*(F.max(high[axis]) for axis in range(n_axes))).alias("high"),
    ).alias("box")


def _near_intervals(
    boxes: DataFrame, n_blocks: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return candidate block pairs ``a <= b`` using top-down bounding box pruning."""
    box, x, y = col("box"), col("x"), col("y")
    gaps = [
        greatest(x.low[i] - y.high[i], y.low[i] - x.high[i], lit(0.0))
        for i in range(n_axes)
    ]
    is_candidate = (x.last_label >= y.first_label) & (
        sum(gap**2 for gap in gaps) <= epsilon**2
    )

    def find_candidate_pairs(span: int) -> DataFrame:
        if span >= n_blocks:
            return (
                boxes.filter(col("block") == 0).select("block", "block").toDF("a", "b")
            )
        pairs = find_candidate_pairs(span * _FAN_OUT)
        for side in "ab":
            first_child = col(side) * _FAN_OUT
            pairs = pairs.withColumn(
                side, explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
            )
        intervals = boxes.groupBy(expr(f"block div {span}")).agg(
            _bounding_box(box.first_label, box.last_label, box.low, box.high, n_axes)
        )
        pairs = pairs.filter(col("a") <= col("b")).repartition("a", "b")
        pairs = pairs.join(intervals.toDF("a", "x"), "a").join(
            intervals.toDF("b", "y"), "b"
        )
        return pairs.filter(is_candidate).select("a", "b")

    return find_candidate_pairs(1)


class _GridSequence(NamedTuple):
    """The labels and projections of vectors in grid order."""

    label: np.ndarray
    point: np.ndarray

    def near_leaves(
        self, a: slice, b: slice, epsilon: float
    ) -> Iterator[tuple[slice, slice]]:
        """Recursively bisect two intervals, yielding unpruned leaf pairs with ``a.start <= b.start``."""
        if a.start > b.start or self.label[a.stop - 1] < self.label[b.start]:
            return
        x, y = self.point[a], self.point[b]
        gaps = np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0))
        if np.linalg.norm(gaps.clip(min=0)) > epsilon:
            return
        if max(len(x), len(y)) <= _LEAF_ROWS:
            yield a, b
            return
        for child_a, child_b in product(_split_interval(a), _split_interval(b)):
            yield from self.near_leaves(child_a, child_b, epsilon)


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _join_block_pair(
    members: pa.StructArray,
    n_left: int,
    axes: np.ndarray,
    epsilon: float,
    min_cosine: float,
) -> pa.RecordBatch:
    """Join the first ``n_left`` members with the rest, or self-join them if there are no others.

    Returns one row per linked vector ``a``, with its number of ``links`` and the representative
    ``b`` of its connected component within this block pair.
    """
    ids, counts, labels = (
        members.field(name).to_numpy() for name in ("first_id", "copies", "label")
    )
    normalized = _unit_vectors(members.field("embedding"))
    sequence = _GridSequence(labels, _pad_or_truncate(normalized, len(axes)) @ axes)
    n_rows = len(ids)
    degrees = np.zeros(n_rows, np.int64)
    root = np.arange(n_rows)
    for a, b in sequence.near_leaves(
        slice(0, n_left), slice(n_left % n_rows, n_rows), epsilon
    ):
        is_match = (normalized[a] @ normalized[b].T >= min_cosine) & (
            labels[a, None] == labels[b]
        )
        i, j = np.nonzero(np.triu(is_match, 1) if a == b else is_match)
        i, j = i + a.start, j + b.start
        np.add.at(degrees, i, counts[j])
        np.add.at(degrees, j, counts[i])
        _union_components(root, i, j)
    return pa.record_batch({"a": ids, "b": ids[root], "links": degrees}).filter(
        degrees > 0
    )


def _union_components(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the components of each edge ``(i, j)``, updating the union-find array ``root`` in place."""
    while (unmerged := root[i] != root[j]).any():
        i, j = root[i[unmerged]], root[j[unmerged]]
        np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
        while (root != root[root]).any():
            root[:] = root[root]
