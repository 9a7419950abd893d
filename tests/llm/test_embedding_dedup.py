"""Test the epsilon grid order join against the full cosine similarity matrix."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpus import naive_connected_components, with_conflicting_columns
from tripstrata.llm import embedding_dedup
from tripstrata.llm.embedding_dedup import embedding_groups
from tripstrata.sources.literals import create_local_df

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(("block_rows", "most_pairs"), [(25, 0.1), (700, 1.0)])
def test_groups_match_brute_force_with_block_pruning(
    spark, monkeypatch, block_rows, most_pairs
):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(1600, 4)) @ rng.normal(size=(4, 16))
    dense_cluster = base_vectors[0] + rng.normal(scale=0.15, size=(600, 16))
    vectors = np.vstack([base_vectors, dense_cluster, base_vectors[[1] * 200]]).astype(
        np.float32
    )
    labels = rng.choice([0, 0, 0, 1, 2], len(vectors))
    pair_fractions = []
    original_near_intervals = embedding_dedup._near_intervals

    def near_intervals_spy(boxes, num_blocks, *args):
        pairs_df = original_near_intervals(boxes, num_blocks, *args)
        pair_fractions.append(pairs_df.count() / num_blocks**2)
        return pairs_df

    monkeypatch.setattr(embedding_dedup, "_near_intervals", near_intervals_spy)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    groups_df = embedding_groups(
        create_local_df(spark, rows, SCHEMA), min_cosine=0.995, block_rows=block_rows
    )

    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.995)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = naive_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]
    assert sorted(map(tuple, groups_df.collect())) == expected
    assert pair_fractions[0] < most_pairs


def test_edge_case_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    rows += [(None, [1.0, 0.0], 1)]
    expected_singletons = [(n, 0, n, True) for n, _, _ in rows]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, -0.0], 1),
        (32, [1.0, -0.0], 1),
    ]
    actual = embedding_groups(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    ).collect()
    expected_duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(
        expected_singletons + expected_duplicates, key=str
    )


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_local_df(spark, [], SCHEMA)).isEmpty()
