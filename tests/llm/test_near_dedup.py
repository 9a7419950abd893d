"""Test min-max hashing against brute-force pairwise comparison of full shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    simulate_shuffle_loss,
    random_text,
    naive_connected_components,
)
from tripstrata.llm import near_dedup
from tripstrata.llm.near_dedup import (
    drop_near_duplicates,
    min_max_hashes,
    near_duplicate_groups,
)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    doc_ids = [
        doc_id for doc_id in shingle_sets if doc_id is not None and shingle_sets[doc_id]
    ]
    pairs = combinations(doc_ids, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = naive_connected_components(doc_ids, edges)
    return [
        (n, len(shingle_sets[n]), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, _ in rows
    ]


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    base_text, omitted_base_text, boilerplate = (
        random_text(rng, 100) for _ in range(3)
    )
    edit_chain = [random_text(rng, 120)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *[base_text] * 20,
        *(apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(60)),
        *(
            apply_random_edits(rng, omitted_base_text, rng.randint(1, 2))
            for _ in range(60)
        ),
        *(f"{boilerplate} {random_text(rng, rng.randint(5, 40))}" for _ in range(80)),
        *edit_chain,
        *(
            "a b c d e f g",
            "a b c d e f g h",
            "a b c d e f",
            "A  b\tC",
            "a b c",
            "a b",
            "É",
            "é",
        ),
    ]
    rows = [*enumerate(rng.sample(texts, len(texts))), *EDGE_CASE_ROWS]
    groups_df = near_duplicate_groups(
        make_documents(spark, rows).repartition(3), shingle_words=4
    )
    simulate_shuffle_loss(spark)
    assert sorted(map(tuple, groups_df.collect()), key=str) == sorted(
        brute_force_groups(rows, 4), key=str
    )


def test_large_cluster_and_shared_boilerplate_require_few_comparisons(
    spark, monkeypatch
):
    rng = random.Random(6)
    base_text = random_text(rng, 200)
    boilerplate = random_text(rng, 100)
    texts = [base_text, *(apply_random_edits(rng, base_text, 2) for _ in range(999))]
    texts += [f"{boilerplate} {random_text(rng, 20)}" for _ in range(1000)]
    pair_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    docs = make_documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [0, *range(1000, 2000), *{doc_id for doc_id, _ in EDGE_CASE_ROWS}]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_min_max_hashes_give_unbiased_jaccard_estimate():
    shingle_hashes = np.random.default_rng(0).integers(
        2**63, size=(400, 100), dtype=np.uint64
    )
    sigs_a = min_max_hashes(list(shingle_hashes[:, :80]), 48)
    sigs_b = min_max_hashes(list(shingle_hashes[:, 20:]), 48)
    assert (sigs_a == sigs_b).mean(axis=(0, 1)) == pytest.approx([0.6, 0.6], abs=0.015)
    assert (sigs_a == sigs_b).mean(axis=(1, 2)).var() < 0.65 * (sigs_a == sigs_b)[
        :, :, 0
    ].mean(1).var()


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
