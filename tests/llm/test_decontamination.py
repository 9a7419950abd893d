"""Test the containment search against brute-force pairwise shingle overlap."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan
from tripstrata.llm import decontamination
from tripstrata.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tripstrata.session import materialized
from tripstrata.sources.literals import create_local_df


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {()}


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_leaks_match_brute_force(spark, broadcast_rows):
    rng = random.Random(7)
    boilerplate = random_text(rng, 30)
    items = [
        random_text(rng, num_words)
        for num_words in (5, 6, 9, 14, 14, 29, 29, 60, 60, 200)
    ]
    items += [
        f"{boilerplate} {random_text(rng, num_words)}" for num_words in range(1, 13)
    ]
    passages = [
        boilerplate,
        *items,
        *(apply_random_edits(rng, item, edits) for item in items for edits in (1, 2)),
    ]
    passages += [item.upper().replace(" ", ",\n") for item in items[:4]]
    passages += [" ".join(items[3].split()[start:]) for start in (2, 3)]
    texts = [
        f"{random_text(rng, rng.choice([0, 30, 3000]))} {x} {random_text(rng, 9)}"
        for x in passages
    ]
    doc_rows = [
        *enumerate([*texts, "two words", "two words more"]),
        *EDGE_CASE_ROWS,
        (None, items[4]),
    ]
    item_rows = [
        *enumerate([*items, "Two words", "", None]),
        (0, items[0]),
        (None, items[1]),
    ]

    leaks_df = find_leaks(
        make_documents(spark, doc_rows),
        make_benchmark(spark, item_rows),
        broadcast_rows=broadcast_rows,
    )
    shingled_docs, shingled_items = (
        [(n, shingles(text)) for n, text in set(rows)] for rows in (doc_rows, item_rows)
    )
    expected = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in shingled_docs
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 5 * len(doc_shingles & item_shingles) >= 4 * len(item_shingles)
    ]
    assert {containment for *_, containment in expected} >= {0.8, 1.0}
    assert sorted((row[:3] for row in leaks_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_marking_and_dropping_contaminated_documents_preserves_columns(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    items_df = make_benchmark(spark, [(1, "One row, that came twice!")])
    marked = mark_contaminated(docs, items_df).collect()
    assert len(marked) == len(EDGE_CASE_ROWS) and {row.key for row in marked} == {
        "mine"
    }
    actual = {
        (row.doc_id == 9006, row.contaminated, row.n_items, row.containment)
        for row in marked
    }
    assert actual == {(True, True, 1, 1.0), (False, False, 0, 0.0)}
    filtered_df = drop_contaminated(docs, items_df)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == len(EDGE_CASE_ROWS) - 2
    )


def test_search_tokenizes_once_and_shuffles_only_matches(spark, monkeypatch):
    plans = {}

    def materialized_spy(df, label):
        plans[label] = get_query_plan(df)
        return materialized(df, label)

    monkeypatch.setattr(decontamination, "materialized", materialized_spy)
    find_leaks(
        materialized(make_documents(spark, EDGE_CASE_ROWS), "docs"),
        make_benchmark(spark, [(1, "a b c d e")]),
    )
    search_plan = plans["leak-candidates"]
    assert (
        search_plan.count("regexp_extract_all")
        == search_plan.count("Exchange hashpartitioning")
        == 1
    )


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "a b c d e")]), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert find_leaks(
        make_documents(spark, []), make_benchmark(spark, [(1, "a b c d e")])
    ).isEmpty()
