"""Test cross-parsing against a naive substring search and on synthetic languages."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tripstrata.llm.language import (
    count_phrases,
    identify_language,
    build_reference_texts,
    build_phrase_automaton,
)
from tripstrata.sources.literals import create_local_df

SYLLABLES = {"aa": "ba de fi go lu", "bb": "bi da fo gu le", "cc": "да не ко ми ру"}


def naive_phrase_count(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        count, start = count + 1, stop
    return count


def test_phrase_counts_match_greedy_substring_search():
    rng = random.Random(1)
    reference = bytes(rng.choices(b"abc ", k=1500)) + b"a" * 37
    texts = [bytes(rng.choices(b"abcd ", k=size)) for size in (0, 1, 255, 256, 3000)]
    texts += [b"a" * 2000, reference * 2, reference[100:900]]
    terminated_texts = [text + b"\xff" for text in texts]
    data = np.frombuffer(b"".join(terminated_texts), np.uint8)
    offsets = np.cumsum([0, *map(len, terminated_texts[:-1])])
    actual = count_phrases(
        data, offsets, *build_phrase_automaton(np.frombuffer(reference, np.uint8))
    )
    assert actual.tolist() == [
        naive_phrase_count(text, reference) for text in terminated_texts
    ]


def test_identifies_language_of_unseen_documents_from_full_text(spark):
    rng = random.Random(2)
    doc_counts = {"aa": 60, "bb": 6, "cc": 20}
    examples = [
        (random_text(rng, 80, SYLLABLES[lang]), lang)
        for lang in doc_counts
        for _ in range(doc_counts[lang])
    ]
    examples += [("unlabelled", None), (None, "dd"), ("12 34", "ee")]
    rows = [(n, text, lang) for n, (text, lang) in enumerate(examples)]
    training_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string, lang string")
    )
    references = build_reference_texts(training_df)
    assert references.keys() == SYLLABLES.keys()
    assert references == build_reference_texts(training_df.repartition(3))

    lang_by_text = {
        random_text(rng, 8, SYLLABLES[lang]).title(): lang
        for lang in SYLLABLES
        for _ in range(20)
    }
    lang_by_text[
        random_text(rng, 2000, SYLLABLES["aa"])
        + random_text(rng, 9000, SYLLABLES["bb"])
    ] = "bb"
    actual = identify_language(
        make_documents(spark, [*enumerate(lang_by_text), *EDGE_CASE_ROWS]), references
    ).collect()
    assert {
        row.text: row.lang_pred for row in actual if row.text in lang_by_text
    } == lang_by_text
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        9004,
    }
    assert len(actual) == len(lang_by_text) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in actual
    )


def test_breaks_ties_alphabetically_and_returns_undetermined_without_references(spark):
    docs = make_documents(spark, [(1, "text")])
    tied_row = identify_language(docs, {"b": "same", "a": "same"}).first()
    assert (tied_row.lang_pred, tied_row.score) == ("a", 0.5)
    empty_references = build_reference_texts(
        docs.limit(0).selectExpr("*", "'aa' AS lang")
    )
    assert identify_language(docs, empty_references).first().lang_pred == "und"
    assert identify_language(docs.limit(0), {"a": "text"}).isEmpty()
