"""Test PII rules against Python regexes, and test pattern bootstrapping. All PII is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tripstrata.llm.pii import find_personal_data, redact_personal_data
from tripstrata.llm.pii_rules import rule_spans
from tripstrata.sources.literals import create_local_df


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda x: all(int(octet) <= 255 for octet in x.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 12 <= len(extract_digits(x)) <= 19 and passes_luhn(x),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 9 <= len(extract_digits(x)) <= 15),
}


def plain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    spans_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", rule_spans(col("text"))
    )
    return [list(map(tuple, spans)) for _, spans in sorted(spans_df.collect())]


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(8)
    fragments = [
        *"0123456789" * 2,
        *"..--  +@_()aé😀\n",
        "255.",
        "256",
        "0001.",
        "a@b.c",
    ]
    fragments.append("4111 1111 1111 1111")
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "+4222222222222",
        "ip 10.0.0.1, " * 300,
    ]
    expected = list(map(plain_spans, texts))
    assert {
        kind for spans in expected for kind, _, _ in spans
    } == REFERENCE_RULES.keys()
    assert collect_spans(spark, texts) == expected


def test_long_repetitive_input_does_not_hang_or_overflow_stack(spark):
    texts = [
        "a" * 300_000 + " x@y.z",
        "1" * 300_000,
        "1 " * 150_000,
        "x@y" + ".z" * 150_000,
    ]
    assert collect_spans(spark, texts) == [
        [("email", 300_001, 300_006)],
        [],
        [],
        [("email", 0, 300_003)],
    ]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    rng = random.Random(9)

    def prepend_filler_text(phrase: str) -> str:
        return f"{random_text(rng, 20).replace(' ', ' the ')} {phrase}"

    handles = [f"handle_{n}" for n in range(6)]
    phrases = [f"reach me at user{n}@example.com" for n in range(12)]
    phrases += [
        f"{prefix} {handle}"
        for handle in handles
        for prefix in ("reach me at", "signed")
    ]
    phrases += ["signed new_person7", "new_person7"]
    phrases += [f"the other{n}@example.com" for n in range(12)] + ["the 2024-05-17"]
    phrases += [f"order {4000_0000_0000_0000 + n}" for n in range(40)]
    phrases += [f"badge ZX-{n}0000" for n in range(6)]
    seeds_df = create_local_df(
        spark, [("staff", f"ZX-{n}0000") for n in range(5)], "kind string, value string"
    )
    docs = make_documents(spark, enumerate(map(prepend_filler_text, phrases)))

    discovered = {}
    for row in find_personal_data(docs, seeds_df).collect():
        assert list(map(tuple, row.rule_spans)) == plain_spans(row.text)
        assert set(row.rule_spans) <= set(row.spans)
        for kind, start, end in set(row.spans) - set(row.rule_spans):
            discovered[row.doc_id, row.text[start:end]] = kind
    assert {value: kind for (_, value), kind in discovered.items()} == {
        **dict.fromkeys([*handles, "new_person7"], "email_like"),
        **{f"ZX-{n}0000": "staff" for n in range(5)},
        "ZX-50000": "staff_like",
    }
    assert sum(value == "new_person7" for _, value in discovered) == 2


def test_redaction_merges_overlapping_spans_and_preserves_rows_without_pii(spark):
    redactions = {
        "😀 a@b.co, 10.0.0.1 and +4222222222222.": "😀 [EMAIL], [IP] and [PHONE].",
        "me@10.0.0.1.example.org": "[EMAIL]",
        'key = "0123456789abcdef0123456789abcdef";': 'key = "[SECRET]";',
    }
    rows = [
        *enumerate(redactions),
        (1, "me@10.0.0.1.example.org"),
        (None, "me@10.0.0.1.example.org"),
    ]
    docs = make_documents(spark, rows + EDGE_CASE_ROWS)
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    expected = [(doc_id, redactions[text]) for doc_id, text in rows] + EDGE_CASE_ROWS
    assert sorted((row[:2] for row in redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(make_documents(spark, [])).isEmpty()
