"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    concat,
    exists,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from tripstrata.llm.spans import find_matches

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Rule(NamedTuple):
    """A regex and validator for one PII kind. ``marker`` is a prefilter every match must satisfy."""

    kind: str
    marker: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        term = digit.cast("int") * (1 + position % 2)
        return when(term > 9, term - 9).otherwise(term)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep search time linear
# and stack depth constant on text with very long runs of letters or digits.
RULES = (
    Rule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    Rule(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    Rule("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){11,}+", _is_valid_card_number),
    Rule(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
)
KINDS = tuple(rule.kind for rule in RULES)


def span(kind: Column, match: Column) -> Column:
    """Build a ``(kind, start, end)`` struct from a match."""
    return struct(
        kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, then by kind in ``KINDS`` order, with unlisted kinds last."""

    def add_sort_key(pii_span: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), pii_span["kind"])
        return struct(
            pii_span["start"], kind_rank == 0, kind_rank, pii_span.alias("span")
        )

    return sort_array(transform(spans, add_sort_key))["span"]


def rule_spans(text: Column) -> Column:
    """Return the spans of all valid rule matches. Rules run independently, so spans can overlap."""

    def apply_rule(rule: Rule) -> Column:
        matches = find_matches(text, rule.pattern, text.rlike(rule.marker))
        valid_matches = F.filter(matches, lambda match: rule.is_valid(match["value"]))
        return transform(valid_matches, lambda match: span(lit(rule.kind), match))

    return sort_spans(concat(*map(apply_rule, RULES)))


def first_matching_kind(value: Column) -> Column:
    """Return the kind of the first rule with a valid match in a short string, or null."""

    def get_kind_if_matched(rule: Rule) -> Column:
        has_match = exists(
            regexp_extract_all(value, lit(rule.pattern), 0), rule.is_valid
        )
        return when(has_match, rule.kind)

    return coalesce(*map(get_kind_if_matched, RULES))
