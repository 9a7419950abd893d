"""Find and replace text spans using only Spark built-in functions.

A span has a ``start`` and an exclusive ``end``, both zero-based code point offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    element_at,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tripstrata.llm.columns import bind

_BLOCK_SIZE = 128
_CONTEXT_CHARS = 80


def find_matches(text: Column, pattern: str, prefilter: Column) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value, before, after)`` structs.

    ``before`` and ``after`` hold the surrounding context, stopping at adjacent matches. ``prefilter``
    is a cheap predicate that must hold for any text containing a match. Null text has no matches.
    """

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_values(values: Column) -> Column:
        parts = struct(values.alias("values"), split(text, pattern).alias("gaps"))
        return when(size(values) > 0, bind(parts, build_matches))

    matches = when(
        prefilter, bind(regexp_extract_all(text, lit(pattern), 0), locate_values)
    )
    return coalesce(matches, array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, with an initial value of 0.

    Appending to a Spark array copies it, so results are appended in blocks to limit copying.
    """

    def append_block(acc: Column, block: Column) -> Column:
        results = aggregate(
            block,
            array(element_at(acc, -1)),
            lambda block_acc, x: array_append(
                block_acc, combine(element_at(block_acc, -1), x)
            ),
        )
        return concat(acc, F.slice(results, 2, _BLOCK_SIZE))

    def scan_blocks(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers) + 1, lit(_BLOCK_SIZE))
        blocks = transform(starts, lambda start: F.slice(numbers, start, _BLOCK_SIZE))
        return F.slice(aggregate(blocks, array(lit(0)), append_block), 2, size(numbers))

    return bind(numbers, scan_blocks)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with ``replacement(span)``. ``spans`` must be sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(end_offsets: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = substring(text, end_offsets[i] + 1, span["start"] - end_offsets[i])
            return when(span["start"] >= end_offsets[i], concat(gap, replacement(span)))

        suffix = substr(text, element_at(end_offsets, -1) + 1)
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    end_offsets = array_prepend(prefix_scan(spans["end"], greatest), 0)
    return when(size(spans) > 0, bind(end_offsets, rebuild_text)).otherwise(text)
