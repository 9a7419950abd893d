"""Vectorized tokenization and n-gram hashing of text batches, for use in Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

T = TypeVar("T")

SPACE = ord(" ")
# Non-ASCII punctuation and spaces: the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


def map_texts(
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
    chunk_bytes: int = 1 << 21,
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks of whole texts, treating nulls as empty strings.

    A chunk exceeds ``chunk_bytes`` by at most one text, which bounds task memory. Invalid UTF-8
    bytes are converted to replacement characters.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.fill_null("").cast(pa.large_string())
            chunk_ids = utf8_bytes(texts)[1][:-1] // chunk_bytes
            boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
            for start, stop in pairwise(boundaries):
                yield pa.array(func(texts[start:stop]))
                # Workers are reused across tasks, and allocators would otherwise retain peak memory.
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(make_valid_utf8("text"))


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and caches the result."""
    # Each worker keeps its own copy of a broadcast value across tasks.
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def utf8_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the offsets of each text."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def normalize_texts(texts: pa.LargeStringArray, *, digits: bool) -> pa.LargeStringArray:
    """Lowercase the texts and replace punctuation (and digits, if ``digits`` is false) with spaces."""
    is_allowed = bytes.isalnum if digits else bytes.isalpha
    byte_map = np.array(
        [b if b > 127 or is_allowed(bytes([b])) else SPACE for b in range(256)],
        np.uint8,
    )
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")
    )
    return from_utf8(byte_map.take(data), offsets)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a text batch, in order: word ``i`` is ``vocabulary[entry[i]]``."""

    vocabulary: pa.LargeStringArray
    entry: np.ndarray
    row: np.ndarray


def split_words(texts: pa.LargeStringArray) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word can be processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    words = tokens.filter(is_word).dictionary_encode()
    row_ids = pc.list_parent_indices(token_lists).filter(is_word)
    return EncodedWords(words.dictionary, words.indices.to_numpy(), row_ids.to_numpy())


def hash_strings(strings: pa.LargeStringArray) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    return first * 0x9E3779B97F4A7C15 + second


def hash_ngrams(
    row_ids: np.ndarray, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's row index and hash. A text with fewer than ``n`` words is a single n-gram."""
    num_words = len(row_ids)
    padded_row_ids = np.append(row_ids, np.full(n, -1))
    padded_hashes = np.append(hashes, np.zeros(n, np.uint64))
    same_text = np.ones(num_words, bool)
    for offset in range(1, n):
        same_text = padded_row_ids[offset : offset + num_words] == row_ids
        hashes = combine_hashes(
            hashes, padded_hashes[offset : offset + num_words] * same_text
        )
    is_ngram_start = same_text | (np.diff(row_ids, prepend=-1) != 0)
    return row_ids[is_ngram_start], splitmix64_mix(hashes[is_ngram_start])


def count_cells(
    row_ids: np.ndarray, col_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct cell's row, column and count, sorted by row. Requires ``col_ids`` < 2**32."""
    cells = np.sort(row_ids.astype(np.int64) << 32 | col_ids.astype(np.int64))
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return (
        cells[starts] >> 32,
        cells[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(cells)),
    )


def lists_by_row(
    row_ids: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists, one per row. The input must be sorted by ``row_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logit)
