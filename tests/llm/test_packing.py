"""Test that sequence packing round-trips the tokenizer's token IDs exactly."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tripstrata.llm.packing import (
    assemble_sequences,
    pack_bins,
    largest_differencing,
    pack_documents,
)
from tripstrata.llm.tokenizing import BatchEncoder


def read_tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    rng = random.Random(1)
    fragments = [
        *"   \n\t\x00\x1f\x85\xa0 　aZé日😀7.'<",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    fragments += [*",!?;:ÿ×ßЖя\xad", "ing", "tion"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = BatchEncoder(read_tokenizer_definition(name))
    for batch in (slice(1000, 2000), slice(1000, 1500), slice(0, 3000)):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.large_string())[batch])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts[batch]
        ]
        assert [
            token_ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_largest_differencing_balances_bin_totals():
    lengths = dict(enumerate([8, 7, 6, 5, 4]))
    assert [total for total, _ in largest_differencing(lengths, 2)] == [16, 14]
    assert [total for total, _ in largest_differencing(lengths, 3)] == [11, 11, 8]


def test_bin_count_increases_until_all_items_fit():
    assert len(pack_bins([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_bins([8, 7, 6, 5, 4], 15)) == 3
    assert sorted(pack_bins([6, 6, 6, 10], 10)) == [[0], [1], [2], [3]]
    with pytest.raises(ValueError, match="exceeds"):
        pack_bins([11], 10)


def test_sequences_contain_every_token_once_with_little_padding(spark):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randrange(900)) for _ in range(1200)] + [
        " a" * 1023,
        " a" * 1024,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    sequences = assemble_sequences(
        pack_documents(make_documents(spark, rows))
    ).collect()

    token_counts = Counter()
    for sequence in sequences:
        token_ids, end = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == end and length > 0
            end += length
            token_counts.update(
                (doc_id, *indexed_token)
                for indexed_token in enumerate(token_ids[offset:end], start)
            )
        assert end == len(token_ids) == sequence.length <= 1024
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    assert token_counts == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        )
    )
    assert token_counts.total() / (1024 * len(sequences)) > 0.99


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(make_documents(spark, [])).isEmpty()
