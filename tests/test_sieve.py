"""Tests for the Bloom filter and for duplicate ranking that avoids shuffling unique rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import cost_of, generate_trips
from tests.test_copies import (
    RECORD_IDENTITY,
    SCHEMA,
    make_skewed_rows,
    make_rows,
    expected_ranked_rows,
    row_counts,
)
from tripstrata.layers.bronze import to_bronze
from tripstrata.operators import sieve
from tripstrata.operators.copies import first_copies_in_place, rank_copies_in_place
from tripstrata.sources.literals import create_local_df
from tripstrata.warehouse import Warehouse


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    row_hash = xxhash64("id")
    matched_df, unmatched_df = sieve.BloomFilter(
        df.filter("id % 50 = 0").select(row_hash)
    ).split(df, row_hash)
    assert matched_df.filter("id % 50 = 0").count() == 2_000
    assert 100_000 - unmatched_df.count() == matched_df.count() < 2_200


@pytest.mark.parametrize(
    ("crowded", "words"), [(False, 2**20), (False, 2), (True, 2**20)]
)
def test_in_place_ranking_matches_full_sort_regardless_of_filter_saturation(
    spark, monkeypatch, crowded, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    rows = make_skewed_rows("usual") if crowded else make_rows(500, 0.1)
    df = create_local_df(spark, rows, SCHEMA)
    expected = expected_ranked_rows(rows)
    assert row_counts(rank_copies_in_place(df, RECORD_IDENTITY)) == Counter(expected)
    expected_deduplicated = Counter(row[:-1] for row in expected if row[-1] == 1)
    assert (
        row_counts(first_copies_in_place(df, RECORD_IDENTITY)) == expected_deduplicated
    )


def test_audit_shuffles_only_hashes_for_unique_trips(spark, tmp_path):
    bronze_df = to_bronze(generate_trips(spark, 20_000))
    with cost_of(spark) as metrics:
        audit = (
            Warehouse(spark, str(tmp_path)).derive("silver_audit", bronze_df).toArrow()
        )
    assert audit.num_rows == 20_000 and metrics.shuffled < 16 * 20_000


def test_duplicate_detection_shuffles_only_hash_bits_used_by_bloom_filter(spark):
    with cost_of(spark) as metrics:
        sieve.build_duplicate_filter(spark.range(200_000).select(xxhash64("id")))
    assert metrics.shuffled < 10 * 200_000


def test_bloom_filter_has_no_false_negatives_at_max_size(spark):
    df = spark.range(2 * sieve.MAX_WORDS)
    row_hash = xxhash64("id")
    _, unmatched_df = sieve.BloomFilter(df.select(row_hash)).split(df, row_hash)
    assert unmatched_df.count() == 0
