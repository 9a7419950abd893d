"""Bloom filtering to separate, without a shuffle, the rows that a join or window cannot affect.

The filter has a bounded size. It allows false positives but no false negatives, so it affects how a
row is processed, never the result. A saturated filter only produces more false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    expr,
    get,
    shiftright,
)

from tripstrata.operators.violations import find_duplicate_keys

# Caps the filter at 8 MB, regardless of the number of hashes.
MAX_WORDS = 2**20
# Shuffle only the hash bits that the filter uses: 20 for the word index and 18 for bit positions.
HASH_MASK = 2**38 - 1


class BloomFilter:
    """A Bloom filter built eagerly from a single-column DataFrame of 64-bit hashes."""

    def __init__(self, hashes_df: DataFrame):
        hash_col = col("hash")
        by_word = hashes_df.toDF("hash").groupBy(
            hash_col.bitwiseAND(MAX_WORDS - 1).alias("word")
        )
        used_words = by_word.agg(bit_or(_bit_mask(hash_col)).alias("bits")).toArrow()
        self._size = min(1 << used_words.num_rows.bit_length(), MAX_WORDS)
        words = np.zeros(self._size, np.int64)
        np.bitwise_or.at(
            words,
            used_words["word"].to_numpy() % self._size,
            used_words["bits"].to_numpy(),
        )
        self._words = hashes_df.sparkSession.createDataFrame(
            pa.table({"words": [words]})
        )

    def mark(self, df: DataFrame, row_hash: Column, name: str) -> DataFrame:
        """Add the boolean column ``name``, which is false only if the row's hash is not in the filter."""
        hash_col = col("_hash")
        word = get(
            self._words.scalar(), hash_col.bitwiseAND(self._size - 1).cast("int")
        )
        # Without explode, Spark would inline the hash expression into filters and recompute it per use.
        hashed_df = df.withColumn("_hash", explode(array(row_hash)))
        return hashed_df.withColumn(
            name, bitwise_not(word).bitwiseAND(_bit_mask(hash_col)) == 0
        ).drop("_hash")

    def split(self, df: DataFrame, row_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        flagged_df = self.mark(df, row_hash, "_caught")
        return flagged_df.filter("_caught").drop("_caught"), flagged_df.filter(
            "NOT _caught"
        ).drop("_caught")


def build_duplicate_filter(
    hashes_df: DataFrame, existing_df: DataFrame | None = None
) -> BloomFilter:
    """Build a Bloom filter of the hashes in ``hashes_df`` that repeat or also occur in ``existing_df``."""

    def truncate_hashes(df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.toDF("hash").selectExpr(f"hash & {HASH_MASK} AS hash", *extra_exprs)

    if existing_df is None:
        return BloomFilter(
            find_duplicate_keys(truncate_hashes(hashes_df), ["hash"]).select("hash")
        )
    combined_df = truncate_hashes(hashes_df, "true AS is_new").union(
        truncate_hashes(existing_df, "false AS is_new")
    )
    flagged_df = combined_df.groupBy("hash").agg(
        expr("count(*) > 1 AND any(is_new) AS repeats")
    )
    return BloomFilter(flagged_df.filter("repeats").select("hash"))


def _bit_mask(value: Column) -> Column:
    """Return a mask of three bit positions, taken from hash bits not used for the word index."""
    positions = (
        shiftright(value, shift).bitwiseAND(63).cast("int") for shift in (20, 26, 32)
    )
    first, second, third = (
        call_function("shiftleft", expr("1L"), position) for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
