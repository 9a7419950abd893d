"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp).

Documents are split into pieces, which are hash-partitioned into small pools. Within a pool, each
full-length piece forms its own sequence. The rest are assigned to the fewest bins that could hold
their total token count. Differencing balances the bins; if any still exceeds the capacity, the bin
count is increased and the pool is repacked.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    count,
    floor,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripstrata.llm.batches import map_texts, cache_per_worker
from tripstrata.llm.tokenizing import BatchEncoder

SEQUENCE_CAPACITY = 1024
PIECES_PER_POOL = 1000
# Only used to size the pools; a different ratio changes pool sizes but does not affect correctness.
_ESTIMATED_BYTES_PER_TOKEN = 3


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Return the ``tokenize_into_pieces`` rows, token ids included, with ``sequence_id`` and ``offset``."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, capacity=capacity, end_id=end_id
    )
    return pack_pieces(pieces, estimate_pool_count(docs, capacity), capacity=capacity)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize full texts into rows ``(doc_id, start, length, doc_tokens, ids)``.

    ``tokenizer_file`` is read on the driver and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. Every document ends with ``end_id``, so a null or empty text yields only that id.
    ``ids`` holds little-endian uint32 token ids. Duplicate rows produce duplicate pieces.

    Each document is split into as many full-length pieces as possible. The remainder is split again if
    it exceeds half the capacity, because differencing only balances bins if each gets several pieces.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(BatchEncoder, Path(path).read_text("utf-8"))
    )

    def tokenize_batch(texts: pa.LargeStringArray) -> pa.Array:
        token_ids, offsets = get_encoder().encode(texts)
        ids_with_eos = np.insert(token_ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        spans = pairwise(offsets + np.arange(len(offsets)))
        return pa.array(
            [
                _split_token_ids(ids_with_eos[start:stop], capacity)
                for start, stop in spans
            ]
        )

    piece_schema = "struct<start: long, length: long, doc_tokens: long, ids: binary>"
    pieces = map_texts(tokenize_batch, f"array<{piece_schema}>", chunk_bytes=5_000_000)
    return docs.select("doc_id", inline_outer(pieces))


def estimate_pool_count(
    docs: DataFrame, capacity: int = SEQUENCE_CAPACITY, pool_size: int = PIECES_PER_POOL
) -> int:
    """Estimate the number of pools needed for about ``pool_size`` pieces each, without tokenizing."""
    full_pieces = octet_length("text") / (_ESTIMATED_BYTES_PER_TOKEN * capacity)
    n_rows, n_full_pieces = docs.agg(count("*"), F.sum(floor(full_pieces))).first()
    return max(1, math.ceil((n_rows + (n_full_pieces or 0)) / pool_size))


def pack_pieces(
    pieces: DataFrame, n_pools: int, *, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows ``(doc_id, start, length, ...)``.

    No sequence exceeds ``capacity``, and each sequence's pieces are contiguous from offset 0.
    Sequence ids are unique but not consecutive. If document ids are distinct, the result is
    independent of the input partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        lengths = pool["length"].to_numpy()
        bin_ids, offsets = np.empty((2, len(pool)), np.int64)
        for bin_id, indices in enumerate(pack_bins(lengths.tolist(), capacity)):
            bin_ids[indices] = bin_id
            offsets[indices] = np.cumsum(lengths[indices]) - lengths[indices]
        sequence_ids = bin_ids * n_pools + pool["sequence_id"].to_numpy()
        packed = pool.drop_columns("sequence_id").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets))

    # Each pool is keyed by the id of its first sequence.
    pooled_df = pieces.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "start", "length"), n_pools)
    )
    return pooled_df.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, unpadded ``length`` and ordered ``pieces``."""
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces, lit(b""), lambda acc, piece: concat(acc, piece.ids)).alias(
            "ids"
        ),
        F.sum("length").alias("length"),
        transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack the indices of ``lengths`` into a small number of bins, each summing to at most ``capacity``."""
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(lengths)} tokens exceeds the capacity of {capacity}"
        )
    full_bins = [[index] for index, length in enumerate(lengths) if length == capacity]
    short_lengths = {
        index: length for index, length in enumerate(lengths) if length < capacity
    }
    n_bins = max(1, math.ceil(sum(short_lengths.values()) / capacity))
    while True:
        bins = largest_differencing(short_lengths, n_bins)
        overflow = sum(max(0, n_tokens - capacity) for n_tokens, _ in bins)
        if not overflow:
            return full_bins + [indices for _, indices in bins]
        n_bins += math.ceil(overflow / capacity)


def largest_differencing(
    lengths: dict[int, int], n_bins: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``n_bins`` bins ``(sum, items)`` with nearly equal sums.

    Each item starts in its own partition, with all other bins empty. The two partitions with the
    largest spread are merged, pairing the fullest bin of one with the emptiest of the other, until
    one remains. A partition lists its bins in descending order of sum and omits empty bins.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in lengths.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tie_breaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        n_empty_left = n_bins - len(left)
        n_empty_right = n_bins - len(right)
        bin_pairs = zip(
            left[n_empty_right:], reversed(right[n_empty_left:]), strict=True
        )
        merged = left[:n_empty_right] + right[:n_empty_left]
        merged += [
            (sum_a + sum_b, items_a + items_b)
            for (sum_a, items_a), (sum_b, items_b) in bin_pairs
        ]
        merged.sort(key=itemgetter(0), reverse=True)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == n_bins else 0)
        heapq.heappush(heap, (-spread, tie_breaker, merged))
    return heap[0][2] if heap else []


def _split_token_ids(ids: np.ndarray, capacity: int) -> list[dict]:
    n_tokens = len(ids)
    starts = list(range(0, n_tokens, capacity))
    if n_tokens % capacity > capacity // 2:
        starts.append(starts[-1] + capacity // 2)
    return [
        {
            "start": start,
            "length": stop - start,
            "doc_tokens": n_tokens,
            "ids": ids[start:stop].tobytes(),
        }
        for start, stop in pairwise([*starts, n_tokens])
    ]
