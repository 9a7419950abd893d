"""Benchmark contamination detection using size-partitioned MinHash containment search.

Based on Zhu et al., "LSH Ensemble". For a fixed containment, Jaccard similarity decreases as the
document grows, so no single MinHash setting suits both short and long documents. Documents are
therefore partitioned by size, and each partition is tuned for its upper bound ``u``.

A sketch holds the ``k`` smallest shingle hashes. If a document contains ``c`` shingles of an item,
the probability that none is in its sketch is at most ``(1 - k/u) ** c``. This determines each item's
probe depth in each partition. Every candidate is then verified against the shingle text.

Only Spark built-ins are used. As long as the benchmark index is small enough to broadcast, the search
shuffles only the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tripstrata.llm.columns import (
    MAX_BROADCAST_ROWS,
    join_findings,
    bind,
    broadcast_if_small,
    row_key,
    extract_words,
)
from tripstrata.session import materialized

# Ratio between the upper bounds of consecutive size partitions.
_PARTITION_RATIO = 1.25
# Shingles shared by more items than this, such as question boilerplate, are probed only as a last resort.
_COMMON_SHINGLE_ITEMS = 8


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-5,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Find pairs where a document contains at least ``percent`` of an item's distinct shingles.

    ``benchmark_df`` must have ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, the exact
    ``containment`` and the document's ``key``. There are no false positives, and a pair exactly at
    the threshold is missed with probability at most ``miss_rate``.

    Words are lowercase alphanumeric tokens. A text shorter than a shingle forms a single shingle,
    so such an item matches only a document with the same words. Texts that are null or have no words
    never match. Duplicate rows count once, and null IDs are treated like any other ID.
    """
    items_df = _item_shingles(benchmark_df, shingle_words, percent)
    probes_df = _item_probes(items_df, miss_rate)
    max_depth = probes_df.agg(F.max("depth")).first()[0] or 0.0

    sketches_df = _document_sketches(docs_df, shingle_words, max_depth)
    matches_df = sketches_df.join(broadcast_if_small(probes_df, broadcast_rows), "hash")
    matches_df = matches_df.filter(col("rank") < col("depth") * col("upper_bound"))
    candidates_df = materialized(
        matches_df.select("key", "item").distinct(), "leak-candidates"
    )

    candidate_docs_df = docs_df.select(row_key().alias("key"), "text").join(
        candidates_df, "key", "left_semi"
    )
    doc_shingles_df = candidate_docs_df.select(
        "key", explode(_shingles(shingle_words)).alias("words")
    )
    item_hashes_df = broadcast_if_small(items_df.select("hash"), broadcast_rows)
    doc_shingles_df = doc_shingles_df.join(
        item_hashes_df, xxhash64("words") == col("hash"), "left_semi"
    )
    shared_df = candidates_df.join(items_df, "item").join(
        doc_shingles_df, ["key", "words"], "left_semi"
    )
    overlaps_df = shared_df.groupBy("key", "item", "item_id", "size", "needed").count()
    return overlaps_df.filter(col("count") >= col("needed")).select(
        "key.doc_id",
        "item_id",
        (col("count") / col("size")).alias("containment"),
        "key",
    )


def mark_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: float
) -> DataFrame:
    """Add ``contaminated``, the ``n_items`` found by ``find_leaks``, and their maximum ``containment``."""
    leak_stats_df = (
        find_leaks(docs_df, benchmark_df, **options)
        .groupBy("key")
        .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    joined_df = join_findings(docs_df, materialized(leak_stats_df, "leaks")).fillna(
        0, ["n_items", "containment"]
    )
    return joined_df.withColumn("contaminated", col("n_items") > 0)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options: float
) -> DataFrame:
    """Remove the documents matched by ``find_leaks``, preserving all columns."""
    leaks_df = materialized(
        find_leaks(docs_df, benchmark_df, **options).select("key").distinct(), "leaks"
    )
    return docs_df.join(leaks_df, row_key() == leaks_df["key"], "left_anti")


def _shingles(shingle_words: int, *, hashed: bool = False) -> Column:
    """Return the shingles of ``text``, each as an array of words or, if ``hashed``, as its hash."""

    def build_shingles(words: Column) -> Column:
        def shingle_at(start: Column) -> Column:
            shingle = F.slice(words, start, shingle_words)
            return xxhash64(shingle) if hashed else shingle

        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        return when(size(words) > 0, transform(starts, shingle_at))

    return bind(extract_words(col("text")), build_shingles)


def _item_shingles(
    benchmark_df: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return one row per item and distinct shingle, with the item's ``size`` and ``needed`` overlap."""
    item_key = xxhash64("item_id", "text").alias("item")
    shingles_df = benchmark_df.select(
        item_key, "item_id", explode(_shingles(shingle_words)).alias("words")
    ).distinct()
    with_size_df = shingles_df.withColumn(
        "size", count("*").over(Window.partitionBy("item"))
    )
    columns = {
        "needed": expr(f"(size * {percent} + 99) div 100"),
        "hash": xxhash64("words"),
    }
    return materialized(with_size_df.withColumns(columns), "item-shingles")


def _item_probes(items_df: DataFrame, miss_rate: float) -> DataFrame:
    """Build item sketches ``(hash, item, depth)`` that probe a document's first ``depth * u`` hashes.

    A matching document lacks at most ``size - needed`` of the item's shingles, so probing one more
    than that is sufficient.
    """
    frequencies_df = materialized(
        items_df.groupBy("hash").agg(count("*").alias("uses")), "shingle-uses"
    )
    is_common = col("uses") > _COMMON_SHINGLE_ITEMS
    item_window = Window.partitionBy("item")
    min_overlap = greatest(
        col("needed") - count_if(is_common).over(item_window), lit(1)
    )
    ranked_df = items_df.join(frequencies_df, "hash").withColumns(
        {
            "rank": row_number().over(item_window.orderBy(is_common, "hash")),
            "depth": 1 - F.pow(miss_rate, 1 / min_overlap),
        }
    )
    sketches_df = ranked_df.filter(col("rank") <= col("size") - col("needed") + 1)
    return materialized(sketches_df.select("hash", "item", "depth"), "probes")


def _document_sketches(
    docs_df: DataFrame, shingle_words: int, depth: float
) -> DataFrame:
    """Return each document's bottom-k sketch as ``(key, upper_bound, rank, hash)`` rows."""
    sorted_hashes = sort_array(array_distinct(_shingles(shingle_words, hashed=True)))
    hashes_df = docs_df.select(row_key().alias("key"), sorted_hashes.alias("hashes"))
    size_partition = ceil(log(_PARTITION_RATIO, array_size("hashes")))
    # If the bound were nullable, Spark would shingle every text a second time just for the null check.
    upper_bound = coalesce(ceil(F.pow(_PARTITION_RATIO, size_partition)), lit(0))
    with_bound_df = hashes_df.withColumn("upper_bound", upper_bound)
    sketch = F.slice("hashes", 1, ceil(depth * col("upper_bound")).cast("int"))
    return with_bound_df.select(
        "key", "upper_bound", posexplode(sketch).alias("rank", "hash")
    )
