"""Near-duplicate detection by min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity").

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each value
matches between two documents with probability equal to their Jaccard similarity. This needs half as
many permutations as MinHash, and the estimate has slightly lower variance because the two values are
sampled without replacement.

The pipeline avoids all-pairs comparisons within an LSH bucket:

1. Deduplicate documents with identical shingle sets.
2. Compare each bucket member only with the bucket's most central member. This connects a
   near-duplicate cluster of any size with a few comparisons per member.
3. Resolve buckets that still span several components, such as unrelated pages that share a long
   passage, with exact prefix filtering on their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    col,
    count,
    desc,
    explode,
    first,
    least,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from tripstrata.llm.batches import (
    combine_hashes,
    hash_strings,
    map_texts,
    hash_ngrams,
    splitmix64_mix,
    split_words,
)
from tripstrata.llm.columns import MAX_BROADCAST_ROWS, broadcast_if_small
from tripstrata.llm.components import connected_components, merge_labels, relabel
from tripstrata.session import materialized, run_concurrently


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 24,
    permutations_per_band: int = 2,
) -> DataFrame:
    """Cluster near duplicates, returning ``(doc_id, n_shingles, component_id, kept)`` per input row.

    Texts are lowercased (ASCII only) and split on ASCII whitespace; a text shorter than a shingle
    counts as one shingle. Two documents are linked if the Jaccard similarity of their full sets of
    64-bit shingle hashes is at least ``percent``. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. The default bands miss about three in a million
    pairs at exactly 80% similarity, and far fewer above that.

    A null or blank text has no shingles and no links. A row with a null id has no links and a null
    component, and is kept. Duplicate rows each produce an output row. An id with several texts can
    merge the components of those texts.
    """
    signature = map_texts(
        lambda texts: _compute_signatures(
            shingle_sets(texts, shingle_words), bands, permutations_per_band
        ),
        "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>",
    )
    signatures = materialized(
        docs.select("doc_id", signature.alias("s")).select("doc_id", "s.*"),
        "signatures",
    )
    is_valid = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_df = materialized(
        signatures.filter(is_valid)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), first("buckets").alias("buckets")),
        "distinct-sets",
    )
    members = _candidate_buckets(distinct_df)
    components = _link_buckets(docs, members, shingle_words, percent)

    joined_df = signatures.drop("buckets").join(
        distinct_df.drop("buckets"), "fingerprint", "left"
    )
    canonical_id = (
        when(is_valid, col("first_id")).otherwise(col("doc_id")).alias("component_id")
    )
    groups = relabel(
        joined_df.select("doc_id", "n_shingles", canonical_id),
        "component_id",
        components,
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the documents marked ``kept`` by ``near_duplicate_groups``, with all their columns.

    Rows with the same non-null id and the same text are deduplicated.
    """
    groups = near_duplicate_groups(docs, **options).filter(col("doc_id").isNotNull())
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = materialized(
        id_stats.filter(~col("kept") | (col("rows") > 1)), "duplicates"
    )
    retained_ids = materialized(
        duplicate_ids.filter("kept").select("doc_id"), "repeated-ids"
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, MAX_BROADCAST_ROWS)
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    repeated_docs = docs.join(
        retained_ids, docs["doc_id"] == retained_ids["doc_id"], "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def shingle_sets(texts: pa.LargeStringArray, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    row_ids, hashes = hash_ngrams(
        words.row, hash_strings(words.vocabulary)[words.entry], shingle_words
    )
    split_rows = np.arange(1, len(texts))
    for text_hashes in np.split(hashes, np.searchsorted(row_ids, split_rows)):
        text_hashes.sort()
    is_new = np.ones(len(row_ids), bool)
    is_new[1:] = (row_ids[1:] != row_ids[:-1]) | (hashes[1:] != hashes[:-1])
    return np.split(hashes[is_new], np.searchsorted(row_ids[is_new], split_rows))


def min_max_hashes(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Return each set's min and max hash per permutation, with shape ``(len(sets), n_permutations, 2)``.

    The permutations are fixed affine maps over 32-bit integers. An empty set yields zeros.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    values = np.concatenate(sets).astype(np.uint32)
    coefficients = splitmix64_mix(
        np.arange(1, 2 * n_permutations + 1, dtype=np.uint64)
    ).astype(np.uint32)
    signatures = np.zeros((len(sets), n_permutations, 2), np.uint32)
    for index, (multiplier, offset) in enumerate(coefficients.reshape(-1, 2)):
        permuted = values * (multiplier | 1) + offset
        signatures[non_empty, index, 0] = np.minimum.reduceat(permuted, starts)
        signatures[non_empty, index, 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def _compute_signatures(
    sets: list[np.ndarray], bands: int, permutations_per_band: int
) -> pa.StructArray:
    packed_hashes = min_max_hashes(sets, bands * permutations_per_band).view(np.uint64)
    buckets = np.arange(bands, dtype=np.uint64)
    for band_hashes in np.split(packed_hashes[:, :, 0], permutations_per_band, axis=1):
        buckets = splitmix64_mix(combine_hashes(buckets, band_hashes))
    return pa.StructArray.from_arrays(
        [
            pa.array([len(shingles) for shingles in sets]),
            pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            pa.array(list(buckets.view(np.int64))),
        ],
        ["n_shingles", "fingerprint", "buckets"],
    )


def _candidate_buckets(distinct_df: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, crowd, centrality)`` for members of buckets with multiple shingle sets.

    ``crowd`` is the bucket size. A cluster's source document falls in the cluster's largest bucket in
    every band, so the total size of a document's buckets measures its centrality.
    """
    banded_df = distinct_df.select(
        col("first_id").alias("doc_id"), explode("buckets").alias("bucket")
    )
    bucket_sizes = banded_df.groupBy("bucket").agg(count("*").alias("crowd"))
    shared_buckets = materialized(bucket_sizes.filter(col("crowd") > 1), "buckets")
    members = banded_df.join(
        broadcast_if_small(shared_buckets, MAX_BROADCAST_ROWS), "bucket"
    )
    centrality = F.sum("crowd").over(Window.partitionBy("doc_id"))
    return materialized(members.withColumn("centrality", centrality), "bucket-members")


def _link_buckets(
    docs: DataFrame, members: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Compute component labels so that any two similar members of a bucket share a component."""

    def compute_shingles(texts: pa.LargeStringArray) -> pa.Array:
        hashes = [
            shingles.view(np.int64) for shingles in shingle_sets(texts, shingle_words)
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    candidate_ids = materialized(members.select("doc_id").distinct(), "involved-ids")
    candidates = docs.join(
        broadcast_if_small(candidate_ids, MAX_BROADCAST_ROWS), "doc_id", "left_semi"
    )
    full_sets = candidates.select(
        "doc_id", map_texts(compute_shingles, "array<long>").alias("shingles")
    )
    centre_id = min_by("doc_id", struct(-col("centrality"), "doc_id")).alias("a")
    sets, centres = run_concurrently(
        docs.sparkSession,
        [
            lambda: materialized(full_sets.distinct(), "shingle-sets"),
            lambda: materialized(members.groupBy("bucket").agg(centre_id), "centres"),
        ],
    )
    centre_pairs = members.join(centres, "bucket").select("a", col("doc_id").alias("b"))
    components = connected_components(_confirm(centre_pairs, sets, percent))

    unresolved_df = _unresolved_bucket_members(members, components)
    extra_edges = _confirm(
        _prefix_filter_pairs(unresolved_df.join(sets, "doc_id"), percent), sets, percent
    )
    component_edges = relabel(relabel(extra_edges, "a", components), "b", components)
    return merge_labels(components, connected_components(component_edges))


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, percent: int
) -> Column:
    overlap = overlap.cast("long")
    return 100 * overlap >= percent * (size_a - overlap + size_b)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs ``(a, b)`` with ``a != b`` whose exact Jaccard similarity meets the threshold."""
    pairs = materialized(pairs.filter(col("a") != col("b")).distinct(), "candidates")
    joined_df = pairs.join(sets.toDF("a", "of_a"), "a").join(
        sets.toDF("b", "of_b"), "b"
    )
    overlap = F.size(array_intersect("of_a", "of_b"))
    return joined_df.filter(
        _meets_jaccard_threshold(overlap, F.size("of_a"), F.size("of_b"), percent)
    ).select("a", "b")


def _unresolved_bucket_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(doc_id, component, weight)`` for members of buckets with untested cross-component pairs.

    ``weight`` is the number of returned documents in the component.
    """
    candidates = members.filter(col("crowd") > 2).withColumn("component", col("doc_id"))
    labelled_df = relabel(candidates, "component", components)
    flags_df = labelled_df.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_buckets = materialized(flags_df.filter("mixed"), "mixed-buckets")
    unresolved_df = (
        labelled_df.join(mixed_buckets, "bucket")
        .select("doc_id", "component")
        .distinct()
    )
    unresolved_df = materialized(unresolved_df, "mixed-members")
    weights = materialized(
        unresolved_df.groupBy("component").agg(count("*").alias("weight")), "weights"
    )
    return unresolved_df.join(weights, "component")


def _prefix_filter_pairs(docs: DataFrame, percent: int) -> DataFrame:
    """Generate candidate pairs ``(a, b)`` covering every similar cross-component pair in ``docs``.

    Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection"). With shingles ordered from rare to common, the overlap of two documents is bounded by
    the shingles each has ``remaining`` from their first shared shingle onward. The bound is checked on
    equivalence classes before expanding them into documents, so a passage shared by a million
    documents yields no pairs unless they contain little else. The highest-weight component for a
    shingle is not joined with itself.
    """
    size = F.size("shingles").alias("size")
    postings = docs.select(
        "doc_id", "component", "weight", size, explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        max_by("component", "weight").alias("heaviest"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    shared_df = postings.join(
        materialized(shingle_stats.filter("crosses"), "shingle-census"), "shingle"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    class_key = struct(
        "shingle",
        "size",
        row_number().over(frequency_window).cast("long").alias("remaining"),
        (col("component") == col("heaviest")).alias("is_heaviest"),
    )
    ranked_df = shared_df.select("doc_id", "component", class_key.alias("profile"))
    in_prefix = 100 * col("profile.remaining") >= percent * col("profile.size").cast(
        "long"
    )
    prefixes = materialized(ranked_df.filter(in_prefix), "prefixes")

    classes = materialized(prefixes.select("profile").distinct(), "prefix-classes")
    x, y = col("x"), col("y")
    is_candidate = _meets_jaccard_threshold(
        least(x.remaining, y.remaining), x["size"], y["size"], percent
    )
    probe_classes = classes.toDF("x").filter(~x.is_heaviest)
    class_pairs = probe_classes.join(
        classes.toDF("y"), (x.shingle == y.shingle) & is_candidate
    )
    pairs = class_pairs.join(prefixes.toDF("a", "in_a", "x"), "x").join(
        prefixes.toDF("b", "in_b", "y"), "y"
    )
    return pairs.filter(y.is_heaviest | (col("in_a") < col("in_b"))).select("a", "b")
