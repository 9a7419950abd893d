"""Holdout splitting and training data sampling for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from tripstrata.session import materialized


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set. Documents with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(True)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Materialize ``(doc_id, text, label)`` for at most ``max_examples`` documents labelled 0 or 1.

    Sampling takes the ids with the smallest hashes, so it is deterministic. Conflicting labels for an
    id resolve to 1, and conflicting texts to the lexicographic maximum. Null text becomes empty.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    text = coalesce(F.max("text"), lit("")).alias("text")
    return materialized(examples.groupBy("doc_id", "label").agg(text), "examples")
