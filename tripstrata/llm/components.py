"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tripstrata.session import materialized


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the graph with edges ``(a, b)``.

    A component's ID is its smallest node, which is omitted from the output. Each iteration attaches
    every node to its smallest neighbor and contracts the resulting trees to their roots, so the
    iteration count is logarithmic even on a long chain. High-degree nodes need only a ``min``
    aggregate, never an adjacency list.
    """
    edges_df = _canonicalize_edges(graph_df)
    labels_df = None
    while not edges_df.isEmpty():
        roots_df = _find_roots(
            edges_df.groupBy(col("b").alias("node")).agg(F.min("a").alias("component"))
        )
        labels_df = roots_df if labels_df is None else merge_labels(labels_df, roots_df)
        edges_df = _canonicalize_edges(
            relabel(relabel(edges_df, "a", roots_df), "b", roots_df)
        )
    return edges_df.toDF("node", "component") if labels_df is None else labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component ID. Unlabeled nodes keep their own ID."""
    lookup_df = labels_df.select(
        col("node").alias("_node"), col("component").alias("_label")
    )
    joined_df = df.join(lookup_df, col(column) == col("_node"), "left")
    return joined_df.withColumn(column, coalesce("_label", column)).drop(
        "_node", "_label"
    )


def merge_labels(previous_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Relabel the components in ``previous_df`` using ``new_df``, then union both sets of labels."""
    return materialized(
        relabel(previous_df, "component", new_df).unionByName(new_df), "components"
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialized(ordered_df.filter(col("a") < col("b")).distinct(), "links")


def _find_roots(parents_df: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping, which doubles the distance covered per iteration."""
    parents_df = materialized(parents_df, "parents")
    while True:
        non_roots_df = parents_df.select(col("node").alias("component"))
        if parents_df.join(non_roots_df, "component", "left_semi").isEmpty():
            return parents_df
        parents_df = materialized(
            relabel(parents_df, "component", parents_df), "parents"
        )
