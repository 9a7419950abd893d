"""Test connected components, global row positions and training data sampling."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate, pairwise

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    simulate_shuffle_loss,
    naive_connected_components,
)
from tripstrata.llm.components import connected_components
from tripstrata.llm.ordering import with_positions
from tripstrata.llm.training import is_held_out, sample_labelled_docs
from tripstrata.session import configured
from tripstrata.sources.literals import create_local_df


def test_component_id_is_smallest_node_for_chains_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 160), 60)
    star_edges = [(999, leaf) for leaf in range(200, 400)]
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled_nodes),
        *star_edges,
        *star_edges,
        (500, 500),
    ]
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    expected = naive_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_positions_span_partitions_and_survive_executor_loss(spark):
    df = spark.range(1000).selectExpr("(id * 37) % 1000 AS n", "n % 5 AS weight")
    with configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        indexed_df, row_count = with_positions(df, ["n"], "place")
        weighted_df, total_weight = with_positions(df, ["n"], "before", "weight")
    simulate_shuffle_loss(spark)
    assert (row_count, total_weight) == (1000, 2000)
    assert all(row.place == row.n for row in indexed_df.collect())
    prefix_sums = list(accumulate((n % 5 for n in range(1000)), initial=0))
    assert all(row.before == prefix_sums[row.n] for row in weighted_df.collect())


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, *((n, "text") for n in range(50))])
    rows = [(9001, 1), (9002, None), (9003, 7), (9006, 0), (9006, 1), (None, 1)]
    labels_df = create_local_df(spark, rows, "doc_id long, mark int")
    sample = sample_labelled_docs(docs, labels_df, "mark", 10).collect()
    assert sorted(map(tuple, sample)) == [
        (9001, 1, ""),
        (9006, 1, "one row that came twice"),
    ]
    assert (
        sample_labelled_docs(
            docs, docs.selectExpr("doc_id", "0 AS mark"), "mark", 10
        ).count()
        == 10
    )


def test_holds_out_one_fifth_by_doc_id_checksum(spark):
    actual = (
        spark.range(-5, 50).toDF("doc_id").select("doc_id", is_held_out()).collect()
    )
    assert dict(actual) == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(-5, 50)
    }
