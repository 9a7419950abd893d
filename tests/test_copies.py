"""Tests for duplicate ranking and counting against brute-force results, with and without hot keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import LOAD_TIME, get_query_plan
from tripstrata.operators.copies import (
    MIN_HOT_KEY_ROWS,
    DedupSpec,
    count_copies,
    first_copies,
    rank_copies,
)
from tripstrata.operators.salting import salted_join
from tripstrata.sources.literals import create_local_df

SCHEMA = "moment long, note string, source_file string, source_row_number long, loaded_at timestamp"
RECORD_IDENTITY = DedupSpec(["moment", "note"], anchor="moment")


def make_rows(num_rows: int, hot_key_fraction: float) -> list[tuple]:
    """Generate rows with two hot keys and random duplicates in five files. Two file pairs tie on load time."""
    rng = random.Random(num_rows)
    rows = []
    for file, hours in zip("abcéZ", (0, 2, 2, 1, 1), strict=True):
        for row_number in range(1, num_rows // 5 + 1):
            if rng.random() < hot_key_fraction:
                record = rng.choice([(7, "stuck"), (None, None)])
            else:
                moment = rng.choice([None, 7, *[rng.randrange(num_rows)] * 20])
                record = moment, rng.choice(["", None])
            rows.append((*record, file, row_number, LOAD_TIME + timedelta(hours=hours)))
    return rows + rows[:50]


def expected_ranked_rows(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[4], -row[3], row[2]), reverse=True):
        groups[row[:2]].append(row)
    return [
        (*row, rank)
        for group in groups.values()
        for rank, row in enumerate(group, start=1)
    ]


def row_counts(df) -> Counter:
    return Counter(tuple(row.values()) for row in df.toArrow().to_pylist())


# Lineage variants for skewed data: the typical case, and two that defeat bucketing by load and row number.
LINEAGES = {
    "usual": lambda file, row_number, loaded_at: (file, row_number, loaded_at),
    "one row repeated": lambda file, row_number, loaded_at: ("a", 1, LOAD_TIME),
    "scattered": lambda file, row_number, loaded_at: (
        file,
        row_number * 10**9 + ord(file) * 10**4,
        loaded_at,
    ),
}


def make_skewed_rows(lineage: str) -> list[tuple]:
    return [
        (*row[:2], *LINEAGES[lineage](*row[2:]))
        for row in make_rows(4 * MIN_HOT_KEY_ROWS, 2 / 3)
    ]


@pytest.fixture(scope="module", params=["calm", *LINEAGES])
def rows(request) -> list[tuple]:
    return (
        make_rows(500, 0.1)
        if request.param == "calm"
        else make_skewed_rows(request.param)
    )


def max_task_share(df, hot_key_expr: str) -> float:
    """Return the largest fraction of hot-key rows in any one output partition."""
    tagged_df = df.select(
        "*", spark_partition_id().alias("task"), expr(hot_key_expr).alias("hot")
    )
    counts = Counter(
        row["task"] for row in tagged_df.toArrow().to_pylist() if row["hot"]
    )
    return max(counts.values()) / counts.total()


@pytest.mark.parametrize("clustered", [False, True])
def test_ranks_match_full_sort(spark, rows, clustered):
    ranked_df = rank_copies(
        create_local_df(spark, rows, SCHEMA), RECORD_IDENTITY, clustered=clustered
    )
    assert row_counts(ranked_df) == Counter(expected_ranked_rows(rows))
    assert dict(ranked_df.dtypes)["duplicate_rank"] == "int"


def test_deduplication_keeps_rank_one_rows(spark, rows):
    expected = Counter(row[:-1] for row in expected_ranked_rows(rows) if row[-1] == 1)
    assert (
        row_counts(first_copies(create_local_df(spark, rows, SCHEMA), RECORD_IDENTITY))
        == expected
    )


def test_adds_duplicate_count_to_each_row(spark, rows):
    group_sizes = Counter(row[:2] for row in rows)
    expected = Counter((*row, group_sizes[row[:2]]) for row in rows)
    assert (
        row_counts(count_copies(create_local_df(spark, rows, SCHEMA), RECORD_IDENTITY))
        == expected
    )


def test_ranks_are_deterministic_after_shuffle_output_loss(spark, rows):
    ranked_df = rank_copies(
        create_local_df(spark, rows, SCHEMA), RECORD_IDENTITY, clustered=True
    )
    first_result = Counter(ranked_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(ranked_df.collect()) == first_result


def test_rank_type_is_int_when_all_rows_share_anchor_value(spark):
    rows = [(None, str(n), "a", n, LOAD_TIME) for n in range(2 * MIN_HOT_KEY_ROWS)]
    ranked_df = rank_copies(create_local_df(spark, rows, SCHEMA), RECORD_IDENTITY)
    assert dict(ranked_df.dtypes)["duplicate_rank"] == "int"
    assert row_counts(ranked_df.select("duplicate_rank")) == {(1,): len(rows)}


def test_clustering_produces_balanced_range_partitions_in_one_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "(id DIV 2) * (id DIV 2) AS moment",
        "'' AS note",
        "'a' AS source_file",
        "id AS source_row_number",
        "now() AS loaded_at",
    )
    ranked_df = rank_copies(df, RECORD_IDENTITY, clustered=True)
    assert get_query_plan(ranked_df).count(
        "Exchange"
    ) == 1 and "rangepartitioning" not in get_query_plan(ranked_df)
    ranked_pdf = (
        ranked_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert (ranked_pdf.duplicate_rank == ranked_pdf.source_row_number % 2 + 1).all()
    ranges = ranked_pdf.groupby("task").moment.agg(["min", "max", "size"])
    assert len(ranges) == 8 and ranges["size"].max() < 1.4 * ranges["size"].mean()
    assert (ranges["max"].to_numpy()[:-1] < ranges["min"].to_numpy()[1:]).all()


def test_empty_input_returns_no_rows(spark):
    assert rank_copies(
        create_local_df(spark, [], SCHEMA), RECORD_IDENTITY, clustered=True
    ).isEmpty()


def test_unskewed_input_is_shuffled_once(spark):
    ranked_df = rank_copies(
        create_local_df(spark, make_rows(500, 0.1), SCHEMA), RECORD_IDENTITY
    )
    assert get_query_plan(ranked_df).count("Exchange") == 1


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = get_query_plan(
        first_copies(
            create_local_df(spark, make_rows(500, 0.1), SCHEMA), RECORD_IDENTITY
        )
    )
    assert "Partial" in plan.split("Exchange")[1]


@pytest.mark.parametrize("operator", [rank_copies, count_copies])
def test_hot_key_is_distributed_across_partitions(spark, operator):
    result_df = operator(
        create_local_df(spark, make_skewed_rows("usual"), SCHEMA), RECORD_IDENTITY
    )
    assert max_task_share(result_df, "note = 'stuck'") < 0.25
    assert not result_df.inputFiles(), "nothing had to be written out"


@pytest.mark.parametrize("lineage", ["one row repeated", "scattered"])
def test_hot_key_is_distributed_by_sort_when_lineage_cannot_be_bucketed(spark, lineage):
    ranked_df = rank_copies(
        create_local_df(spark, make_skewed_rows(lineage), SCHEMA).repartition(16),
        RECORD_IDENTITY,
    )
    assert max_task_share(ranked_df, "note = 'stuck'") < 0.4
    assert ranked_df.inputFiles()


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "if(id < 3000, 0, nullif(id, 5000)) AS key"
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"])
    assert row_counts(joined_df) == row_counts(skewed_df.join(lookup_df, "key"))
    assert max_task_share(joined_df, "key = 0") < 0.4
