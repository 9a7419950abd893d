"""Small test corpora and helpers. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstrata.sources.literals import create_local_df

VERY_LONG_TEXT = " ".join(f"w{n % 9973}x{n % 7}" for n in range(60_000))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "?!"),
    (9005, VERY_LONG_TEXT),
    (9006, "one row that came twice"),
    (9006, "one row that came twice"),
    (None, "a row without an id"),
    (9007, "naïve 😀 日本語"),
]
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = """key hash score label bucket shard slot part start spans rule_spans containment n_items kept
    component_id fingerprint sequence_id offset lang_pred curve_index value rows nodes page
    with.dot""".split()


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def random_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ba de fi go lu ma ne po ri su ta",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def naive_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component (slow reference implementation)."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Simulate losing all executors: drop shuffle output and caches, leaving shared storage intact."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    spark.catalog.clearCache()
