"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains ``labels`` and ``benchmark``. All stages except the last preserve their input
columns. Null and empty texts pass through every stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tripstrata.llm.decontamination import drop_contaminated
from tripstrata.llm.near_dedup import drop_near_duplicates
from tripstrata.llm.packing import pack_documents
from tripstrata.llm.pii import redact_personal_data
from tripstrata.llm.queries import read_table, toxicity_model
from tripstrata.llm.toxicity import drop_toxic
from tripstrata.session import materialized

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB for the rest of the session, unless a size is already set.

    Spark's default is 64 MB, and each task holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "1m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels."""
    _configure_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each group's lowest ID."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's shingles."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars``, if present, by the change in length."""
    if "n_chars" not in docs.columns:
        return redact_personal_data(docs)
    n_chars = col("n_chars")
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_personal_data(
        docs.withColumn("n_chars", n_chars - text_length)
    )
    return redacted_df.withColumn("n_chars", n_chars + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 1024-token sequence."""
    _configure_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs
