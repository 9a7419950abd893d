"""Source, trigger and partitioning helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripstrata.schemas import RAW_SCHEMA
from tripstrata.session import configured
from tripstrata.sources.landing import STRICT_READ_OPTIONS
from tripstrata.sources.table import Table

DAY = "pickup_day"

# By default Spark ignores files modified more than a week before the newest file it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = RAW_SCHEMA,
    **options: str | int,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``. Use ``maxFilesPerTrigger`` to limit the batch size."""
    reader = spark.readStream.schema(schema).options(
        **STRICT_READ_OPTIONS, **MAX_FILE_AGE_OPTIONS, **options
    )
    return reader.parquet(input_dir)


def create_available_now_writer(
    stream_df: DataFrame, checkpoint_dir: str
) -> DataStreamWriter:
    """Create a writer that resumes from ``checkpoint_dir``, processes all available input and stops."""
    return stream_df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )


def process_pending_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each pending micro-batch and its id.

    The callback must be idempotent, because the last batch may be replayed.
    """
    spark = stream_df.sparkSession
    # Late data touches many daily partitions with a few rows each. By default Spark would list them
    # with one task per directory, then write them all from a single task.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with (
        configured(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ),
        configured(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        ),
    ):
        create_available_now_writer(stream_df, checkpoint_dir).foreachBatch(
            process_batch
        ).start().awaitTermination()


def with_pickup_day(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add the pickup day partition column.

    A trip's duplicates and reversals share its pickup time, so they fall in the same partition.
    """
    return df.withColumn(DAY, col(timestamp_column).cast("date"))


def get_or_create_daily_table(template_df: DataFrame, path: str) -> Table:
    """Return the day-partitioned table at ``path``, creating it with ``template_df``'s schema if needed."""
    table = Table(template_df.sparkSession, path, DAY)
    table.declare(template_df.schema)
    return table
