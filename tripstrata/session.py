"""Spark session setup and helpers for shared scratch storage and concurrent jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

TASKS_PER_CORE = 4

# These settings and options apply to every table write, regardless of the session config.
WRITE_SETTINGS = {
    # Unlike the default type, this has statistics, so load timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes to only a few partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
WRITE_OPTIONS = {
    # Each open file buffers one row group, and scans can only split at row group boundaries.
    "parquet.block.size": str(16 * 2**20),
    # No reader here uses these histograms, and they add write overhead for every value.
    "parquet.size.statistics.enabled": "false",
    # Compresses hexadecimal keys better and faster than the default level.
    "parquet.compression.codec.zstd.level": "2",
    # Delta-encodes timestamps and row numbers, and stores keys without a per-value length prefix.
    "parquet.writer.version": "v2",
}

# The jobs give the same results on a session with Spark's defaults, in any time zone.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    **WRITE_SETTINGS,
    # A single build generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tripstrata").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count, used as a proxy for cluster scale."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting unset; it gets a temporary folder instead.
    """
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = tempfile.gettempdir()
    return f"{scratch_root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently so that small jobs do not queue behind a large one.

    Waits for all jobs to finish before raising the first error, if any.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    # Without this, a small cached DataFrame would keep one partition per shuffle partition.
    coalesce_conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with configured(frame.sparkSession, coalesce_conf_key, "true"):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


# Maps (session, *config keys) to a reference count and the ExitStack that restores the settings.
_conf_overrides: dict[tuple, tuple[int, ExitStack]] = {}
_conf_overrides_lock = threading.Lock()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` until the last concurrent context using them exits."""
    override_key = spark, *settings
    with _conf_overrides_lock:
        ref_count, exit_stack = _conf_overrides.get(override_key, (0, ExitStack()))
        if not ref_count:
            for key, value in settings.items():
                exit_stack.enter_context(configured(spark, key, value))
        _conf_overrides[override_key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, _ = _conf_overrides.pop(override_key)
            if ref_count > 1:
                _conf_overrides[override_key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def increase_scan_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily split scans into several tasks per core, unless the session sets its own minimum.

    Spark targets one task per core and often gets a few more, leaving most cores idle in the second wave.
    """
    key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(key, None) or str(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return _override_conf(spark, {key: min_partitions})


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Parquet to a new directory, using Zstandard unless the session sets a codec."""
    codec = (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
    # Timestamp columns have high cardinality, so the writer would fill a dictionary only to discard it.
    timestamp_columns = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    options = WRITE_OPTIONS | {
        f"parquet.enable.dictionary#{name}": "false" for name in timestamp_columns
    }
    with _override_conf(df.sparkSession, WRITE_SETTINGS):
        df.write.options(**options).parquet(
            path, partitionBy=partition_by, compression=codec
        )


def materialized(frame: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss."""
    path = new_scratch_path(frame.sparkSession, prefix)
    write_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
