"""Readers for the landing directory, which receives one Parquet file of trips per month."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripstrata.schemas import LINEAGE_SCHEMA, TRIP_SCHEMA
from tripstrata.sources import files
from tripstrata.sources.literals import create_local_df

# The publisher's month and file name formats, and the prefix of source_file values in RAW.
MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"
FILE_NAME_TEMPLATE = "yellow_tripdata_%s.parquet"
SOURCE_PREFIX = "yellow/"

# An unreadable file must fail the load, regardless of cluster defaults.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def file_name_for_month(month: str) -> str:
    """Return the file name for a month. Raises ``ValueError`` unless it is exactly YYYY-MM."""
    return FILE_NAME_TEMPLATE % _validate_month(month)


def months_between(start_month: str, end_month: str) -> list[str]:
    """Return all months from ``start_month`` to ``end_month``, inclusive."""
    start, end = (
        int(month[:4]) * 12 + int(month[5:]) - 1
        for month in map(_validate_month, (start_month, end_month))
    )
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}" for index in range(start, end + 1)
    ]


def _validate_month(month: str) -> str:
    if not isinstance(month, str) or not re.fullmatch(MONTH_PATTERN, month):
        raise ValueError(f"a month must be written YYYY-MM, not {month!r}")
    return month


def list_published_files(spark: SparkSession, landing_dir: str) -> list[str]:
    """List the Parquet files in ``landing_dir``. Raises ``FileNotFoundError`` if it is missing."""
    if not files.exists(spark, landing_dir):
        raise FileNotFoundError(f"the landing folder {landing_dir} does not exist")
    return [
        name
        for name in files.list_names(spark, landing_dir)
        if name.endswith(".parquet")
    ]


def require_readable(
    spark: SparkSession, landing_dir: str, file_names: Sequence[str]
) -> None:
    """Fail fast in the two cases where Spark would silently lose data.

    Spark skips zero-byte files, and reads ``VendorID`` as null in a case-sensitive session.
    """
    if spark.conf.get("spark.sql.caseSensitive").lower() == "true":
        raise ValueError(
            "landing files spell columns in any case; turn spark.sql.caseSensitive off"
        )
    for name in file_names:
        if not files.get_file_size(spark, f"{landing_dir}/{name}"):
            raise OSError(
                f"{landing_dir}/{name} has no bytes and is not a Parquet file"
            )


def with_source_metadata(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``source_row_number`` to a batch or streaming Parquet scan.

    The row index comes from the reader, so it needs no shuffle and is independent of file splits.
    """
    return df.selectExpr(
        "*",
        f"concat('{SOURCE_PREFIX}', _metadata.file_name) AS source_file",
        "_metadata.row_index + 1 AS source_row_number",
    )


def scan_landing(
    spark: SparkSession,
    landing_dir: str,
    loaded_at: datetime,
    file_names: Sequence[str] | None = None,
    schema: StructType = TRIP_SCHEMA,
) -> DataFrame:
    """Read the given landing files (all by default) with ``schema`` and add lineage columns.

    Columns are matched by name, ignoring case and order. Missing columns are null, columns outside
    the schema are dropped, and 32-bit integers are widened.
    """
    file_names = (
        list_published_files(spark, landing_dir) if file_names is None else file_names
    )
    if not file_names:
        return create_local_df(spark, [], StructType([*schema, *LINEAGE_SCHEMA]))
    require_readable(spark, landing_dir, file_names)
    reader = spark.read.schema(schema).options(**STRICT_READ_OPTIONS)
    df = reader.parquet(*(f"{landing_dir}/{name}" for name in file_names))
    return with_source_metadata(df).withColumn("loaded_at", lit(loaded_at))
