"""Encoding of partition values as directory names.

Spark names each partition directory after its value, which breaks for some strings: an empty string
is read back as null, and a long one exceeds the name length limit. These values use their hash as the
directory label, and the original value is stored in an extra column in the data files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructType

from tripstrata.sources.literals import create_local_df

NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"
HASH_PREFIX = "_"
PARTITION_VALUE_COLUMN = "_partition_text"
# Escaping can triple a string's length, and directory names are limited to 255 bytes.
MAX_LABEL_LENGTH = 75


def label_of_value(value: object) -> str | None:
    """Return the directory label for a string, date or null partition value."""
    if value is None:
        return None
    text = str(value)
    is_valid_label = 1 <= len(
        text.encode()
    ) <= MAX_LABEL_LENGTH and not text.startswith(HASH_PREFIX)
    return (
        text if is_valid_label else HASH_PREFIX + hashlib.md5(text.encode()).hexdigest()
    )


def label_of_folder(folder: str) -> str | None:
    """Parse the label from a path ending in ``<column>=<label>``."""
    label = folder.rpartition("=")[2]
    return None if label == NULL_PARTITION_LABEL else unquote(label)


def _is_hashed(folder: str) -> bool:
    return (label_of_folder(folder) or "").startswith(HASH_PREFIX)


def with_partition_labels(df: DataFrame, column: str) -> DataFrame:
    """Encode the partition column for writing, using the same rules as ``label_of_value``."""
    if df.schema[column].dataType != StringType():
        return df
    is_valid_label = f"octet_length({column}) BETWEEN 1 AND {MAX_LABEL_LENGTH}"
    is_valid_label += f" AND NOT startswith({column}, '{HASH_PREFIX}')"
    label = f"if({is_valid_label}, {column}, concat('{HASH_PREFIX}', md5({column})))"
    return df.withColumns(
        {
            PARTITION_VALUE_COLUMN: expr(f"if({is_valid_label}, NULL, {column})"),
            column: expr(label),
        }
    )


def read_partition_value(spark: SparkSession, folder: str) -> str | None:
    """Return a directory's original partition value as a string."""
    if _is_hashed(folder):
        return (
            spark.read.schema(f"{PARTITION_VALUE_COLUMN} string")
            .parquet(folder)
            .first()[0]
        )
    return label_of_folder(folder)


def scan_partitions(
    spark: SparkSession,
    base_path: str,
    partition_dirs: Sequence[str],
    schema: StructType,
    column: str,
) -> DataFrame:
    """Read the given partitions under ``base_path``, preserving partition pruning on ``column``.

    Each hashed partition is a separate union branch with a literal value, so filters prune it too.
    """
    paths = [f"{base_path}/{partition_dir}" for partition_dir in partition_dirs]
    reader = spark.read.schema(schema).option("basePath", base_path)
    partition_dfs = [
        reader.parquet(path).withColumn(column, lit(read_partition_value(spark, path)))
        for path in filter(_is_hashed, paths)
    ]
    if unhashed_paths := [path for path in paths if not _is_hashed(path)]:
        partition_dfs.append(reader.parquet(*unhashed_paths))
    if not partition_dfs:
        return create_local_df(spark, [], schema)
    return reduce(DataFrame.unionByName, partition_dfs).select(*schema.names)
