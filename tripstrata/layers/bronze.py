"""Bronze layer: unmodified RAW values, plus the month of each row's source file."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from tripstrata.functions.paths import period_from_path
from tripstrata.schemas import LINEAGE_COLUMNS
from tripstrata.sources.literals import create_local_df

BRONZE_LINEAGE_COLUMNS = (
    "_source_file",
    "_source_period",
    "_source_row_number",
    "_loaded_at",
)


def to_bronze(
    raw_df: DataFrame,
    processed_at: datetime | None = None,
    source_files: Collection[str | None] | None = None,
) -> DataFrame:
    """Keep all source columns and prefix lineage columns with an underscore to avoid name collisions.

    If ``source_files`` is provided, the month is parsed once per file instead of once per row.
    """
    period = period_from_path("source_file")
    if source_files is not None:
        periods_df = create_local_df(
            raw_df.sparkSession, zip(source_files), "_file string"
        )
        periods_df = broadcast(
            periods_df.withColumn("_period", period_from_path("_file"))
        )
        raw_df = raw_df.join(periods_df, expr("source_file = _file"), "left")
        period = col("_period")
    lineage = {
        "_source_file": col("source_file"),
        "_source_period": period,
        "_source_row_number": col("source_row_number"),
        "_loaded_at": col("loaded_at"),
        "_bronze_processed_at": lit(processed_at or datetime.now(UTC)),
    }
    return raw_df.withColumns(lineage).drop(*LINEAGE_COLUMNS, "_file", "_period")


def restore_lineage_names(bronze_df: DataFrame) -> DataFrame:
    """Rename Bronze lineage columns to their RAW and Silver names and drop the processing timestamp."""
    renames = {name: name.removeprefix("_") for name in BRONZE_LINEAGE_COLUMNS}
    return bronze_df.drop("_bronze_processed_at").withColumnsRenamed(renames)
