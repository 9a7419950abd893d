"""Incrementally refresh Bronze from RAW at source-file granularity."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripstrata.layers.bronze import to_bronze, restore_lineage_names
from tripstrata.operators.compare import find_changed_files
from tripstrata.operators.merge import collect_distinct_values, isin_null_safe
from tripstrata.sources.table import Table

log = logging.getLogger(__name__)


def refresh_bronze(
    raw: DataFrame,
    bronze: Table,
    *,
    full_refresh: bool = False,
    processed_at: datetime | None = None,
    files_per_step: int = 24,
) -> set[str | None]:
    """Overwrite the partitions of files that are new or reloaded in RAW, and return the files written.

    Other partitions are untouched, even if their files are no longer in RAW; only a full refresh or the
    first build starts from scratch. Files are committed in batches of ``files_per_step`` and never
    partially, so rerunning an interrupted refresh resumes with the remaining files.
    """
    bronze.recover()
    processed_at = processed_at or datetime.now(UTC)
    if full_refresh or not bronze.exists():
        files = set(collect_distinct_values(raw, "source_file"))
        bronze.overwrite(to_bronze(raw, processed_at, files))
        return files

    changes = find_changed_files(raw, restore_lineage_names(bronze.read())).select(
        "source_file"
    )
    changed_files = sorted(
        (change.source_file for change in changes.collect()), key=str
    )
    bronze.declare(to_bronze(raw).schema)
    for batch in batched(changed_files, files_per_step):
        batch_df = raw.filter(isin_null_safe(col("source_file"), batch))
        bronze.replace_partitions(to_bronze(batch_df, processed_at, batch))
        log.info("refreshed %d files in Bronze", len(batch))
    return set(changed_files)
