"""Ingest monthly files from the landing folder into RAW, a table partitioned by source file."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tripstrata.dictionary import LOADED, SKIPPED, UNPUBLISHED
from tripstrata.operators.compare import summarize_loads_by_file_name
from tripstrata.schemas import LINEAGE_COLUMNS, RAW_SCHEMA
from tripstrata.sources.landing import (
    SOURCE_PREFIX,
    file_name_for_month,
    list_published_files,
    scan_landing,
)
from tripstrata.sources.literals import create_local_df
from tripstrata.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingest: each month's status, the resulting RAW, and the rows removed and added."""

    statuses: Mapping[str, str]
    raw: DataFrame
    removed: DataFrame
    added: DataFrame

    def touched_rows(self) -> DataFrame:
        """Return the removed and added rows of every loaded month."""
        return self.removed.union(self.added)

    def to_frame(self) -> DataFrame:
        """Return one row per month with its status, RAW row count and load timestamp."""
        rows = [
            (month, status, file_name_for_month(month))
            for month, status in self.statuses.items()
        ]
        schema = "load_month string, status string, file_name string"
        load_stats = summarize_loads_by_file_name(self.raw, [name for *_, name in rows])
        months = create_local_df(self.raw.sparkSession, rows, schema).join(
            load_stats, "file_name", "left"
        )
        return months.drop("file_name").fillna({"row_count": 0}).orderBy("load_month")


def ingest_months(
    raw: Table,
    landing: str,
    months: Sequence[str],
    *,
    force: bool = False,
    loaded_at: datetime | None = None,
) -> IngestReport:
    """Load months missing from RAW, creating it if needed. ``force`` also reloads existing months.

    A malformed month is rejected before any write, and a month with no file only logs a warning.
    All pending files are read in one shuffle-free scan and committed together, so an unreadable
    file fails the run and leaves RAW unchanged. Reloading an empty file removes its month
    from RAW.
    """
    file_names = {month: file_name_for_month(month) for month in months}
    published = set(list_published_files(raw.spark, landing))
    raw.declare(RAW_SCHEMA)
    existing_paths = raw.partitions() - {None}

    statuses, pending, stale_paths = {}, [], []
    for month, name in file_names.items():
        paths = [path for path in existing_paths if path.endswith(name)]
        if paths and not force:
            statuses[month] = SKIPPED
        elif name not in published:
            statuses[month] = UNPUBLISHED
            log.warning("%s is not published yet; a later run will load it", month)
        else:
            statuses[month] = LOADED
            pending.append(name)
            stale_paths += paths
    removed = raw.read(())
    if pending:
        removed = raw.replace_partitions(
            _scan_with_raw_schema(raw, landing, pending, loaded_at),
            dropping=stale_paths,
        )
    added = raw.read([SOURCE_PREFIX + name for name in pending])
    if log.isEnabledFor(logging.INFO):
        log.info("loaded %d rows from %d files", added.count(), len(pending))
    return IngestReport(statuses, raw.read(), removed, added)


def append_new_files(
    raw: Table,
    landing: str,
    *,
    new_columns: StructType | None = None,
    loaded_at: datetime | None = None,
) -> list[str]:
    """Declare ``new_columns``, append the published files missing from RAW, and return their names.

    A column added at the source is dropped until it is declared. Subsequent loads then include it,
    and existing rows read it as null without being rewritten.
    """
    published = list_published_files(raw.spark, landing)
    raw.declare(StructType([*RAW_SCHEMA, *(new_columns or ())]))
    existing_paths = raw.partitions()
    pending = [name for name in published if SOURCE_PREFIX + name not in existing_paths]
    if pending:
        raw.append(_scan_with_raw_schema(raw, landing, pending, loaded_at))
    return pending


def get_source_schema(raw: Table) -> StructType:
    """Return the schema read from source files: RAW's schema without the lineage columns."""
    return StructType(
        [field for field in raw.schema() if field.name not in LINEAGE_COLUMNS]
    )


def _scan_with_raw_schema(
    raw: Table, landing: str, file_names: list[str], loaded_at: datetime | None
) -> DataFrame:
    load_timestamp = loaded_at or datetime.now(UTC)
    return scan_landing(
        raw.spark, landing, load_timestamp, file_names, get_source_schema(raw)
    )
