"""The end-to-end monthly pipeline, and the only job that needs scheduling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tripstrata.functions.clock import month_label
from tripstrata.plans.build import BuildReport, build
from tripstrata.plans.ingest import IngestReport, ingest_months
from tripstrata.quality.periods import period_contents
from tripstrata.sources.lookups import read_lookups
from tripstrata.warehouse import Warehouse


@dataclass(frozen=True)
class RunReport(BuildReport):
    """A build report that also includes the report of the preceding ingest."""

    ingest: IngestReport

    def months_frame(self) -> DataFrame:
        """Return each month's load result, Bronze rows written, and Gold trip count and revenue."""
        measures = ["bronze_rows_written", "fact_rows", "revenue"]
        periods = period_contents(self.warehouse, self.started_at)
        by_month = periods.select(
            month_label("source_period").alias("load_month"), *measures
        )
        months = self.ingest.to_frame().join(by_month, "load_month", "left")
        return months.fillna(0, measures).orderBy("load_month")


def run_monthly(
    warehouse: Warehouse,
    landing: str,
    lookup_folder: str,
    months: Sequence[str],
    *,
    force: bool = False,
    loaded_at: datetime | None = None,
) -> RunReport:
    """Ingest pending months into RAW, then build and check all other tables.

    The warehouse may be empty. A failed load raises before anything is built; failed checks are
    returned in the report. Duplicates are ranked across all files and checks cover whole tables, but
    unchanged months are not rewritten, so a run with no pending months writes no trips.
    """
    lookups = read_lookups(warehouse.spark, lookup_folder)
    raw = warehouse.table("trips_raw")
    ingest_report = ingest_months(
        raw, landing, months, force=force, loaded_at=loaded_at
    )
    return RunReport(
        **vars(build(warehouse, lookups, changed_only=True)), ingest=ingest_report
    )
