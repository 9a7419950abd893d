"""Deployment-specific settings, stored with the data so that all jobs use the same values."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import SparkSession

from tripstrata.sources import files


@dataclass(frozen=True)
class Settings:
    """The calendar date range (inclusive) and the names of the city's airport zones."""

    calendar_start: date = date(2025, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    airport_names: tuple[str, ...] = (
        "Velmora Airport",
        "Quillon Airport",
        "Drexhollow Airport",
    )

    def __post_init__(self) -> None:
        if self.calendar_start > self.calendar_end:
            raise ValueError("the calendar ends before it starts")


def load_settings(spark: SparkSession, root: str) -> Settings:
    """Load the latest settings stored under ``root``, or the defaults if there are none."""
    version_files = files.list_names(spark, f"{root}/settings")
    if not version_files:
        return Settings()
    stored = json.loads(files.read_bytes(spark, f"{root}/settings/{version_files[-1]}"))
    date_range = (
        date.fromisoformat(stored[key]) for key in ("calendar_start", "calendar_end")
    )
    return Settings(*date_range, tuple(stored["airport_names"]))


def update_settings(spark: SparkSession, root: str, **changes: object) -> None:
    """Update the given settings, leaving the rest unchanged. Earlier versions are kept as history."""
    current = load_settings(spark, root)
    if (updated := replace(current, **changes)) != current:
        version = len(files.list_names(spark, f"{root}/settings")) + 1
        text = json.dumps(asdict(updated), default=str)
        files.write_new_text(spark, f"{root}/settings/{version:06d}.json", text)
