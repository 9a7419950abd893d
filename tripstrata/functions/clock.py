"""Date and time functions for ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert these values through the session time
zone, which shifts timestamps in a daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _whole_seconds(timestamp: str) -> str:
    # Counting from year 1 keeps the interval positive, so the cast rounds down.
    return f"bigint({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00')"


def seconds_between(start: str, end: str) -> Column:
    """Count the second boundaries crossed: 12:00:00.9 to 12:00:01.1 returns 1."""
    return expr(f"{_whole_seconds(end)} - {_whole_seconds(start)}")


def minutes_between(start: str, end: str) -> Column:
    """Count the minute boundaries crossed: 12:00:59 to 12:01:00 returns 1."""
    return expr(f"{_whole_seconds(end)} DIV 60 - {_whole_seconds(start)} DIV 60")


def duration_minutes(start: str, end: str, precision: int = 10) -> Column:
    """Return ``seconds_between`` in minutes, rounded to two decimal places."""
    # Seconds * 100 / 60 never produces a rounding tie, so rint is exact and avoids a decimal division.
    hundredths = (
        f"bigint(rint(({_whole_seconds(end)} - {_whole_seconds(start)}) * 100 / 60))"
    )
    return expr(
        f"CAST(CAST({hundredths} AS decimal(14,0)) * 0.01 AS decimal({precision},2))"
    )


def date_key(timestamp: str) -> Column:
    """Return the date as a YYYYMMDD integer."""
    date_sql = f"date({timestamp})"
    key_sql = f"year({date_sql}) * 10000 + month({date_sql}) * 100 + day({date_sql})"
    # Spark infers a not-null filter on join keys. This form lets it simplify the filter to a null check
    # on the timestamp instead of computing the key twice.
    return expr(f"if({timestamp} IS NULL, NULL, coalesce({key_sql}, 0))")


def month_start(timestamp: str) -> Column:
    """Return the first day of the month."""
    return expr(f"trunc(date({timestamp}), 'month')")


def month_label(timestamp: str) -> Column:
    """Format the month as a YYYY-MM string."""
    return expr(f"date_format(date({timestamp}), 'yyyy-MM')")


def timestamp_at_hour(day: str, hour: str) -> Column:
    """Build a ``timestamp_ntz`` from a date and an hour of the day."""
    return expr(f"CAST({day} AS timestamp_ntz) + make_dt_interval(0, {hour})")


def hour_start(timestamp: str) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp_at_hour(f"date({timestamp})", f"hour({timestamp})")
