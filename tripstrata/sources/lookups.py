"""Readers for the zone, vendor, rate code and payment type lookup CSV files."""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    from_csv,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
)
from pyspark.sql.types import StructType

from tripstrata.operators.reshape import union_with_label
from tripstrata.schemas import LOOKUP_SCHEMAS

# A record ends at any line break outside quotes. Spark's CSV reader either assumes a single line
# ending style per file or rewrites the line breaks inside quotes.
CSV_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?+)++'

# RFC 4180. By default Spark also reads a quoted empty string as null. Setting nullValue to a
# sentinel that never occurs in the data means only unquoted empty fields become null.
CSV_OPTIONS = {
    "escape": '"',
    "nullValue": chr(0xFFFF),
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


class HeaderError(ValueError):
    """Raised when a CSV header does not contain each schema column exactly once."""


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a UTF-8 CSV file with ``schema``, matching columns by header name.

    Header case, column order and extra columns are ignored, and LF and CRLF line endings may be mixed.
    Strings are preserved verbatim, including ``N/A``. An invalid header raises ``HeaderError``
    immediately; a malformed record fails the job.
    """
    text = regexp_replace("value", "^\N{ZERO WIDTH NO-BREAK SPACE}", "")
    indexed_records = posexplode(
        regexp_extract_all(text, lit(CSV_RECORD_PATTERN), 0)
    ).alias("number", "record")
    records_df = spark.read.text(path, wholetext=True).select(indexed_records)
    raw_header = next(csv.reader(row.record for row in records_df.head(1)), [])
    header = [name.strip().lower() for name in raw_header]
    if invalid_columns := [name for name in schema.names if header.count(name) != 1]:
        raise HeaderError(
            f"the header of {path} lacks or repeats {', '.join(invalid_columns)}"
        )

    column_types = {field.name: field.dataType.simpleString() for field in schema}
    schema_ddl = ", ".join(
        f"c{index} {column_types.get(name, 'string')}"
        for index, name in enumerate(header)
    )
    parsed_df = records_df.filter("number > 0").select(
        from_csv("record", schema_ddl, CSV_OPTIONS).alias("row")
    )
    return parsed_df.selectExpr(
        *(f"row.c{header.index(name)} AS {name}" for name in schema.names)
    )


def lookup_path(lookup_dir: str, name: str) -> str:
    """Return the path of a lookup's CSV file."""
    return f"{lookup_dir}/{name}.csv"


def read_lookups(spark: SparkSession, lookup_dir: str) -> dict[str, DataFrame]:
    """Read the four lookups from ``<lookup_dir>/<lookup name>.csv``."""
    return {
        name: read_lookup(spark, lookup_path(lookup_dir, name), schema)
        for name, schema in LOOKUP_SCHEMAS.items()
    }


def union_lookups(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Union all lookups with common ``code`` and ``label`` columns, followed by lookup-specific ones."""

    def normalize_lookup(lookup_df: DataFrame) -> DataFrame:
        key_column, *other_columns = lookup_df.columns
        label_column = next(
            name for name in other_columns if name.endswith(("_name", "_description"))
        )
        return lookup_df.selectExpr(
            f"{key_column} AS code", f"{label_column} AS label", "*"
        ).drop(key_column, label_column)

    return union_with_label(
        "lookup_name", {name: normalize_lookup(df) for name, df in lookups.items()}
    )
