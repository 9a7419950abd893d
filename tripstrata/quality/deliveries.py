"""Read-only reports on the contents of RAW and how a load would change them.

``listing`` has one row per file in a landing folder, with its ``file_name`` and ``column_names``;
``records`` has the rows of those files, each with its ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    col,
    explode,
    expr,
    format_string,
    lit,
    lower,
    transform,
    when,
)

from tripstrata.dictionary import SKIPPED, UNPUBLISHED
from tripstrata.functions.paths import (
    ends_with_any,
    matching_suffixes,
    month_label_from_path,
)
from tripstrata.operators.compare import (
    count_by,
    summarize_file_loads,
    count_record_changes,
    summarize_loads_by_file_name,
)
from tripstrata.operators.reshape import aggregate_and_unpivot
from tripstrata.schemas import TRIP_COLUMNS
from tripstrata.sources.landing import FILE_NAME_TEMPLATE, MONTH_PATTERN


def load_summary(raw: DataFrame) -> DataFrame:
    """Return the row count and latest load time of each month in RAW, ordered by month."""
    by_month = summarize_file_loads(raw).groupBy(
        month_label_from_path("source_file").alias("load_month")
    )
    return by_month.agg(
        F.sum("row_count").alias("row_count"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    ).orderBy("load_month")


def plan_loads(requests: DataFrame, raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Dry-run each request independently, classifying it as refused, skipped, unpublished or to be loaded."""
    is_valid_month = col("load_month").rlike(rf"\A{MONTH_PATTERN}\z")
    requested_file = when(
        is_valid_month, format_string(FILE_NAME_TEMPLATE, "load_month")
    )
    name_length = len(FILE_NAME_TEMPLATE % "YYYY-MM")
    raw_counts = (
        count_by(raw, "source_file")
        .groupBy(expr(f"right(source_file, {name_length}) AS file_name"))
        .agg(F.sum("row_count").alias("held_rows"))
    )
    status = (
        when(expr("file_name IS NULL"), "refused")
        .when(expr("held_rows > 0 AND force_reload IS NOT TRUE"), SKIPPED)
        .when(expr("is_published IS NULL"), UNPUBLISHED)
        .otherwise("load")
    )
    return (
        requests.withColumn("file_name", requested_file)
        .join(raw_counts, "file_name", "left")
        .join(
            listing.selectExpr("file_name", "true AS is_published"), "file_name", "left"
        )
        .select(
            "request_id",
            "load_month",
            status.alias("status"),
            expr("if(file_name IS NULL, NULL, coalesce(held_rows, 0)) AS raw_rows"),
        )
    )


def compare_source_counts(
    raw: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Reconcile each published file's row count with its row count in RAW."""
    load_stats = summarize_loads_by_file_name(raw, _collect_file_names(listing))
    return (
        listing.join(count_by(records, "file_name", "file_rows"), "file_name", "left")
        .join(
            load_stats.withColumnRenamed("row_count", "raw_rows"), "file_name", "left"
        )
        .fillna(0, ["file_rows", "raw_rows"])
        .selectExpr(
            "file_name",
            "file_rows",
            "raw_rows",
            "file_rows - raw_rows AS difference",
            "file_rows = raw_rows AS counts_match",
        )
    )


def detect_schema_drift(listing: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each file's columns as matched, missing or undeclared, and count their non-null values.

    For an undeclared column, ``filled_rows`` is the number of values that a load would drop.
    """
    count_exprs = {
        name.lower(): {"held": f"count(`{name}`)"} for name in records.columns
    }
    non_null_counts = aggregate_and_unpivot(
        records, "column_name", count_exprs, by=["file_name"]
    )

    all_columns = array_union(lit(list(TRIP_COLUMNS)), transform("column_names", lower))
    original_name = expr(
        "get(filter(column_names, name -> lower(name) = column_name), 0)"
    )
    status = (
        when(expr("file_spelling IS NULL"), "missing")
        .when(col("column_name").isin(*TRIP_COLUMNS), "matched")
        .otherwise("undeclared")
    )
    return (
        listing.withColumn("column_name", explode(array_compact(all_columns)))
        .withColumn("file_spelling", original_name)
        .join(non_null_counts, ["file_name", "column_name"], "left")
        .select(
            "file_name",
            "column_name",
            status.alias("status"),
            "file_spelling",
            expr("if(file_spelling IS NULL, 0, coalesce(held, 0)) AS filled_rows"),
        )
    )


def diff_republished_files(
    raw: DataFrame, listing: DataFrame, records: DataFrame
) -> DataFrame:
    """Count the RAW records that a forced reload of each published file would keep, remove and add."""
    file_names = _collect_file_names(listing)
    old = raw.filter(ends_with_any("source_file", file_names))
    old = old.withColumn(
        "file_name", explode(matching_suffixes("source_file", file_names))
    )

    presence_flags = (
        f"exists(column_names, name -> lower(name) = '{c}') AS has_{c}"
        for c in TRIP_COLUMNS
    )
    new = records.join(listing.selectExpr("file_name", *presence_flags), "file_name")
    new = new.selectExpr(
        "file_name", *(f"if(has_{c}, {c}, NULL) AS {c}" for c in TRIP_COLUMNS)
    )

    changes = count_record_changes(old, new, "file_name", TRIP_COLUMNS)
    return listing.select("file_name").join(changes, "file_name", "left").fillna(0)


def _collect_file_names(listing: DataFrame) -> list[str]:
    """Collect the file names (one per month). Unlike a join, literals enable partition pruning on RAW."""
    return [row.file_name for row in listing.select("file_name").collect()]
