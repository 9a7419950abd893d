"""Jobs that materialize tables from an extract, exposed as functions of ``(spark, folder)``.

Each job writes under ``root`` (a new scratch folder by default) and reads its result back from there.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripstrata.extract import Extract
from tripstrata.operators.checks import Relationship, run_checks
from tripstrata.plans.build import build
from tripstrata.quality.suite import CHECKS
from tripstrata.session import run_concurrently, new_scratch_path
from tripstrata.warehouse import Warehouse, select_tables

log = logging.getLogger(__name__)

# Example query for ``run_star_schema_sql`` that uses all seven Gold tables.
AIRPORT_TIPPING_SQL = """
SELECT d.year_month, t.day_part, z.is_airport AS from_airport, v.vendor_name,
       r.is_airport_rate, p.is_paid_trip,
       count(*) AS trips,
       CAST(sum(f.tip_amount) AS DECIMAL(22, 2)) AS tips,
       CAST(sum(f.total_amount) AS DECIMAL(22, 2)) AS revenue
FROM fact_trips f
JOIN dim_date d ON d.date_key = f.pickup_date_key
JOIN dim_time t ON t.time_key = f.pickup_time_key
JOIN dim_zone z ON z.location_id = f.pickup_location_id
JOIN dim_vendor v ON v.vendor_id = f.vendor_id
JOIN dim_rate_code r ON r.rate_code_id = f.rate_code_id
JOIN dim_payment_type p ON p.payment_type_id = f.payment_type_id
GROUP BY ALL
"""


def build_all_layers(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Build and check all layers from the extract's RAW, and report on the sixteen tables."""
    extract = Extract(spark, folder)
    root = root or new_scratch_path(spark, "warehouse")
    return build(
        Warehouse(spark, root, raw=extract.read("trips_raw")), extract.lookups()
    ).to_frame()


def run_star_schema_sql(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    sql: str = AIRPORT_TIPPING_SQL,
) -> DataFrame:
    """Materialize the star schema, register its seven tables as views, and run ``sql`` against them."""
    _materialize_tables(spark, folder, root, *select_tables(["gold"])).register_views()
    return spark.sql(sql)


def bronze_trips(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Materialize all of Bronze, partitioned by source file so individual files can be replaced."""
    return _materialize_tables(spark, folder, root, "bronze_trips").read("bronze_trips")


def silver_audit(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Materialize every row with its standardized values, first failed rule and duplicate rank."""
    return _materialize_tables(spark, folder, root, "silver_audit").read("silver_audit")


def silver_trips(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Materialize the valid, deduplicated trips."""
    return _materialize_tables(spark, folder, root, "silver_trips").read("silver_trips")


def silver_quality_summary(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Materialize row counts by month and audit status."""
    return _materialize_tables(spark, folder, root, "silver_quality_summary").read(
        "silver_quality_summary"
    )


def fact_trips(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Materialize the fact table."""
    return _materialize_tables(spark, folder, root, "fact_trips").read("fact_trips")


def dim_date(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Materialize the date dimension from the folder's settings, and log pickup and dropoff orphan counts."""
    return _materialize_with_coverage(spark, folder, root, "dim_date")


def dim_time(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Materialize the hour dimension, and log pickup and dropoff orphan counts."""
    return _materialize_with_coverage(spark, folder, root, "dim_time")


def dim_zone(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Materialize the zone dimension."""
    return _materialize_tables(spark, folder, root, "dim_zone").read("dim_zone")


def dim_vendor(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Materialize the vendor dimension."""
    return _materialize_tables(spark, folder, root, "dim_vendor").read("dim_vendor")


def dim_rate_code(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Materialize the rate code dimension."""
    return _materialize_tables(spark, folder, root, "dim_rate_code").read(
        "dim_rate_code"
    )


def dim_payment_type(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Materialize the payment type dimension."""
    return _materialize_tables(spark, folder, root, "dim_payment_type").read(
        "dim_payment_type"
    )


def _materialize_with_coverage(
    spark: SparkSession, folder: str, root: str | None, name: str
) -> DataFrame:
    tables = {
        name: _materialize_tables(spark, folder, root, name).read(name),
        "fact_trips": Extract(spark, folder).read("fact_trips"),
    }
    fk_checks = [
        check
        for check in CHECKS
        if isinstance(check, Relationship) and check.parent == name
    ]
    for result in run_checks(tables.get, fk_checks):
        level = logging.INFO if result.passed else logging.WARNING
        log.log(
            level,
            "%s lacks the %s of %d trips",
            name,
            result.check.column,
            result.violations,
        )
    return tables[name]


def _materialize_tables(
    spark: SparkSession, folder: str, root: str | None, *names: str
) -> Warehouse:
    """Overwrite each named table from the extract in one query plan, without writing intermediate tables."""
    extract = Extract(spark, folder)
    warehouse = Warehouse(spark, root or new_scratch_path(spark, "warehouse"))

    def write_table(name: str) -> None:
        warehouse.table(name).overwrite(extract.for_storing(name))

    run_concurrently(spark, [partial(write_table, name) for name in names])
    return warehouse
