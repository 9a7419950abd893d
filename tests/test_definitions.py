"""Check that each query with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

import pytest

from tests.odd_rows import write_edge_case_extract
from tests.support import (
    DAYLIGHT_SAVING_ZONE,
    assert_tables_equal,
    run_sql,
    run_concurrently,
)
from tripstrata.catalog import REPORTS, discover_queries
from tripstrata.definitions import get_sql_definition, has_sql_definition
from tripstrata.plans import queries as jobs
from tripstrata.session import configured

QUERIES = {**REPORTS, **discover_queries(jobs)}
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
REPORTS_READING_RAW = sorted(
    REPORTS.keys() - {"check_not_null", "check_unique", "schema_drift_report"}
)


@pytest.fixture(scope="module")
def results(spark, extract):
    def run_query(name: str):
        return QUERIES[name](spark, extract).drop("_bronze_processed_at").toArrow()

    with configured(spark, *DAYLIGHT_SAVING_ZONE):
        return run_concurrently(QUERIES_WITH_SQL, run_query)


@pytest.fixture(scope="module")
def results_without_trips(spark, tmp_path_factory):
    extract_dir = write_edge_case_extract(tmp_path_factory.mktemp("empty"), raw=[])
    return run_concurrently(
        REPORTS_READING_RAW, lambda name: REPORTS[name](spark, extract_dir).collect()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, extract, name):
    assert_tables_equal(
        results[name].result(), run_sql(get_sql_definition(name), extract)
    )


def test_only_estimates_and_models_lack_sql_definitions():
    assert {name for name in QUERIES if not has_sql_definition(name)} == {
        "approx_cardinality_profile",
        "clipped_outlier_limits",
        "demand_forecast",
        "tail_profile",
        "tariff_regression",
        "trip_duration_model",
        "zone_demand_clusters",
        "zone_flow_rank",
    }


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("load_summary", lambda row: row.load_month),
        ("null_profile_by_payment", lambda row: -row.row_count),
        ("quality_totals", lambda row: -row.row_count),
        ("revenue_by_month_payment", lambda row: (row.year_month, -row.trips)),
        ("demand_by_day_part", lambda row: (row.day_part, row.is_weekend)),
    ],
)
def test_sorted_report_returns_rows_in_order(spark, odd_extract, name, order):
    rows = QUERIES[name](spark, odd_extract).collect()
    assert rows == sorted(rows, key=order)


# With no trips, these reports still return one row per column, rule, key, file, request, day, table or zone.
EMPTY_INPUT_ROW_COUNTS = {
    "calendar_activity": 730,
    "clipped_outlier_limits": 3,
    "daily_demand_trend": 730,
    "domain_profile": 6,
    "failed_check_rows": 1,
    "hour_of_day_activity": 24,
    "layer_counts": 5,
    "null_profile": 21,
    "orphan_counts": 9,
    "plan_loads": 36,
    "reconcile_raw_bronze": 4,
    "reconcile_source_counts": 5,
    "republished_file_diff": 5,
    "rule_overlap": 6,
    "tail_profile": 1,
}


@pytest.mark.parametrize("name", REPORTS_READING_RAW)
def test_report_handles_empty_raw_table(results_without_trips, name):
    assert len(results_without_trips[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
