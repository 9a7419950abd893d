"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    assert_tables_equal,
    generate_trips,
    get_query_plan,
    run_concurrently,
)
from tripstrata.catalog import REPORTS, discover_queries
from tripstrata.extract import Extract
from tripstrata.operators.violations import find_violations
from tripstrata.reports import queries as reports
from tripstrata.session import configured

# The JVM does not JIT-compile methods above this size, and interpreting them is several times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture(scope="module")
def sample(data) -> str:
    return str(data / "sf0.001")


@pytest.fixture(scope="module")
def executed_plans(spark, sample):
    def get_executed_plan(name: str) -> str:
        result_df = REPORTS[name](spark, sample)
        result_df.collect()
        return get_query_plan(result_df).partition("== Initial Plan ==")[0]

    return run_concurrently(REPORTS, get_executed_plan)


@pytest.mark.parametrize("name", REPORTS)
def test_query_avoids_cartesian_joins_and_python_execution(executed_plans, name):
    plan = executed_plans[name].result()
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|ExistingRDD", plan)


@pytest.mark.parametrize("name", discover_queries(reports))
def test_report_scans_and_ranks_trips_once(executed_plans, name):
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", executed_plans[name].result()))
        == 1
    )


def test_report_prunes_unused_surrogate_key_and_cleaning_expressions(spark, sample):
    plan = get_query_plan(reports.revenue_by_month_payment(spark, sample), "formatted")
    assert "md5" not in plan and "upper" not in plan


def test_wide_table_broadcasts_all_nine_dimensions(spark, sample):
    assert (
        get_query_plan(reports.star_wide_trips(spark, sample)).count(
            "BroadcastHashJoin"
        )
        == 9
    )


@pytest.mark.parametrize(
    "name", ["silver_audit", "silver_trips", "fact_trips", "star_wide_trips"]
)
def test_widest_projections_stay_under_jit_method_size_limit(spark, sample, name):
    with configured(spark, "spark.sql.adaptive.enabled", "false"):
        is_report = name in REPORTS
        df = (
            REPORTS[name](spark, sample)
            if is_report
            else Extract(spark, sample).for_storing(name)
        )
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_trip_id_does_not_inflate_codegen_method_size(untuned, tmp_path):
    untuned.conf.set("spark.sql.adaptive.enabled", "false")
    generate_trips(untuned, 10).write.parquet(str(tmp_path / "trips_raw.parquet"))
    trips_df = Extract(untuned, str(tmp_path)).assessed_trips()
    size_with_id, size_without_id = (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")),
            )
        )
        for df in (trips_df, trips_df.drop("trip_id"))
    )
    assert size_with_id < 1.1 * size_without_id


def test_positive_rows_without_reversal_are_filtered_before_shuffle(spark, sample):
    plan = get_query_plan(REPORTS["match_reversals"](spark, sample))
    assert plan.rindex("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_row_checks_are_pushed_down_to_scan(ungated_warehouse):
    conditions = {
        "missing": "trip_id IS NULL",
        "unlisted": "NOT (payment_type_id BETWEEN 0 AND 6)",
    }
    plan = get_query_plan(
        find_violations(ungated_warehouse.read("silver_trips"), conditions), "formatted"
    )
    assert "PushedFilters: [Or(IsNull(trip_id)" in plan
    assert "ReadSchema: struct<trip_id:string,payment_type_id:int>" in plan


def test_warehouse_report_reads_only_required_fact_table_columns(
    spark, ungated_warehouse
):
    plan = get_query_plan(
        reports.revenue_by_month_payment(spark, ungated_warehouse.root), "formatted"
    )
    assert "Window" not in plan
    assert (
        "struct<pickup_date_key:int,payment_type_id:int,total_amount:decimal(12,2)>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_groups",
        "layer_counts",
        "net_revenue_after_reversals",
        "rule_overlap",
        "star_wide_trips",
    ],
)
def test_warehouse_and_extract_results_match(spark, extract, ungated_warehouse, name):
    assert_tables_equal(
        REPORTS[name](spark, ungated_warehouse.root), REPORTS[name](spark, extract)
    )
