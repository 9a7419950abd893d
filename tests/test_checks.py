"""Tests that each type of data quality check detects violations and counts them correctly."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.support import assert_tables_equal, run_sql
from tripstrata.definitions import get_sql_definition
from tripstrata.operators.checks import (
    WHOLE_ROW,
    AcceptedValues,
    BusinessRules,
    NotNull,
    Reconcile,
    Relationship,
    Unique,
    results_to_df,
    run_checks,
)
from tripstrata.operators.compare import find_count_mismatches
from tripstrata.quality.reconcile import reconcile_silver_fact, reconcile_bronze_silver
from tripstrata.quality.suite import CHECKS, check_warehouse
from tripstrata.sources.literals import create_local_df


def test_suite_has_expected_check_counts():
    assert Counter(check.kind for check in CHECKS) == {
        "not_null": 47,
        "unique": 13,
        "relationships": 9,
        "accepted_values": 6,
        "reconcile": 3,
        "business_rules": 1,
    }


def test_each_check_type_counts_violations(spark):
    codes = [1, 1, 1, 2, 8, 8, 8, 9, 9, None, None, None, None]
    tables = {
        "child": create_local_df(spark, enumerate(codes), "id long, code int"),
        "parent": create_local_df(spark, zip([1, 2, 2, 3, None]), "code long"),
    }

    def find_mismatches(read_table):
        return find_count_mismatches(
            "code", children=read_table("child"), parents=read_table("parent")
        )

    expected = {
        NotNull("child", "code"): 4,
        NotNull("child", "id"): 0,
        Unique("child", "code"): 3,
        Unique("child", "id"): 0,
        Unique("parent", "code"): 1,
        AcceptedValues("child", "code", (1, 2)): 2,
        Relationship("child", "code", "parent", "code"): 5,
        Relationship("child", "id", "parent", "code"): 10,
        BusinessRules("child", WHOLE_ROW, "code > id"): 6,
        Reconcile("child", WHOLE_ROW, find_mismatches): 6,
    }
    results = run_checks(tables.get, list(expected))
    assert {result.check: result.violations for result in results} == expected


def test_rejects_duplicate_check_names():
    with pytest.raises(ValueError, match="only one check"):
        run_checks(
            {}.get, [AcceptedValues("t", "c", (1,)), AcceptedValues("t", "c", (2,))]
        )


@pytest.mark.parametrize(
    ("verdicts", "silver_rows", "passed"),
    [
        ([("VALIDO", 2), ("TOTAL_NEGATIVO", 1)], 2, True),
        ([("VALIDO", 2), ("TOTAL_NEGATIVO", 1)], 1, False),
        ([("VALIDO", 2)], 2, False),
        ([], 0, False),
    ],
)
def test_quality_summary_must_reconcile_with_bronze_and_silver(
    spark, verdicts, silver_rows, passed
):
    summary_df = create_local_df(
        spark, verdicts, "quality_result string, row_count long"
    )
    result_df = reconcile_bronze_silver(
        spark.range(3), summary_df, spark.range(silver_rows)
    )
    assert result_df.first().passed is passed


def test_reconciliation_detects_stale_fact_table(spark):
    assert tuple(reconcile_silver_fact(spark.range(3), spark.range(0)).first()) == (
        3,
        0,
        False,
    )


def test_suite_matches_sql_definition_on_stored_tables(
    spark, extract, ungated_warehouse
):
    results_df = results_to_df(spark, check_warehouse(ungated_warehouse))
    assert_tables_equal(
        results_df, run_sql(get_sql_definition("check_results"), extract)
    )
