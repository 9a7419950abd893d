"""Tests for the column functions on boundary values and edge cases."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from tests.support import get_query_plan
from tripstrata.functions import cleaning, clock, keys, measures, paths
from tripstrata.functions.predicates import in_domain_sql
from tripstrata.sources.literals import create_local_df


@pytest.fixture
def over(spark):
    """Return a helper that evaluates a column expression on test data.

    Pass either a data type and values for a single column ``x``, or a full DDL schema and rows.
    """

    def evaluate(column, schema, values):
        rows = values if " " in schema else zip(values)
        df = create_local_df(spark, rows, schema if " " in schema else f"x {schema}")
        return df.select(column).toArrow().column(0).to_pylist()

    return evaluate


def to_decimals(*values):
    return [value and Decimal(value) for value in values]


def test_unlisted_null_and_oversized_codes_map_to_unknown_member(over):
    codes = over(
        cleaning.conform_code("x", (1, 7), -1), "long", [7, 3, None, 2**32 + 1]
    )
    assert codes == [7, -1, -1, -1]


def test_out_of_domain_counts_become_null(over):
    counts = over(
        cleaning.null_if_out_of_domain("x", range(1, 7)), "long", [0, 1, 6, 7, 2**40]
    )
    assert counts == [None, 1, 6, None, None]


def test_to_decimal_rounds_shortest_repr_half_away_from_zero(over):
    rounded = over(
        cleaning.to_decimal("x", 12),
        "double",
        [1.005, -1.005, 2.675, -0.004, nan, -inf, None],
    )
    assert rounded == to_decimals("1.01", "-1.01", "2.68", "0.00", None, None, None)


def test_every_half_cent_up_to_ten_thousand_dollars_rounds_up(spark):
    half_cents_df = spark.range(1_000_000).selectExpr("id", "(2 * id + 1) / 200 AS x")
    assert half_cents_df.filter(
        cleaning.to_decimal("x", 12) * 100 != col("id") + 1
    ).isEmpty()


@pytest.mark.parametrize(
    "value", ["id / 100", "id * 4999 / 100", "id / 1000", "id * 0.01D", "id / 7"]
)
def test_to_decimal_has_fast_path_and_matches_plain_cast(spark, value):
    df = spark.range(-250_000, 250_000).selectExpr(f"{value} AS x")
    comparison_df = df.select(
        cleaning.to_decimal("x", 12).alias("fixed"), col("x").cast("decimal(12,2)")
    )
    assert "INTERVAL" in get_query_plan(comparison_df)
    assert comparison_df.filter("NOT fixed <=> x").count() == 0


def test_only_nulls_are_filled_with_zero(over):
    filled = over(
        cleaning.to_decimal("x", 12, fill_zero=True), "double", [None, nan, 1.5]
    )
    assert filled == to_decimals("0.00", None, "1.50")


def test_to_decimal_raises_on_overflow(over):
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        over(cleaning.to_decimal("x", 10), "double", [1e9])


def test_flag_and_text_cleaning_trims_only_leading_and_trailing_spaces(over):
    flags = over(
        cleaning.parse_flag("x"), "string", [" y ", "n", "yes", "\tN", "", None]
    )
    assert flags == [True, False, None, None, None, None]
    normalized = over(
        cleaning.normalize_text("x"),
        "string",
        [" hôtel  desk ", "  ", "\tapp", "straße"],
    )
    assert normalized == ["HÔTEL  DESK", None, "\tAPP", "STRASSE"]


def test_in_domain_sql_escapes_quotes_and_backslashes(over):
    is_in_domain = expr(in_domain_sql("x", ["it's", "a\\b"]))
    assert over(is_in_domain, "string", ["it's", "a\\b", "its", None]) == [
        True,
        True,
        False,
        None,
    ]


def test_surrogate_key_is_md5_of_concatenated_values(over):
    actual = over(
        keys.surrogate_key(["a", "b"]), "a long, b string", [(1, None), (None, "é")]
    )
    assert actual == [
        hashlib.md5(text.encode()).hexdigest() for text in ("1|_null_", "_null_|é")
    ]


def test_surrogate_key_serializes_empty_strings_special_doubles_and_timestamps(over):
    rows_by_hash_input = {
        "|1.0E7|2025-07-01 12:00:00.5": (
            "",
            1e7,
            datetime(2025, 7, 1, 12, 0, 0, 500_000),
        ),
        "a|b|-Infinity|2025-07-01 00:00:00": ("a|b", -inf, datetime(2025, 7, 1)),
        "_null_|_null_|_null_": (None, None, None),
    }
    schema = "a string, b double, c timestamp_ntz"
    actual = over(
        keys.surrogate_key(["a", "b", "c"]), schema, list(rows_by_hash_input.values())
    )
    assert actual == [
        hashlib.md5(text.encode()).hexdigest() for text in rows_by_hash_input
    ]


def test_fingerprint_distinguishes_null_positions(over):
    rows = [(1, None), (None, 1), (None, None), (0, 0), (1, 1)]
    for hash_col in keys.fingerprint(["a", "b"]):
        assert len(set(over(hash_col, "a long, b long", rows))) == len(rows)


@pytest.mark.usefixtures("daylight_saving_zone")
def test_durations_count_unit_boundaries_and_ignore_dst(over):
    intervals = [
        ("2025-07-01 12:00:00.9", "2025-07-01 12:00:01.1"),
        ("2025-07-01 12:00:59", "2025-07-01 12:01:00"),
        ("2025-03-09 01:50", "2025-03-09 03:10"),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.1"),
        ("2025-07-01 12:00:02", "2025-07-01 12:00:00"),
    ]
    rows = [tuple(map(datetime.fromisoformat, interval)) for interval in intervals]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert over(clock.seconds_between("a", "b"), schema, rows) == [1, 1, 4800, 1, -2]
    assert over(clock.minutes_between("a", "b"), schema, rows) == [0, 1, 80, 1, 0]
    minutes = over(clock.duration_minutes("a", "b"), schema, rows)
    assert minutes == to_decimals("0.02", "0.02", "80.00", "0.02", "-0.03")


@pytest.mark.usefixtures("daylight_saving_zone")
def test_timestamp_in_dst_gap_keeps_wall_clock_value(over):
    dst_gap_timestamps = [datetime(2025, 3, 9, 2, 30)]
    assert over(clock.hour_start("x"), "timestamp_ntz", dst_gap_timestamps) == [
        datetime(2025, 3, 9, 2)
    ]
    assert over(clock.date_key("x"), "timestamp_ntz", dst_gap_timestamps) == [20250309]


def test_period_is_parsed_from_first_month_in_path(over):
    periods = over(
        paths.period_from_path("x"),
        "string",
        ["a/2024-02/b_2025-07.parquet", "none", None],
    )
    assert periods == [date(2024, 2, 1), None, None]
    with pytest.raises(PySparkException, match="impossible month"):
        over(paths.period_from_path("x"), "string", ["trips_2025-13.parquet"])


def test_suffix_matching_finds_all_matches(over):
    suffixes = ["b.pq", "ab.pq", "other.pq"]
    values = ["x/ab.pq", "b.pq", "x/B.pq"]
    assert over(paths.matching_suffixes("x", suffixes), "string", values) == [
        ["b.pq", "ab.pq"],
        ["b.pq"],
        [],
    ]
    assert over(paths.ends_with_any("x", suffixes), "string", values) == [
        True,
        True,
        False,
    ]
    assert over(paths.matching_suffixes("x", []), "string", values) == [[], [], []]


def test_mean_avoids_double_rounding(spark):
    amounts_df = spark.range(40_000).selectExpr(
        "CAST(if(id < 19999, 0.01, 0) AS decimal(12,2)) AS x"
    )
    mean_df = amounts_df.agg(*measures.partial_mean_aggregates("x")).agg(
        measures.rounded_mean("x", 12, 2)
    )
    assert mean_df.first()[0] == Decimal("0.00")
