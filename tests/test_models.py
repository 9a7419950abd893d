"""Validate estimates and models against brute-force results, optimality conditions or held-out trips."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.odd_rows import write_edge_case_extract
from tests.support import assert_tables_equal, make_raw_rows, run_sql, make_trip
from tripstrata.definitions import get_sql_definition, expand_sql
from tripstrata.models import queries as models
from tripstrata.models.forecast import estimate_seasonal_factor
from tripstrata.models.zone_clusters import weighted_kmeans
from tripstrata.operators.clipping import compute_sigma_clip_limits
from tripstrata.quality import queries as quality
from tripstrata.reports.queries import route_duration_percentiles
from tripstrata.schemas import TRIP_COLUMNS
from tripstrata.session import configured
from tripstrata.sources.literals import create_local_df


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data, odd_extract) -> str:
    return odd_extract if request.param == "odd" else str(data / request.param)


@pytest.fixture(scope="module")
def fact(folder) -> pd.DataFrame:
    measure_dtypes = dict.fromkeys(
        ["fare_amount", "trip_distance_miles", "trip_duration_minutes"], float
    )
    return (
        run_sql(get_sql_definition("fact_trips"), folder)
        .to_pandas()
        .astype(measure_dtypes)
    )


def assert_is_percentile(
    estimate: float, values, quantile: float, rank_error: float
) -> None:
    sorted_values = np.sort(np.asarray(values, dtype=float))
    min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + rank_error) * len(sorted_values) + 1), len(sorted_values)
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_tail_percentiles_are_within_rank_error(spark, folder):
    sql = """SELECT trip_distance AS distance, total_amount AS total,
             floor(epoch(tpep_dropoff_datetime) / 60) - floor(epoch(tpep_pickup_datetime) / 60)
             AS minutes FROM trips_raw"""
    measures = run_sql(sql, folder).to_pandas()
    profile = quality.tail_profile(spark, folder).first()
    for name, suffix, quantile in (
        ("distance", 99, 0.99),
        ("total", 999, 0.999),
        ("minutes", 99, 0.99),
    ):
        assert_is_percentile(
            profile[f"{name}_p{suffix}"], measures[name].dropna(), quantile, 0.0002
        )
        assert profile[f"{name}_max"] == measures[name].max()


def test_route_percentiles_are_within_rank_error(spark, folder, fact):
    trips_with_duration = fact.dropna(subset="trip_duration_minutes")
    durations_by_route = trips_with_duration.groupby(
        ["pickup_location_id", "dropoff_location_id"]
    ).trip_duration_minutes.agg(list)
    actual = route_duration_percentiles(spark, folder).collect()
    assert {row[:2]: row.trips for row in actual} == durations_by_route.map(
        len
    ).to_dict()
    for row in actual:
        assert_is_percentile(row.minutes_p50, durations_by_route[row[:2]], 0.5, 0.01)
        assert_is_percentile(row.minutes_p90, durations_by_route[row[:2]], 0.9, 0.01)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    sql = " UNION ALL ".join(
        f"SELECT source_file, '{c}' AS name, count({c}) AS filled, count(DISTINCT {c}) AS exact "
        "FROM trips_raw GROUP BY 1"
        for c in TRIP_COLUMNS
    )
    expected = {
        (row["source_file"], row["name"]): row
        for row in run_sql(sql, folder).to_pylist()
    }
    actual = {
        row[:2]: row
        for row in quality.approx_cardinality_profile(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert row.filled_rows == expected[key]["filled"]
        assert row.approx_distinct == pytest.approx(expected[key]["exact"], rel=0.05)


def test_sigma_clipping_matches_numpy_reference(spark, folder):
    sql = "SELECT trip_distance_miles AS miles, total_amount AS total, seconds FROM $tested_trips"
    measures = run_sql(expand_sql(sql), folder).to_pandas().astype(float)
    actual = quality.clipped_outlier_limits(spark, folder).collect()
    assert [row.measure for row in actual] == list(measures)
    for row in actual:
        log_values = all_log_values = np.log(
            measures[row.measure].loc[lambda values: values > 0].to_numpy()
        )
        iterations = 0
        while (
            is_outlier := np.abs(log_values - log_values.mean())
            > 4 * log_values.std() + 1e-12
        ).any():
            log_values = log_values[~is_outlier]
            iterations = iterations + 1
        limits = np.exp(log_values.mean() + np.array([-4, 4]) * log_values.std())
        expected = (
            iterations,
            len(log_values),
            len(all_log_values) - len(log_values),
            *limits,
        )
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_sigma_clipping_handles_zero_variance_and_no_positive_values(spark):
    df = create_local_df(
        spark, [(0.1, None)] * 99 + [(1e6, -1.0)], "flat double, empty double"
    )
    flat_limits, empty_limits = compute_sigma_clip_limits(df, df.columns).collect()
    assert flat_limits[1:] == pytest.approx((1, 99, 1, 0.1, 0.1))
    assert empty_limits[1:] == (0, 0, 0, None, None)


def test_flow_ranks_converge_to_pagerank_fixed_point(spark, folder, fact):
    zones = models.zone_flow_rank(spark, folder).toPandas().set_index("location_id")
    assert set(zones.index) == {*fact.pickup_location_id, *fact.dropoff_location_id}
    for count_col, location_col in (
        ("pickups", "pickup_location_id"),
        ("dropoffs", "dropoff_location_id"),
    ):
        assert (
            zones[count_col].loc[lambda n: n > 0].to_dict()
            == fact[location_col].value_counts().to_dict()
        )
    contributions = fact.pickup_location_id.map(zones.flow_rank / zones.pickups)
    inbound_rank = (
        contributions.groupby(fact.dropoff_location_id)
        .sum()
        .reindex(zones.index, fill_value=0)
    )
    dangling_rank = zones.flow_rank[zones.pickups == 0].sum() / len(zones)
    np.testing.assert_allclose(
        zones.flow_rank, 0.15 / len(zones) + 0.85 * (inbound_rank + dangling_rank)
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, folder, fact):
    zones = (
        models.zone_demand_clusters(spark, folder).toPandas().set_index("location_id")
    )
    zone_counts = pd.crosstab(fact.pickup_location_id, fact.pickup_time_key)
    assert zones.trips.to_dict() == zone_counts.sum(axis=1).to_dict()
    zone_counts = zone_counts.loc[zones.index]
    cluster_counts = zone_counts.groupby(zones.cluster_id).sum()
    profiles, centroids = (
        counts.div(counts.sum(axis=1), axis=0).to_numpy()
        for counts in (zone_counts, cluster_counts)
    )
    assert list(cluster_counts.index) == list(
        range(min(4, len(np.unique(profiles, axis=0))))
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(zones)), zones.cluster_id]
    np.testing.assert_allclose(zones.squared_distance, assigned_distances, atol=1e-12)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-9)


def test_cluster_count_does_not_exceed_distinct_profiles():
    labels, distances = weighted_kmeans(
        np.array([[1.0, 0], [0, 1], [1, 0]]), np.array([5, 1, 2]), 4
    )
    assert labels.tolist() == [0, 1, 0] and not distances.any()


def test_tariff_regression_matches_numpy_least_squares(spark, folder, fact):
    metered_trips = fact.query(
        "rate_code_id == 1 and fare_amount > 0"
        " and 0 < trip_distance_miles <= 100 and 0 < trip_duration_minutes <= 180"
    )
    trips_by_period = dict(
        list(metered_trips.groupby(metered_trips.source_period.map(str)))
    )
    actual = {
        str(row.source_period): row
        for row in models.tariff_regression(spark, folder).collect()
    }
    assert actual.keys() == trips_by_period.keys()
    for period, trips in trips_by_period.items():
        design_matrix = np.c_[
            np.ones(len(trips)), trips.trip_distance_miles, trips.trip_duration_minutes
        ]
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, trips.fare_amount)
        rmse = math.sqrt(
            ((design_matrix @ coefficients - trips.fare_amount) ** 2).mean()
        )
        expected_fit = (*coefficients, rmse) if rank == 3 else (None,) * 4
        assert actual[period][1:] == pytest.approx(
            (len(trips), *expected_fit), abs=1e-8
        )


def test_tariff_regression_returns_nulls_for_collinear_features(spark, tmp_path):
    constant_speed_trips = [
        make_trip(seconds=180 * n, trip_distance=0.7 * n, fare_amount=3.0 + n)
        for n in range(1, 9)
    ]
    extract_dir = write_edge_case_extract(
        tmp_path, make_raw_rows("2025-07", constant_speed_trips)
    )
    (monthly_fit,) = models.tariff_regression(spark, extract_dir).collect()
    assert monthly_fit[1:] == (8, None, None, None, None)


def test_duration_model_beats_median_baseline_on_holdout_and_is_deterministic(
    spark, data
):
    extract_dir = str(data / "sf0.01")
    scored = (
        models.trip_duration_model(spark, extract_dir)
        .toPandas()
        .set_index("trip_key")
        .sort_index()
    )
    fact = run_sql(get_sql_definition("fact_trips"), extract_dir).to_pandas()
    is_train = fact.pickup_datetime < "2026-06-01"
    assert list(scored.index) == sorted(fact.trip_key[~is_train])
    actual_minutes = scored.trip_duration_minutes.astype(float)
    baseline_mae = (
        (actual_minutes - fact.trip_duration_minutes[is_train].astype(float).median())
        .abs()
        .mean()
    )
    assert (actual_minutes - scored.predicted_minutes).abs().mean() < 0.5 * baseline_mae

    with configured(spark, "spark.sql.shuffle.partitions", "3"):
        rescored = (
            models.trip_duration_model(spark, extract_dir)
            .toPandas()
            .set_index("trip_key")
            .sort_index()
        )
    assert rescored.predicted_minutes.equals(scored.predicted_minutes)


def test_duration_model_handles_unseen_zones_and_edge_case_distances(
    spark, tmp_path_factory
):
    distances = (None, 0.0, -1.0, 0.01, 500.0)
    unseen_zone_trips = [
        make_trip("2026-07-01 03:00", trip_distance=x, pulocationid=265)
        for x in distances
    ]
    holdout_rows = make_raw_rows("2026-07", unseen_zone_trips)
    train_rows = make_raw_rows(
        "2025-07", [make_trip(), make_trip("2025-07-10 12:00:00.1", seconds=0.8)]
    )

    def predict_durations(raw_rows):
        extract_dir = write_edge_case_extract(
            tmp_path_factory.mktemp("trips"), raw_rows
        )
        return [
            row.predicted_minutes
            for row in models.trip_duration_model(spark, extract_dir).collect()
        ]

    assert [
        0 < minutes < math.inf
        for minutes in predict_durations(train_rows + holdout_rows)
    ] == [True] * 5
    assert predict_durations(holdout_rows) == [None] * 5


def test_forecast_covers_every_hour_and_includes_actual_counts(spark, folder):
    sql = expand_sql("""
        WITH trips AS (
            SELECT borough, pickup_datetime AS t FROM $fact_trips f
            JOIN zone_lookup ON locationid = pickup_location_id WHERE borough IS NOT NULL
        ), history AS (FROM trips WHERE t < '2026-07-01'), hours AS (
            SELECT borough,
                   count(*) / 24 / (SELECT count(DISTINCT t::DATE) FROM history) AS baseline_trips,
                   unnest(range(DATE '2026-07-01', DATE '2026-08-01', INTERVAL 1 HOUR)) AS pickup_hour
            FROM history GROUP BY borough
        )
        SELECT borough, pickup_hour, count(t) AS actual_trips, baseline_trips
        FROM hours LEFT JOIN (SELECT *, date_trunc('hour', t) AS pickup_hour FROM trips)
            USING (borough, pickup_hour)
        GROUP BY ALL""")
    forecast = models.demand_forecast(spark, folder).toArrow()
    assert_tables_equal(forecast.drop_columns("forecast_trips"), run_sql(sql, folder))
    assert all(
        0 <= trips < math.inf for trips in forecast["forecast_trips"].to_pylist()
    )


def test_forecast_beats_flat_baseline_on_holdout_month(spark, data):
    forecast = models.demand_forecast(spark, str(data / "sf0.1")).toPandas()
    squared_errors = (
        forecast[["forecast_trips", "baseline_trips"]].sub(
            forecast.actual_trips, axis=0
        )
        ** 2
    ).sum()
    assert squared_errors.forecast_trips < 0.25 * squared_errors.baseline_trips


def test_forecast_has_no_data_leakage_from_holdout_month(spark, tmp_path_factory):
    train_rows = make_raw_rows(
        "2026-06",
        [make_trip("2026-06-02 08:10"), make_trip("2026-06-06 23:10", pulocationid=12)],
    )
    holdout_rows = make_raw_rows(
        "2026-07",
        [
            make_trip("2026-07-07 08:20"),
            make_trip("2026-07-08 09:00", pulocationid=265),
        ],
    )
    extract_dirs = [
        write_edge_case_extract(
            tmp_path_factory.mktemp("trips"), train_rows + extra_rows
        )
        for extra_rows in ([], holdout_rows)
    ]
    assert_tables_equal(
        *(
            models.demand_forecast(spark, extract_dir).drop("actual_trips")
            for extract_dir in extract_dirs
        )
    )


def test_seasonal_factor_uses_previous_year_and_ignores_outlier():
    days = (date(2025, 1, 1) + timedelta(days=n) for n in range(546))
    daily_counts = {day: 80 if day.month == 7 else 100 for day in days} | {
        date(2025, 7, 4): 9_000
    }
    assert estimate_seasonal_factor(daily_counts, date(2026, 7, 1)) == pytest.approx(
        0.8
    )
    assert estimate_seasonal_factor(daily_counts, date(2025, 7, 1)) == 1.0
