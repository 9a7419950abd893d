"""Estimate each month's effective meter tariff by least squares to detect price changes."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr

from tripstrata.dictionary import METERED_RATE_CODE
from tripstrata.sources.literals import create_local_df

TARIFF_SCHEMA = (
    "source_period date, trips long, "
    "base_fare double, per_mile double, per_minute double, rmse double"
)
REGRESSION_COLUMNS = {
    "miles": "trip_distance_miles",
    "minutes": "trip_duration_minutes",
    "fare": "fare_amount",
}

# The upper bounds exclude outliers from odometer faults and meters left running.
METERED_TRIP_FILTER = (
    f"rate_code_id = {METERED_RATE_CODE} AND fare_amount > 0"
    " AND trip_distance_miles > 0 AND trip_distance_miles <= 100"
    " AND trip_duration_minutes > 0 AND trip_duration_minutes <= 180"
)


def fit_tariffs(fact: DataFrame) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` for each period.

    Sums are exact decimals and the normal equations are solved with fractions, so singular systems
    are detected exactly. Periods without a unique solution get null coefficients and RMSE.
    """
    sums = [f"sum({column}) AS {term}" for term, column in REGRESSION_COLUMNS.items()]
    products = [
        f"sum({REGRESSION_COLUMNS[left]} * {REGRESSION_COLUMNS[right]}) AS {left}_{right}"
        for left, right in combinations_with_replacement(REGRESSION_COLUMNS, 2)
    ]
    by_period = fact.filter(METERED_TRIP_FILTER).groupBy("source_period")
    moments = by_period.agg(
        count("*").alias("trips"), *map(expr, sums + products)
    ).collect()
    fits = [
        (period.source_period, period.trips, *_solve_least_squares(period))
        for period in moments
    ]
    return create_local_df(fact.sparkSession, fits, TARIFF_SCHEMA)


def _solve_least_squares(sums: Row) -> list[float | None]:
    means = {term: Fraction(sums[term]) / sums.trips for term in REGRESSION_COLUMNS}

    def covariance(left: str, right: str) -> Fraction:
        return (
            Fraction(sums[f"{left}_{right}"]) / sums.trips - means[left] * means[right]
        )

    var_miles = covariance("miles", "miles")
    var_minutes = covariance("minutes", "minutes")
    cov_miles_minutes = covariance("miles", "minutes")
    cov_miles_fare = covariance("miles", "fare")
    cov_minutes_fare = covariance("minutes", "fare")
    determinant = var_miles * var_minutes - cov_miles_minutes**2
    if determinant == 0:
        return [None] * 4
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / determinant
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / determinant
    base_fare = (
        means["fare"] - per_mile * means["miles"] - per_minute * means["minutes"]
    )
    mse = (
        covariance("fare", "fare")
        - per_mile * cov_miles_fare
        - per_minute * cov_minutes_fare
    )
    return [float(base_fare), float(per_mile), float(per_minute), math.sqrt(mse)]
