"""Predict trip duration from features known at pickup.

Log duration is modelled as a sum of effects, one per factor. Factors are fitted sequentially, each
on the residuals of the previous ones. The log scale suits the multiplicative effect of traffic and
limits the upward bias from meters left running.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tripstrata.session import materialized

_HAS_DISTANCE = "int(trip_distance_miles > 0 IS TRUE)"

# Each factor has at most a few hundred levels, indexed from 0. Each zone has a separate level for
# trips without a distance, where the zones are the only proxy for trip length.
FACTORS = {
    "overall": "0",
    "distance": "if(trip_distance_miles > 0, 1 + int(8 * ln(100 * double(trip_distance_miles))), 0)",
    "hour": "2 * pickup_time_key + int(weekday(date(pickup_datetime)) >= 5)",
    "origin": f"2 * pickup_location_id + {_HAS_DISTANCE}",
    "destination": f"2 * dropoff_location_id + {_HAS_DISTANCE}",
}

# Log durations are stored as fixed-point integers, so their sums do not depend on row order.
FIXED_POINT_SCALE = 10_000
MIN_DURATION_MINUTES = 0.01
# Pseudo-count added to each level, which shrinks the effects of rare levels towards zero.
PRIOR_TRIPS = 3


@dataclass(frozen=True)
class DurationModel:
    """Fitted effects by factor and level. ``effects`` is empty if there was no training data."""

    effects: Mapping[str, list[int]]

    def predicted_minutes(self) -> Column:
        """Predict a positive duration for fact rows without a join. Unseen levels have no effect."""
        if not self.effects:
            return lit(None).cast("double")
        return expr(
            f"exp(({_sum_effects_sql(self.effects, FACTORS)}) / {FIXED_POINT_SCALE})"
        )


def fit_duration(fact: DataFrame) -> DurationModel:
    """Fit the model on all trips with a non-null duration."""
    log_minutes = f"bigint(rint({FIXED_POINT_SCALE} * ln(greatest(trip_duration_minutes, {MIN_DURATION_MINUTES}))))"
    per_combination = (
        fact.filter("trip_duration_minutes IS NOT NULL")
        .withColumns(
            {factor: expr(level_expr) for factor, level_expr in FACTORS.items()}
        )
        .groupBy(*FACTORS)
        .agg(count("*").alias("trips"), expr(f"sum({log_minutes}) AS logs"))
    )
    aggregates = materialized(per_combination, "duration-cells")
    effects: dict[str, list[int]] = {}
    for factor in FACTORS:
        fitted_sql = _sum_effects_sql(effects, {name: name for name in FACTORS})
        residual_sum = expr(f"sum(logs - trips * ({fitted_sql}))")
        level_stats = (
            aggregates.groupBy(factor).agg(F.sum("trips"), residual_sum).collect()
        )
        if not level_stats:
            break
        prior = PRIOR_TRIPS if effects else 0
        effects[factor] = [0] * (max(level for level, _, _ in level_stats) + 1)
        for level, trips, residual in level_stats:
            effects[factor][level] = round(residual / (trips + prior))
    return DurationModel(effects)


def _sum_effects_sql(
    effects: Mapping[str, list[int]], level_exprs: Mapping[str, str]
) -> str:
    terms = [
        f"coalesce(get(array({', '.join(map(str, values))}), {level_exprs[factor]}), 0)"
        for factor, values in effects.items()
    ]
    return " + ".join(terms) or "0"
