"""Outlier limits computed by iterative sigma clipping on a log scale."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit, log, map_from_arrays

from tripstrata.session import materialized
from tripstrata.sources.literals import create_local_df

LIMITS_SCHEMA = (
    "measure string, rounds int, kept_rows long, removed_rows long, "
    "lower_limit double, upper_limit double"
)


@dataclass
class _ClippingState:
    """Clipping state for one measure. Log values between ``low`` and ``high`` are retained."""

    low: float = -math.inf
    high: float = math.inf
    mean: float = 0.0
    reach: float = 0.0
    rounds: int = 0
    values: int = 0
    kept: int = 0

    def advance(self, moments: Row, num_sigmas: float) -> bool:
        """Update the state from the retained values' moments. Return True if more values are clipped."""
        self.values, self.kept = self.values or moments.size, moments.size
        if moments.least == moments.greatest:
            self.mean, self.reach = moments.least, 0.0
            return False
        mean_shift = moments.offsets / moments.size
        self.mean += mean_shift
        self.reach = num_sigmas * math.sqrt(
            max(moments.squares / moments.size - mean_shift**2, 0.0)
        )
        low = self.mean - self.reach
        high = self.mean + self.reach
        if low <= moments.least and moments.greatest <= high:
            return False
        self.low, self.high = max(self.low, low), min(self.high, high)
        self.rounds += 1
        return True

    def outcome(self) -> tuple:
        limits = [
            math.exp(self.mean + sign * self.reach) if self.kept else None
            for sign in (-1, 1)
        ]
        return self.rounds, self.kept, self.values - self.kept, *limits


def compute_sigma_clip_limits(
    df: DataFrame, measures: Sequence[str], num_sigmas: float = 4.0
) -> DataFrame:
    """Compute outlier limits for each measure by sigma clipping its log values until convergence.

    Each iteration drops log values more than ``num_sigmas`` standard deviations from their mean.
    Only positive values are considered. The input is scanned once to count each distinct value;
    every iteration then uses those counts to process all unconverged measures together.
    """
    if num_sigmas <= 1:
        raise ValueError("clipping at one deviation or less can remove every value")
    measures_df = df.select(*(col(name).cast("double") for name in measures))
    positive_df = measures_df.unpivot([], list(measures), "measure", "value").filter(
        "value > 0"
    )
    counts_df = materialized(
        positive_df.groupBy("measure", "value").count(), "value-counts"
    )
    counts_df = counts_df.withColumn("log", log("value"))

    means = (
        counts_df.groupBy("measure")
        .agg(expr("sum(count * log) / sum(count)"))
        .collect()
    )
    active_states = {name: _ClippingState(mean=mean) for name, mean in means}
    states = {name: active_states.get(name, _ClippingState()) for name in measures}
    while active_states:
        active_states = {
            moments.measure: active_states[moments.measure]
            for moments in _compute_moments(counts_df, active_states)
            if active_states[moments.measure].advance(moments, num_sigmas)
        }
    results = [(name, *state.outcome()) for name, state in states.items()]
    return create_local_df(df.sparkSession, results, LIMITS_SCHEMA)


def _compute_moments(
    counts_df: DataFrame, states: Mapping[str, _ClippingState]
) -> list[Row]:
    """Return one row of moments per measure, centered on the previous mean for numerical stability."""
    state_values = [[state.low, state.high, state.mean] for state in states.values()]
    state_col = map_from_arrays(lit(list(states)), lit(state_values))[col("measure")]
    retained_df = counts_df.filter(col("log").between(state_col[0], state_col[1]))
    return (
        retained_df.withColumn("offset", col("log") - state_col[2])
        .groupBy("measure")
        .agg(
            expr("sum(count) AS size"),
            expr("sum(count * offset) AS offsets"),
            expr("sum(count * offset * offset) AS squares"),
            expr("min(log) AS least"),
            expr("max(log) AS greatest"),
        )
        .collect()
    )
