"""PageRank over zones: the stationary distribution of cabs that follow the observed trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tripstrata.sources.literals import create_local_df

RANK_SCHEMA = "location_id int, pickups long, dropoffs long, flow_rank double"


def rank_zones(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the pickups, dropoffs and ``flow_rank`` of each zone. The ranks sum to 1.

    A cab follows a trip with probability ``damping``. Otherwise, or if its zone has no pickups, it
    moves to a uniformly random zone. Cleaned data has at most 265 x 265 routes, so the linear system
    is solved directly instead of running one Spark job per power iteration.
    """
    routes = fact.groupBy("pickup_location_id", "dropoff_location_id").count().toArrow()
    origins, destinations, trips = (column.to_numpy() for column in routes.columns)
    zones = np.union1d(origins, destinations)
    if not len(zones):
        return create_local_df(fact.sparkSession, [], RANK_SCHEMA)

    flows = np.zeros((len(zones), len(zones)), dtype=np.int64)
    flows[zones.searchsorted(origins), zones.searchsorted(destinations)] = trips
    pickups = flows.sum(axis=1)
    dropoffs = flows.sum(axis=0)
    edge_weights = np.where(pickups[:, None] > 0, flows, 1)
    transition_matrix = edge_weights / edge_weights.sum(axis=1, keepdims=True)
    restart = np.full(len(zones), (1 - damping) / len(zones))
    ranks = np.linalg.solve(np.eye(len(zones)) - damping * transition_matrix.T, restart)

    columns = (column.tolist() for column in (zones, pickups, dropoffs, ranks))
    return create_local_df(fact.sparkSession, zip(*columns, strict=True), RANK_SCHEMA)
