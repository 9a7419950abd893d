"""Cluster pickup zones by hourly demand profile using weighted k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tripstrata.sources.literals import create_local_df

CLUSTER_SCHEMA = "location_id int, trips long, cluster_id int, squared_distance double"

# Reassign a zone only if the gain exceeds floating-point error, which guarantees termination.
MIN_GAIN = 1e-12


def cluster_zones(fact: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each pickup zone's cluster and the squared distance from its profile to the centroid.

    A profile is the share of a zone's trips in each of the 24 hours. Centroids are weighted by trip
    count. No cluster is empty, and every zone is assigned to its nearest centroid.
    """
    valid_trips = fact.filter("pickup_time_key IS NOT NULL")
    hourly_counts = (
        valid_trips.groupBy("pickup_location_id", "pickup_time_key").count().toArrow()
    )
    zone_ids, hours, hourly_trips = (
        column.to_numpy() for column in hourly_counts.columns
    )
    zones = np.unique(zone_ids)
    if not len(zones):
        return create_local_df(fact.sparkSession, [], CLUSTER_SCHEMA)

    counts = np.zeros((len(zones), 24), dtype=np.int64)
    counts[zones.searchsorted(zone_ids), hours] = hourly_trips
    trips = counts.sum(axis=1)
    labels, distances = weighted_kmeans(counts / trips[:, None], trips, num_clusters)

    columns = (column.tolist() for column in (zones, trips, labels, distances))
    return create_local_df(
        fact.sparkSession, zip(*columns, strict=True), CLUSTER_SCHEMA
    )


def weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm deterministically; return labels and squared distances to the centroids."""
    k = min(k, len(np.unique(points, axis=0)))
    indices = np.arange(len(points))
    labels = _squared_distances(
        points, points[_select_initial_centroids(points, weights, k)]
    ).argmin(axis=1)
    while True:
        cluster_masks = [labels == cluster for cluster in range(k)]
        centroids = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in cluster_masks]
        )
        distances = _squared_distances(points, centroids)
        should_reassign = distances[indices, labels] - distances.min(axis=1) > MIN_GAIN
        if not should_reassign.any():
            return labels, distances[indices, labels]
        for i in indices[should_reassign]:
            if np.count_nonzero(labels == labels[i]) > 1:
                labels[i] = distances[i].argmin()


def _select_initial_centroids(
    points: np.ndarray, weights: np.ndarray, k: int
) -> list[int]:
    """Return the indices of ``k`` distinct points, chosen greedily to minimise the weighted cost."""
    pairwise_distances = _squared_distances(points, points)
    min_distances = np.full(len(points), np.inf)
    seeds = []
    for _ in range(k):
        costs = (np.minimum(pairwise_distances, min_distances) * weights).sum(axis=1)
        seeds.append(int(np.where(min_distances > 0, costs, np.inf).argmin()))
        min_distances = np.minimum(min_distances, pairwise_distances[seeds[-1]])
    return seeds


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)
