"""K-means clustering of schools by their twelve infrastructure flags.

Twelve flags allow only 4,096 distinct profiles, so Spark counts the schools per profile. Weighted
k-means on that histogram is equivalent to k-means on all rows and avoids a full scan per iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from rollcall.census import FLAGS, KEY
from rollcall.plans.schools import aggregate_active_schools
from rollcall.session import checkpoint
from rollcall.sources.dataset import Dataset

_BITS = [1 << position for position in reversed(range(len(FLAGS)))]


def cluster_school_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster active schools by their infrastructure flags.

    Returns each school's flag ``profile``, ``cluster`` and squared ``distance`` to the centroid.
    Clusters are fitted on all years together, so they are comparable across years.
    """
    flag_bits = " + ".join(
        f"IF({flag} = 1, {bit}, 0)" for flag, bit in zip(FLAGS, _BITS)
    )
    escolas = Dataset(spark, data_dir).escolas
    schools = checkpoint(
        aggregate_active_schools(escolas, flags=f"bit_or({flag_bits})")
    )

    histogram = schools.groupBy("flags").count().toArrow().sort_by("flags")
    flags = histogram["flags"].to_numpy()
    weights = histogram["count"].to_numpy()
    points = (flags[:, None] & _BITS > 0).astype(float)
    labels = weighted_k_means(points, weights, clusters)
    assignments = pa.table(
        {
            "flags": histogram["flags"],
            "profile": pa.array(
                [f"{value:0{len(FLAGS)}b}" for value in flags], pa.string()
            ),
            "cluster": pa.array(labels, pa.int32()),
            "distance": pa.array(
                _squared_centroid_distances(points, weights, labels), pa.float64()
            ),
        }
    )
    clustered = schools.join(broadcast(spark.createDataFrame(assignments)), "flags")
    return clustered.select(*KEY, "profile", "cluster", "distance")


def weighted_k_means(
    points: np.ndarray, weights: np.ndarray, clusters: int
) -> np.ndarray:
    """Deterministically assign distinct binary points to at most ``clusters`` clusters.

    Clusters are added one at a time: every split of a cluster along one coordinate is refined, and
    the lowest-cost result is kept. The result is therefore never worse than the best single split.
    """
    labels = np.zeros(len(points), dtype=int)
    for new_label in range(1, min(clusters, len(points))):
        splits = [
            _run_lloyd_iterations(
                points,
                weights,
                np.where((labels == label) & (values == 1), new_label, labels),
            )
            for label in np.unique(labels)
            for values in points.T
            if np.ptp(values[labels == label]) > 0
        ]
        labels = min(
            splits,
            key=lambda split: weights
            @ _squared_centroid_distances(points, weights, split),
        )
    return labels


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm, reassigning points only on strict improvement so that it converges."""
    while True:
        cluster_ids, centroids = _compute_centroids(points, weights, labels)
        distances = np.square(points[:, None, :] - centroids).sum(axis=2)
        current_distances = distances[
            np.arange(len(points)), np.searchsorted(cluster_ids, labels)
        ]
        should_reassign = distances.min(axis=1) < current_distances - 1e-9
        if not should_reassign.any():
            return labels
        labels = np.where(
            should_reassign, cluster_ids[distances.argmin(axis=1)], labels
        )


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cluster_ids = np.unique(labels)
    membership = (labels == cluster_ids[:, None]) * weights
    return cluster_ids, membership @ points / membership.sum(axis=1, keepdims=True)


def _squared_centroid_distances(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    cluster_ids, centroids = _compute_centroids(points, weights, labels)
    return np.square(points - centroids[np.searchsorted(cluster_ids, labels)]).sum(
        axis=1
    )
