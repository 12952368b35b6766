"""K-means with explicit initial centroids, which MLlib's DataFrame API does not support."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberquake.functions.evaluation import evaluate_once


class Centroid(NamedTuple):
    """A cluster centroid in planar degrees, with its total weight from the last iteration."""

    latitude: float
    longitude: float
    weight: int = 0


def k_means(
    points: DataFrame, centroids: Sequence[Centroid], iterations: int
) -> list[Centroid]:
    """Return the centroids after a fixed number of Lloyd iterations over weighted points.

    Each iteration is one aggregation that returns a row per centroid. Ties go to the earlier
    centroid, and an empty cluster keeps its position. Cache ``points`` beforehand.
    """
    if not centroids:
        return []
    weight = F.sum("weight")
    means = [
        F.sum(F.col(axis) * F.col("weight")) / weight
        for axis in ("latitude", "longitude")
    ]
    nearest = _nearest_centroid(len(centroids))
    for _ in range(iterations):
        coordinates = ", ".join(
            f"{value!r}D" for centroid in centroids for value in centroid[:2]
        )
        # Prevent constant folding of the centroids so every iteration reuses the generated code.
        with_centroids = points.withColumn(
            "_centres", evaluate_once(F.expr(f"array({coordinates})"))
        )
        cluster_stats = with_centroids.groupBy(nearest).agg(*means, weight).collect()
        updated = {
            cluster_id: Centroid(*values) for cluster_id, *values in cluster_stats
        }
        centroids = [
            updated.get(i, centroid._replace(weight=0))
            for i, centroid in enumerate(centroids, 1)
        ]
    return list(centroids)


def _nearest_centroid(k: int) -> Column:
    """Return the 1-based index of the nearest coordinate pair in ``_centres``."""
    centroids = F.col("_centres")
    distances = F.array(
        *(
            (F.col("latitude") - centroids[i]) ** 2
            + (F.col("longitude") - centroids[i + 1]) ** 2
            for i in range(0, 2 * k, 2)
        )
    )
    return F.array_position(distances, F.array_min(distances))
