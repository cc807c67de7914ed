"""Cluster customers into service areas, treating latitude and longitude as planar coordinates."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lading.workspace import checkpoint

Point = tuple[float, float]

_AXES = ("latitude", "longitude")


def assign_service_areas(
    customers: DataFrame, num_areas: int = 12, tolerance: float = 0.05, seed: int = 1
) -> DataFrame:
    """Assign each customer with valid coordinates to the nearest of ``num_areas`` k-means centers.

    No area is empty, so there are fewer areas only if there are fewer distinct positions. Each
    center is within ``tolerance`` degrees of its cluster's mean.
    """
    is_valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    valid_customers = checkpoint(
        customers.filter(is_valid).select("customer_id", *_AXES)
    )
    positions = checkpoint(valid_customers.groupBy(*_AXES).count())

    num_clusters = min(num_areas, positions.count())
    centers = [(0.0, 0.0)]
    if num_clusters > 1:
        kmeans = KMeans(
            k=num_clusters, weightCol="count", tol=tolerance, initSteps=4, seed=seed
        )
        model = kmeans.fit(
            positions.withColumn("features", array_to_vector(F.array(*_AXES)))
        )
        centers = [tuple(center.tolist()) for center in model.clusterCenters()]
    if num_clusters > 0:
        centers = refine_centers(positions, centers, num_clusters, tolerance)
    return valid_customers.select(
        "*", F.inline(F.array(_nearest_center(centers)))
    ).drop("distance")


def refine_centers(
    positions: DataFrame, centers: list[Point], wanted: int, tolerance: float
) -> list[Point]:
    """Run Lloyd's algorithm until there are ``wanted`` non-empty clusters with converged centers.

    ``KMeans`` guarantees neither. A missing center is reseeded at the position farthest from its
    nearest center.
    """
    weight = F.col("count")
    means = [F.sum(F.col(axis) * weight) / F.sum(weight) for axis in _AXES]
    while True:
        assignments = positions.select("*", F.inline(F.array(_nearest_center(centers))))
        farthest = F.max(F.struct("distance", *_AXES))
        cluster_stats = sorted(
            assignments.groupBy("cluster_id").agg(*means, farthest).collect()
        )
        new_centers = [
            (latitude, longitude) for _, latitude, longitude, _ in cluster_stats
        ]
        distance, *farthest_point = max(row[-1] for row in cluster_stats)
        if len(new_centers) < wanted and distance > 0:
            new_centers.append(tuple(farthest_point))
        elif (
            len(new_centers) == len(centers)
            and max(map(math.dist, centers, new_centers)) <= tolerance
        ):
            return centers
        centers = new_centers


def _nearest_center(centers: list[Point]) -> Column:
    def build_candidate(cluster_id: int, latitude: float, longitude: float) -> Column:
        delta_lat = F.col("latitude") - latitude
        delta_lon = F.col("longitude") - longitude
        return F.struct(
            (delta_lat * delta_lat + delta_lon * delta_lon).alias("distance"),
            F.lit(cluster_id).cast("bigint").alias("cluster_id"),
            F.lit(latitude).alias("center_latitude"),
            F.lit(longitude).alias("center_longitude"),
        )

    return F.array_min(
        F.array(*[build_candidate(i, *center) for i, center in enumerate(centers, 1)])
    )
