"""Portfolio segmentation using k-means on log loan amount and log funded amount."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loantide.session import cached, checkpoint_rows

CLUSTERING_FEATURES = ("log_loan_amount", "log_funded_amount")
NUM_SEGMENTS = 6

# Centroids have converged once each is within this distance of its cluster mean.
TOLERANCE = 0.005

Point = tuple[float, float]


def segment_portfolio(
    features: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Assign each loan that has both clustering features to its nearest centroid. No segment is empty.

    There are fewer than ``num_segments`` segments only if there are fewer distinct points.
    """
    loans = checkpoint_rows(features.select("loan_id", *CLUSTERING_FEATURES).dropna())
    with cached(loans.groupBy(*CLUSTERING_FEATURES).count()) as points:
        centroids = [(x, y) for x, y, _ in points.take(num_segments + 1)]
        if len(centroids) > num_segments:
            kmeans = KMeans(
                k=num_segments, weightCol="count", seed=seed, tol=TOLERANCE, maxIter=100
            )
            model = kmeans.fit(
                points.withColumn(
                    "features", array_to_vector(F.array(*CLUSTERING_FEATURES))
                )
            )
            centroids = refine_centroids(
                points,
                [tuple(centroid.tolist()) for centroid in model.clusterCenters()],
                num_segments,
            )
    nearest = _nearest_centroid(sorted(centroids) or [(math.nan, math.nan)])
    return (
        loans.withColumn("nearest", nearest)
        .select(*loans.columns, "nearest.*")
        .drop("distance")
    )


def refine_centroids(
    points: DataFrame, centroids: Sequence[Point], num_segments: int
) -> list[Point]:
    """Run Lloyd iterations until the centroids converge with ``num_segments`` non-empty clusters.

    MLlib may stop with too few centroids or an empty cluster. Each missing centroid is reinitialised at the point
    farthest from its nearest centroid. Every iteration lowers the sum of squared distances, so the loop terminates.
    """
    while True:
        assignments = points.withColumn("nearest", _nearest_centroid(centroids))
        clusters = assignments.groupBy("nearest.segment").agg(
            *(
                (F.sum(F.col(name) * F.col("count")) / F.sum("count")).alias(name)
                for name in CLUSTERING_FEATURES
            ),
            F.max(F.struct("nearest.distance", *CLUSTERING_FEATURES)).alias("farthest"),
        )
        rows = clusters.collect()
        means = [tuple(row[name] for name in CLUSTERING_FEATURES) for row in rows]
        if len(rows) < num_segments:
            means.append(tuple(max(row.farthest for row in rows)[1:]))
        elif all(
            math.dist(mean, centroids[row.segment]) <= TOLERANCE
            for mean, row in zip(means, rows)
        ):
            return list(centroids)
        centroids = means


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    x, y = map(F.col, CLUSTERING_FEATURES)
    return F.array_min(
        F.array(
            *(
                F.struct(
                    F.hypot(x - centroid_x, y - centroid_y).alias("distance"),
                    F.lit(segment_id).alias("segment"),
                    F.lit(centroid_x).alias("centre_loan"),
                    F.lit(centroid_y).alias("centre_funded"),
                )
                for segment_id, (centroid_x, centroid_y) in enumerate(centroids)
            )
        )
    )
