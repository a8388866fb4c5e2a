"""Weighted k-means that requires convergence and non-empty clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, inline, lit, struct

from leadtime.functions.columns import alias_columns
from leadtime.operators.layout import repartition_for_fitting
from leadtime.sources.scratch import materialize_with_metrics

MAX_ATTEMPTS = 6
MAX_ITERATIONS = 1000
CONVERGENCE_TOLERANCE = 1e-4


def assign_clusters(
    df: DataFrame,
    coordinate_cols: Sequence[str],
    weight_col: str,
    num_clusters: int,
    seed: int = 42,
) -> DataFrame:
    """Add ``cluster_id`` and one ``center_<coordinate>`` column per coordinate to each row.

    If there are at most ``num_clusters`` distinct points, each point is its own cluster. Cluster IDs follow the sort
    order of the centers, and the result is deterministic for the same input rows. Coordinates must be finite.
    """
    points_df = df.groupBy(*coordinate_cols).agg(
        F.sum(weight_col).cast("double").alias("weight")
    )
    points_df, metrics = materialize_with_metrics(points_df, count=count("*"))
    if metrics["count"] <= num_clusters:
        centers = [
            tuple(point) for point in points_df.select(*coordinate_cols).collect()
        ]
    else:
        points_df = repartition_for_fitting(
            points_df, coordinate_cols, metrics["count"]
        )
        centers = _fit_centers(points_df, coordinate_cols, num_clusters, seed)

    def build_candidate(cluster_id: int, center: Sequence[float | None]):
        center_coords = {
            name: lit(value).cast("double")
            for name, value in zip(coordinate_cols, center)
        }
        squared_distance = sum(
            (F.pow(col(name) - value, 2) for name, value in center_coords.items()),
            lit(0.0),
        )
        center_cols = (
            value.alias(f"center_{name}") for name, value in center_coords.items()
        )
        return struct(
            *alias_columns(distance=squared_distance, cluster_id=lit(cluster_id)),
            *center_cols,
        )

    indexed_centers = enumerate(sorted(centers) or [[None] * len(coordinate_cols)])
    nearest = array_min(
        array(
            *(
                build_candidate(cluster_id, center)
                for cluster_id, center in indexed_centers
            )
        )
    )
    return df.select("*", inline(array(nearest))).drop("distance")


def _fit_centers(
    points_df: DataFrame, coordinate_cols: Sequence[str], num_clusters: int, seed: int
) -> list[tuple]:
    """Fit k-means, retrying with a new seed and more init steps if it fails to converge or leaves a cluster empty."""
    features_df = points_df.select(
        array_to_vector(array(*coordinate_cols)).alias("features"), "weight"
    )
    for attempt in range(MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            weightCol="weight",
            seed=seed + attempt,
            initSteps=2 << attempt,
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
        ).fit(features_df)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_non_empty == num_clusters and model.summary.numIter < MAX_ITERATIONS:
            return [tuple(center.tolist()) for center in model.clusterCenters()]
    raise RuntimeError(
        f"k-means found no {num_clusters} settled, non-empty clusters in {MAX_ATTEMPTS} attempts"
    )
