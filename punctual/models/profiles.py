"""K-means clustering with no empty clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct

from punctual.operators.planning import run_concurrently
from punctual.scratch import stage

Centroid = list[float]

_NUM_INITIALIZATIONS = 4


def cluster_rows(df: DataFrame, columns: Sequence[str], n_clusters: int) -> DataFrame:
    """Add `cluster`, numbered from 0 in centroid order. Identical points share a cluster.

    There are fewer than `n_clusters` clusters only if there are fewer distinct points. The best of
    several initialisations is used, as one can converge to a poor local optimum. Reads `df` twice.
    """
    points = stage(df.groupBy(*columns).count(), "points")
    centroids = [list(point) for point in points.select(*columns).head(n_clusters + 1)]
    if len(centroids) > n_clusters:
        centroids = _reseed_empty_clusters(
            points, columns, _fit_centroids(points, columns, n_clusters), n_clusters
        )
    return _assign_clusters(df, columns, sorted(centroids)).drop("distance")


def _assign_clusters(
    df: DataFrame, columns: Sequence[str], centroids: list[Centroid]
) -> DataFrame:
    """Add the index of the nearest centroid as `cluster`, and the squared `distance` to it."""

    def squared_distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(columns, centroid)
        )

    distances = f"CAST(array({', '.join(map(squared_distance_sql, centroids))}) AS array<double>)"
    return df.selectExpr(
        "*",
        f"array_min({distances}) AS distance",
        f"int(array_position({distances}, distance)) - 1 AS cluster",
    )


def _reseed_empty_clusters(
    points: DataFrame,
    columns: Sequence[str],
    centroids: list[Centroid],
    n_clusters: int,
) -> list[Centroid]:
    """Reseed each missing or empty cluster with the point farthest from its nearest centroid."""
    while True:
        max_by_distance = F.max(struct("distance", array(*columns).alias("point")))
        nonempty_clusters = (
            _assign_clusters(points, columns, centroids)
            .groupBy("cluster")
            .agg(max_by_distance)
            .collect()
        )
        if len(nonempty_clusters) == n_clusters:
            return centroids
        farthest_point = max(candidate for _, candidate in nonempty_clusters).point
        centroids = [
            *(centroids[cluster] for cluster, _ in nonempty_clusters),
            farthest_point,
        ]


def _fit_centroids(
    points: DataFrame, columns: Sequence[str], n_clusters: int
) -> list[Centroid]:
    weighted = points.select(
        array_to_vector(array(*columns)).alias("features"), "count"
    )

    def make_fit_task(seed: int):
        return lambda: KMeans(
            k=n_clusters, weightCol="count", maxIter=100, seed=seed
        ).fit(weighted)

    models = run_concurrently(
        points.sparkSession, *map(make_fit_task, range(_NUM_INITIALIZATIONS))
    )
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
