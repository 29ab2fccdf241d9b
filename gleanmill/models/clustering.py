"""K-means clustering."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import sum_of
from gleanmill.scratch import materialize

# K-means only finds a local optimum, so run several initializations in parallel.
_INIT_MODES = ("k-means||", "k-means||", "random")


def fit_clusters(df: DataFrame, features: Sequence[Column], k: int) -> Column:
    """Fit ``k`` centroids and return an expression for the index of each row's nearest centroid.

    Duplicate points are first aggregated into one weighted point. Centroids are indexed from 0 in
    coordinate order; there are fewer than ``k`` only if there are fewer distinct points.
    """
    point = F.array(*features).cast("array<double>").alias("point")
    points = materialize(df.groupBy(point).agg(F.count("*").alias("weight")))
    first_rows = points.take(k + 1)
    centroids = sorted(
        [row.point for row in first_rows]
        if len(first_rows) <= k
        else _fit_centroids(points, k)
    )
    if not centroids:
        return F.lit(0)
    distances = [
        F.struct(
            sum_of(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(features, centroid)
            ),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))["number"]


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "weight")

    def fit(seed: int) -> KMeansModel:
        params = {
            "initMode": _INIT_MODES[seed],
            "seed": seed,
            "maxIter": 200,
            "tol": 1e-3,
        }
        return KMeans(k=k, weightCol="weight", **params).fit(vectors)

    wrap_thread_target = inheritable_thread_target(points.sparkSession)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(wrap_thread_target(fit), seed)
            for seed in range(len(_INIT_MODES))
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
