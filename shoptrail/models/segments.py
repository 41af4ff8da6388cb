"""Clustering sessions by their browsing, search, order and payment activity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count_if,
    get,
    lit,
    log1p,
    max_by,
    sqrt,
    struct,
    transform,
    zip_with,
)

from shoptrail.functions import fields
from shoptrail.operators.sessions import row_count_aggregates
from shoptrail.plans.lineage import checkpoint

FEATURE_COLUMNS = ["actions", "click_rows", "order_rows", "pay_rows", "searches"]

Centroids = Sequence[Sequence[float]]


def session_segments(actions: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return each session with its k-means ``segment`` and its ``distance`` from that segment's centroid.

    A session's feature vector is ln(1 + count) of its five metrics. Most vectors are shared by many
    sessions, so the model is fitted on the distinct vectors, weighted by session count. Segments are
    numbered by increasing activity, and none is empty if there are at least ``k`` distinct vectors.
    """
    sessions = actions.groupBy("session_id").agg(
        *row_count_aggregates(), count_if(fields.is_search()).alias("searches")
    )
    sessions = checkpoint(sessions)
    points = checkpoint(sessions.groupBy(*FEATURE_COLUMNS).count())
    centroids = _fit_kmeans(points, k, seed)
    means = _compute_cluster_means(points, centroids)
    segmented = sessions.withColumn("segment", _nearest_centroid(centroids))
    distance = sqrt(
        get(
            _squared_distances([means[segment] for segment in sorted(means)]), "segment"
        )
    )
    return segmented.select(
        "session_id", "actions", "segment", distance.alias("distance")
    )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> Centroids:
    """Run k-means to convergence, so that each returned centroid is the mean of its assigned points."""
    if points.count() <= k:
        return sorted(row[0] for row in points.select(_feature_vector()).collect())
    kmeans = KMeans(k=k, seed=seed, weightCol="count", maxIter=300, tol=0.0)
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(_feature_vector()))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # K-means can leave a cluster empty. Reseed it with the farthest point and iterate until convergence.
    while True:
        means = [
            mean
            for _, mean in sorted(_compute_cluster_means(points, centroids).items())
        ]
        if len(means) < k:
            means.append(
                points.agg(
                    max_by(_feature_vector(), array_min(_squared_distances(means)))
                ).first()[0]
            )
        elif (
            len(centroids) == k
            and points.filter(
                _nearest_centroid(centroids) != _nearest_centroid(means)
            ).isEmpty()
        ):
            return sorted(means)
        centroids = means


def _compute_cluster_means(
    points: DataFrame, centroids: Centroids
) -> dict[int, list[float]]:
    """Return the mean feature vector of the sessions in each non-empty cluster."""
    mean = array(
        *(
            F.sum(log1p(name) * col("count")) / F.sum("count")
            for name in FEATURE_COLUMNS
        )
    )
    return dict(points.groupBy(_nearest_centroid(centroids)).agg(mean).collect())


def _feature_vector() -> Column:
    return array(*(log1p(name) for name in FEATURE_COLUMNS))


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with(
            _feature_vector(), centroid, lambda x, y: (x - y) * (x - y)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(
        lit([list(centroid) for centroid in centroids]).cast("array<array<double>>"),
        squared_distance,
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    indexed = transform(
        _squared_distances(centroids),
        lambda distance, index: struct(distance, index.alias("index")),
    )
    return array_min(indexed)["index"]
