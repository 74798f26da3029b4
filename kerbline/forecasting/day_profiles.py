"""K-means clustering of daily speed profiles."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.forecasting.features import SEED
from kerbline.functions.values import is_finite
from kerbline.sources.scratch import materialize

_HOURS = range(24)
_MAX_ITERATIONS = 200


def build_day_profiles(series_df: DataFrame) -> DataFrame:
    """Build a `profile` of 24 hourly mean speeds per segment and day, dropping incomplete days."""
    hourly_means = (
        F.avg(F.when(F.col("hour") == hour, F.col("avg_speed"))) for hour in _HOURS
    )
    return (
        series_df.filter(is_finite("avg_speed"))
        .withColumn("hour", F.hour("ts"))
        .groupBy("segment_id", F.to_date("ts").alias("day"))
        .agg(F.array(*hourly_means).alias("profile"))
        .filter(F.forall("profile", lambda speed: speed.isNotNull()))
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 4, seed: int = SEED
) -> DataFrame:
    """Assign each profile to a cluster and compute its distance to the centroid.

    Clusters are numbered by ascending mean speed. If there are fewer distinct profiles than
    `num_clusters`, each forms its own cluster.
    """
    features_df = materialize(profiles_df, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    k = features_df.select("profile").distinct().limit(num_clusters).count()
    if k > 1:
        k_means = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="label")
        clustered_df = k_means.fit(features_df).transform(features_df)
    else:
        clustered_df = features_df.withColumn("label", F.lit(0))
    centroids = _compute_centroids(clustered_df)
    while len(centroids) < k:
        # k-means can leave a cluster empty. Move the profile farthest from its centroid to a new one.
        outlier = clustered_df.agg(
            F.max_by("profile", _distance_to_centroid(centroids))
        ).first()[0]
        outlier_label = F.when(F.col("profile") == F.lit(outlier), max(centroids) + 1)
        clustered_df = clustered_df.withColumn(
            "label", outlier_label.otherwise(F.col("label"))
        )
        centroids = _compute_centroids(clustered_df)
    labels_by_speed = sorted(centroids, key=lambda label: np.mean(centroids[label]))
    rank = (
        F.array_position(F.lit(labels_by_speed).cast("array<int>"), F.col("label")) - 1
    )
    return clustered_df.select(
        "segment_id",
        "day",
        (_array_sum(F.col("profile")) / len(_HOURS)).alias("mean_speed"),
        rank.cast("int").alias("cluster"),
        _distance_to_centroid(centroids).alias("distance"),
    )


def _compute_centroids(clustered_df: DataFrame) -> dict[int, list[float]]:
    means = F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS))
    return dict(clustered_df.groupBy("label").agg(means).collect())


def _distance_to_centroid(centroids: dict[int, list[float]]) -> Column:
    cases = (
        F.when(F.col("label") == label, F.lit(centroid))
        for label, centroid in centroids.items()
    )
    centroid = F.coalesce(*cases, F.lit(None).cast("array<double>"))
    return F.sqrt(
        _array_sum(F.zip_with("profile", centroid, lambda a, b: (a - b) * (a - b)))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
