"""Cluster points by their weekly utilization profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gasboard.functions.statistics import clip
from gasboard.operators.readings import (
    POINT_KEY,
    readings_with_utilization,
    read_history,
)
from gasboard.sinks.store import Replace, Store
from gasboard.workspace import materialize, run_concurrently

_WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]
_SEEDS = (1, 2, 3)


def build_weekly_profiles(history: DataFrame) -> DataFrame:
    """Return mean utilization (0 to 1) by day of week for points with data for all seven days."""
    # Decimal sums are exact, so the means do not depend on row order.
    utilization = clip(F.col("utilization"), 0.0, 1.0).cast("decimal(16,15)")
    means = (
        F.avg(F.when(F.col("weekday") == day_idx, F.col("use")))
        .cast("double")
        .alias(name)
        for day_idx, name in enumerate(_WEEKDAYS)
    )
    readings = readings_with_utilization(history).withColumns(
        {"use": utilization, "weekday": F.weekday("post_date")}
    )
    return readings.groupBy(*POINT_KEY).agg(*means).dropna(subset=_WEEKDAYS)


def _fit_centroids(
    profiles: DataFrame, n_clusters: int, n_tasks: int
) -> list[list[float]]:
    """Run k-means with several seeds and return the centroids of the lowest-cost model."""
    if len(profiles.select(*_WEEKDAYS).distinct().take(2)) < 2:
        # Too few distinct profiles for k-means. Any single centroid puts all points in one cluster.
        return [[0.0] * len(_WEEKDAYS)]
    # Initialization samples by row position, so partitioning and order must be deterministic.
    vectors = (
        profiles.repartition(n_tasks, *POINT_KEY)
        .sortWithinPartitions(*POINT_KEY)
        .select(array_to_vector(F.array(*_WEEKDAYS)).alias("features"))
    )
    models = run_concurrently(
        profiles.sparkSession,
        lambda seed: KMeans(k=n_clusters, seed=seed).fit(vectors),
        _SEEDS,
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return [centroid.round(9).tolist() for centroid in best_model.clusterCenters()]


def _nearest_cluster(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(day) - mean) ** 2
            for day, mean in zip(_WEEKDAYS, centroid, strict=True)
        )

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(idx).alias("cluster_no")
        )
        for idx, centroid in enumerate(sorted(centroids))
    )
    return F.array_min(F.array(*candidates))["cluster_no"]


def cluster_points(
    history: DataFrame, destination: Store, n_clusters: int = 6, n_tasks: int = 16
) -> DataFrame:
    """Cluster points with a complete profile and write the centroids and sizes to ``clusters``.

    Training uses ``n_tasks`` partitions. Results are deterministic for the same data and
    partition count.
    """
    profiles = materialize(build_weekly_profiles(history))
    centroids = _fit_centroids(profiles, n_clusters, n_tasks)
    assignments = profiles.withColumn("cluster_no", _nearest_cluster(centroids))
    clusters = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("n_points"), *(F.avg(day).alias(day) for day in _WEEKDAYS)
    )
    destination.commit(Replace("clusters", clusters))
    return assignments.select(
        *POINT_KEY,
        (sum(map(F.col, _WEEKDAYS[:5])) / 5).alias("weekday_use"),
        (sum(map(F.col, _WEEKDAYS[5:])) / 2).alias("weekend_use"),
        "cluster_no",
    )


def cluster_point_profiles(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Read the history and group its points into at most six clusters by weekly profile."""
    return cluster_points(read_history(spark, data_dir), Store(spark, destination))
