"""Coarse regions that reports can show in place of exact coordinates."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.profiles import get_latest_profiles
from rosterflow.session import materialize, materialize_with_metrics, run_together
from rosterflow.sources.tables import read_messages

_NUM_RESTARTS = 3
_MAX_ITERATIONS = 200

Point = tuple[float, float]


def user_regions(spark: SparkSession, data_dir: str, regions: int = 8) -> DataFrame:
    """Cluster the current users with valid coordinates using k-means, and assign each to the nearest centroid."""
    users = get_latest_profiles(
        read_messages(spark, data_dir),
        latitude="location.coordinates.latitude",
        longitude="location.coordinates.longitude",
    )
    points = users.select(
        "email", _parse_coordinate("latitude", 90), _parse_coordinate("longitude", 180)
    ).dropna()
    points = materialize(points)
    return assign_regions(points, fit_centroids(points, regions))


def fit_centroids(points: DataFrame, regions: int) -> list[Point]:
    """Return up to `regions` centroids from the best of several k-means runs over the exact points.

    Spark ignores weights when initializing centroids. Most runs therefore use the distinct points, which finds
    small remote clusters, and one uses all user rows, which separates dense clusters that are close together.
    """
    weighted, distinct_count = _build_weighted_points(points)
    if distinct_count <= regions:
        return sorted(tuple(map(float, row.features)) for row in weighted.take(regions))

    def fit(seed: int, df: DataFrame) -> tuple[int, float, list[Point]]:
        model = KMeans(
            k=regions, seed=seed, weightCol="users", maxIter=_MAX_ITERATIONS, tol=1e-3
        ).fit(df)
        centroids = sorted(
            {tuple(map(float, centroid)) for centroid in model.clusterCenters()}
        )
        return -len(centroids), model.summary.trainingCost, centroids

    training_sets = [weighted] * (_NUM_RESTARTS - 1) + [
        points.select(_feature_vector(), F.lit(1).alias("users"))
    ]
    return min(
        run_together(
            points.sparkSession,
            *(partial(fit, *args) for args in enumerate(training_sets))
        )
    )[-1]


def assign_regions(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the id and coordinates of each point's nearest centroid by Euclidean distance."""
    candidates = [
        F.struct(
            (
                (F.col("latitude") - latitude) ** 2
                + (F.col("longitude") - longitude) ** 2
            ).alias("squared_distance"),
            F.lit(region_id).alias("region_id"),
            F.lit(latitude).alias("centre_latitude"),
            F.lit(longitude).alias("centre_longitude"),
        )
        for region_id, (latitude, longitude) in enumerate(centroids or [(0.0, 0.0)])
    ]
    nearest = points.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*points.columns, "nearest.*").drop("squared_distance")


def _parse_coordinate(name: str, limit: int) -> Column:
    value = F.when(
        F.col(name).rlike(r"\A-?[0-9]++(\.[0-9]++)?\z"), F.col(name).try_cast("double")
    )
    return F.when(F.abs(value) <= limit, value).alias(name)


def _feature_vector() -> Column:
    return array_to_vector(F.array("latitude", "longitude")).alias("features")


def _build_weighted_points(points: DataFrame) -> tuple[DataFrame, int]:
    grouped = points.groupBy("latitude", "longitude").agg(F.count("*").alias("users"))
    weighted, metrics = materialize_with_metrics(
        grouped.select(_feature_vector(), "users"), places=F.count("*")
    )
    return weighted, metrics["places"]
