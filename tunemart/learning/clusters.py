"""Unsupervised clustering: listener segmentation and artist community detection."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.analytics.sessions import SESSION_KEYS, filter_facts_with_session
from tunemart.execution import materialize, run_concurrently
from tunemart.functions.clock import is_weekday
from tunemart.functions.evaluation import array_literal
from tunemart.operators.communities import detect_communities
from tunemart.operators.joins import skew_join
from tunemart.sources.inputs import read_facts

# Six-hour periods of the day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
RESTARTS = 3


def with_cluster(
    points: DataFrame,
    features: Sequence[Column],
    weight: Column,
    num_clusters: int,
    output_col: str,
) -> DataFrame:
    """Add each point's zero-based k-means cluster ID as `output_col`."""
    centroids = _fit_centres(
        points.select(F.array(*features).alias("features"), weight.alias("weight")),
        num_clusters,
    )

    def squared_distance(centroid: Column) -> Column:
        return sum((feature - centroid[i]) ** 2 for i, feature in enumerate(features))

    distances = F.transform(
        array_literal(sorted(centroids), "array<array<double>>"), squared_distance
    )
    cluster_id = F.array_position(output_col, F.array_min(output_col)).cast("int") - 1
    return points.withColumn(output_col, distances).withColumn(output_col, cluster_id)


def _fit_centres(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the centroids of the best k-means run, or the distinct points if there are at most `num_clusters`."""
    distinct_points = [
        point
        for (point,) in points.select("features")
        .distinct()
        .limit(num_clusters + 1)
        .collect()
    ]
    if len(distinct_points) <= num_clusters:
        return distinct_points
    vectors = points.withColumn("features", array_to_vector(F.col("features")))
    estimators = (
        KMeans(k=num_clusters, weightCol="weight", seed=seed, initSteps=3, maxIter=100)
        for seed in range(RESTARTS)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def segment_users_by_habits(facts: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each user's share of plays by time of day and at weekends, and the resulting k-means ``segment``."""
    start_time = F.col("start_time")
    conditions = {
        name: F.floor(F.hour(start_time) / 6) == i for i, name in enumerate(DAY_PARTS)
    }
    conditions["weekend"] = ~is_weekday(start_time)
    shares = facts.groupBy("user_id").agg(
        *(
            F.avg(condition.cast("int")).alias(name)
            for name, condition in conditions.items()
        )
    )
    return with_cluster(
        materialize(shares),
        list(map(F.col, conditions)),
        F.lit(1.0),
        num_segments,
        "segment",
    )


def detect_artist_communities(facts: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each played artist's community (``scene``) and its ``scene_size``.

    Communities are detected on a session co-occurrence graph. Regardless of its length, a session gives each of
    its artists one unit of edge weight, split among the other artists in it. A community is labelled by the artist
    that appears in the most sessions. An artist with no co-occurrences forms a singleton community.
    """
    artist_sessions = (
        filter_facts_with_session(facts)
        .select("artist_id", F.xxhash64(*SESSION_KEYS).alias("group"))
        .distinct()
    )
    memberships = materialize(
        artist_sessions.withColumn("node", F.xxhash64("artist_id"))
    )
    clustered = (
        memberships.groupBy("artist_id", "node")
        .count()
        .join(detect_communities(memberships, resolution), "node")
    )
    communities = clustered.groupBy("community").agg(
        F.min_by("artist_id", F.struct(-F.col("count"), "artist_id")).alias("scene"),
        F.count("*").alias("scene_size"),
    )
    assignments = skew_join(clustered, communities, ["community"])
    return (
        facts.select("artist_id")
        .distinct()
        .join(assignments, "artist_id", "left")
        .select(
            "artist_id",
            F.coalesce("scene", "artist_id").alias("scene"),
            F.coalesce("scene_size", F.lit(1)).alias("scene_size"),
        )
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by when they listen."""
    return segment_users_by_habits(read_facts(spark, data_dir))


def artist_communities(
    spark: SparkSession, data_dir: str, resolution: float | str = 1.0
) -> DataFrame:
    """Group artists into communities by session co-occurrence, as a proxy for the genres the catalogue lacks."""
    return detect_artist_communities(read_facts(spark, data_dir), float(resolution))
