"""User segmentation by genre preference, using k-means on each user's share of views per genre."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from playlake.analytics.audience import count_genre_views
from playlake.operators.joins import join_dimension
from playlake.operators.ordered import with_exclusive_prefix_sum
from playlake.runtime.parallel import run_concurrently
from playlake.runtime.scratch import materialize

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITS = 3


def segment_by_taste(
    sessions: DataFrame, titles: DataFrame, num_segments: int = 8
) -> DataFrame:
    """Return each user's `views`, `segment`, and Euclidean `distance` from the segment centroid across all genres."""
    total_views = F.sum("views").over(Window.partitionBy("user_id"))
    shares = materialize(
        count_genre_views(sessions, titles, col("genre_primary")).select(
            "user_id",
            "genre",
            (col("views") / total_views).alias("share"),
            total_views.alias("views"),
        )
    )
    clustered = materialize(shares.join(_cluster(shares, num_segments), "user_id"))

    segment_window = Window.partitionBy("segment")
    # Each user's shares sum to 1, so a segment's shares sum to its user count.
    centroids = (
        clustered.groupBy("segment", "genre")
        .agg(F.sum("share").alias("summed"))
        .select(
            "segment",
            "genre",
            (col("summed") / F.sum("summed").over(segment_window)).alias("centre"),
        )
        .withColumn("centre_squares", F.sum(col("centre") ** 2).over(segment_window))
    )
    # Unwatched genres only contribute their squared centroid value, already in `centre_squares`, so they need no rows.
    squared_distance = F.max("centre_squares") + F.sum(
        col("share") * (col("share") - 2 * col("centre"))
    )
    return (
        join_dimension(clustered, centroids, ["segment", "genre"])
        .groupBy("user_id", "views", "segment")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )


def _cluster(shares: DataFrame, k: int) -> DataFrame:
    """Assign users to segments with k-means. Vectors are sparse because free-text genres have unbounded cardinality."""
    genres = shares.select("genre", lit(1).alias("one")).distinct()
    genre_index = materialize(
        with_exclusive_prefix_sum(genres, ["genre"], "one", "axis")
    )
    if (num_genres := genre_index.count()) < 2:
        return shares.select("user_id", lit(0).alias("segment"))
    entries = sort_array(collect_list(struct("axis", "share")))
    features = _sparse_vector(num_genres, entries["axis"], entries["share"]).alias(
        "features"
    )
    # Sort so that the seeded initialisations sample the same users on every run.
    vectors = materialize(
        join_dimension(shares, genre_index, "genre")
        .groupBy("user_id")
        .agg(features)
        .sortWithinPartitions("user_id")
    )
    # Unlike the block solver, the row solver handles having fewer distinct vectors than clusters.
    estimators = [
        KMeans(k=k, seed=seed, tol=1e-3, solver="row", predictionCol="segment")
        for seed in range(NUM_INITS)
    ]
    models = run_concurrently(
        shares.sparkSession,
        *[partial(estimator.fit, vectors) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .select("user_id", "segment")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON. Spark has no built-in for this, and JSON parsing stays in the JVM."""
    fields = [
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    ]
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
