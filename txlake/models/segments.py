"""Cluster users by the distribution of their payments across categories."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txlake.config import CATEGORIES
from txlake.session import run_in_parallel
from txlake.sources.scratch import checkpoint, checkpoint_with_metrics

# K-means converges to a local optimum, so fit with several seeds and keep the model with the lowest cost.
SEEDS = (1, 2, 3)


def segment_users(
    transactions: DataFrame, n_segments: int = 5, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Assign each user a k-means ``segment`` and compute the ``distance`` from their profile to its centroid.

    A profile is the fraction of the user's payments in each category. Identical profiles share a
    segment, and no segment is empty if there are enough distinct profiles.
    """
    share_cols = [f"share{i}" for i in range(len(categories))]
    share_exprs = [
        (F.count_if(F.col("category") == category) / F.count("*")).alias(col)
        for category, col in zip(categories, share_cols, strict=True)
    ]
    categorised = transactions.filter(F.col("category").isin(*categories))
    users = checkpoint(
        categorised.groupBy("user_id").agg(F.count("*").alias("tx_count"), *share_exprs)
    )
    # Low-activity users have few possible profiles, so fit on distinct profiles weighted by user count.
    profiles, (profile_count,) = checkpoint_with_metrics(
        users.groupBy(*share_cols).count(), F.count("*")
    )
    if profile_count > n_segments:
        assembler = VectorAssembler(inputCols=share_cols, outputCol="features")
        users = _fit_best_model(assembler.transform(profiles), n_segments).transform(
            assembler.transform(users)
        )
    else:
        users = users.withColumn("segment", F.lit(0))

    distances, used_segments = _with_distances(users, share_cols)
    profile = F.array(*share_cols)
    # K-means can leave segments empty. Reassign the profile farthest from its centroid to each empty one.
    for empty_segment in sorted(set(range(n_segments)) - used_segments)[
        : min(n_segments, profile_count) - len(used_segments)
    ]:
        farthest = distances.agg(
            F.max_by(profile, F.struct("distance", *share_cols))
        ).first()[0]
        users = users.withColumn(
            "segment",
            F.when(profile == F.lit(farthest), empty_segment).otherwise(
                F.col("segment")
            ),
        )
        distances, _ = _with_distances(users, share_cols)
    return distances.select("user_id", "tx_count", "segment", "distance")


def _fit_best_model(profiles: DataFrame, k: int) -> KMeansModel:
    estimators = [
        KMeans(k=k, seed=seed, tol=5e-3, weightCol="count", predictionCol="segment")
        for seed in SEEDS
    ]
    models = run_in_parallel(
        profiles.sparkSession,
        *(partial(estimator.fit, profiles) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_distances(
    users: DataFrame, share_cols: list[str]
) -> tuple[DataFrame, set[int]]:
    """Return the users with their Euclidean distance to the segment centroid, and the set of non-empty segments."""
    centroids = checkpoint(
        users.groupBy("segment").agg(
            *(F.avg(col).alias(f"mean_{col}") for col in share_cols)
        )
    )
    squared_dist = " + ".join(f"pow({col} - mean_{col}, 2)" for col in share_cols)
    # There is one centroid per segment, so the table is small enough to broadcast and collect.
    distances = users.join(F.broadcast(centroids), "segment").withColumn(
        "distance", F.expr(f"sqrt({squared_dist})")
    )
    return distances, {
        centroid.segment for centroid in centroids.select("segment").collect()
    }
