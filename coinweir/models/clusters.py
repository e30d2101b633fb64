"""Cluster coin categories by market cap, turnover and token count."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweir.concurrency import run_concurrently
from coinweir.functions.numbers import finite
from coinweir.models.layout import repartition_deterministically
from coinweir.operators.latest import get_latest_per_key
from coinweir.workspace import checkpoint

FEATURE_COLUMNS = ("log_cap", "log_turnover", "log_tokens")
_POINTS_PER_PARTITION = 1_000_000
_SEEDS = (1, 2, 3)


def build_category_features(category_records: DataFrame) -> DataFrame:
    """Build features from each category's latest record with positive metrics.

    The metrics are log-transformed because they span many orders of magnitude.
    """
    valid_records = category_records.filter(
        F.isnotnull("id")
        & (finite(F.col("market_cap")) > 0)
        & (finite(F.col("volume")) > 0)
        & (F.col("num_tokens") > 0)
    )
    return get_latest_per_key(
        valid_records, ["id"], ["market_cap", "volume", "num_tokens"]
    ).selectExpr(
        "id",
        "ln(market_cap) AS log_cap",
        "ln(volume) - ln(market_cap) AS log_turnover",
        "ln(num_tokens) AS log_tokens",
    )


def _fit_best_kmeans(vectors: DataFrame, cluster_count: int) -> KMeansModel:
    """Return the lowest-cost k-means model across several seeds to avoid poor local optima. Ties go to the first."""
    estimators = (
        KMeans(
            k=cluster_count, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        )
        for seed in _SEEDS
    )
    models = run_concurrently(
        vectors.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    min_cost = min(model.summary.trainingCost for model in models)
    return next(
        model
        for model in models
        if math.isclose(model.summary.trainingCost, min_cost, abs_tol=1e-9)
    )


def _assign_clusters(points: DataFrame, cluster_count: int) -> DataFrame:
    # Round to remove floating-point differences caused by summation order.
    stats = points.agg(
        F.count("*").alias("size"),
        *(
            F.array(F.round(F.avg(name), 10), F.round(F.stddev_pop(name), 10)).alias(
                name
            )
            for name in FEATURE_COLUMNS
        ),
    ).first()
    if stats.size < 2:
        return points.withColumn("cluster", F.lit(0))
    standardised = (
        (F.col(name) - stats[name][0]) / (stats[name][1] or 1.0)
        for name in FEATURE_COLUMNS
    )
    features = array_to_vector(F.array(*standardised))
    repartitioned = repartition_deterministically(
        points, "id", stats.size, _POINTS_PER_PARTITION
    )
    vectors = checkpoint(repartitioned.withColumn("features", features))
    return _fit_best_kmeans(vectors, cluster_count).transform(vectors).drop("features")


def cluster_categories(
    category_records: DataFrame, centroids_folder: str, cluster_count: int = 4
) -> DataFrame:
    """Assign each category a ``cluster`` using k-means on its standardised features.

    Cluster sizes and centroids, in unstandardised feature units, are written to ``centroids_folder``,
    which must not already exist.
    """
    assignments = _assign_clusters(
        checkpoint(build_category_features(category_records)), cluster_count
    )
    centroids = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"),
        *(F.avg(name).alias(name) for name in FEATURE_COLUMNS),
    )
    centroids.write.parquet(centroids_folder)
    return assignments
