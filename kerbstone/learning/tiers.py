"""Clusters drivers into performance tiers with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kerbstone.session import run_concurrently
from kerbstone.sources.scratch import checkpoint_reliably

NUM_TIERS = 4
MIN_RESULTS = 5

FEATURES = {
    "avg_points": "avg(points)",
    "avg_grid": "avg(grid)",
    "podium_rate": "avg(int(position_order BETWEEN 1 AND 3))",
    "unclassified_rate": "avg(int(position IS NULL))",
}

_KMEANS_RUNS = 3
_PROFILES_PER_TASK = 100_000


def performance_tiers(
    results: DataFrame, tiers: int = NUM_TIERS, min_results: int = MIN_RESULTS
) -> DataFrame:
    """Cluster drivers by standardised career statistics; tier 1 scores the most points per result.

    Keeps the best of several seeded runs. The initial centroids depend on partitioning and row
    order, so profiles are partitioned and sorted by feature values to make reruns deterministic.
    """
    aggregations = (F.expr(f"{sql} AS {name}") for name, sql in FEATURES.items())
    career_stats = results.groupBy("driver_id").agg(
        F.count("*").alias("results"), *aggregations
    )
    profiles = checkpoint_reliably(
        career_stats.filter(F.col("results") >= min_results).drop("results")
    )
    feature_stats = profiles.selectExpr(
        "count(*) AS drivers",
        *(
            f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0)) AS {x}"
            for x in FEATURES
        ),
    ).first()
    if not feature_stats.drivers:
        return profiles.withColumn("tier", F.lit(1))
    features = _standardise_features(feature_stats)
    distinct_profiles = checkpoint_reliably(
        profiles.groupBy(*FEATURES)
        .agg(F.count("*").alias("weight"))
        .repartition(1 + feature_stats.drivers // _PROFILES_PER_TASK, *FEATURES)
        .sortWithinPartitions(*FEATURES)
        .select(features.alias("features"), "weight")
    )
    fit_jobs = (
        partial(_fit_kmeans, distinct_profiles, tiers, seed)
        for seed in range(_KMEANS_RUNS)
    )
    _, model = min(
        run_concurrently(results.sparkSession, fit_jobs),
        key=lambda fit_result: fit_result[0],
    )
    clustered = model.transform(profiles.withColumn("features", features))
    cluster_means = (
        clustered.groupBy("prediction")
        .agg(F.avg("avg_points").alias("points"))
        .collect()
    )
    ranked_clusters = [
        row.prediction
        for row in sorted(cluster_means, key=lambda row: (-row.points, row[0]))
    ]
    tier = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int")
    return clustered.select(*profiles.columns, tier.alias("tier"))


def _standardise_features(feature_stats: Row) -> Column:
    """Scale each feature to zero mean and unit variance; constant features become 0."""
    scaled = []
    for name in FEATURES:
        mean, stddev = feature_stats[name]
        scaled.append((F.col(name) - mean) / stddev if stddev else F.lit(0.0))
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(
    points: DataFrame, tiers: int, seed: int
) -> tuple[tuple[int, float], KMeansModel]:
    """Fit k-means and return its sort key (empty cluster count, squared error) and the model."""
    # The block solver fails when there are fewer distinct points than tiers.
    kmeans = KMeans(k=tiers, seed=seed, initSteps=tiers, maxIter=100, solver="row")
    model = kmeans.setWeightCol("weight").fit(points)
    num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
    return (tiers - num_non_empty, float(f"{model.summary.trainingCost:.9g}")), model
