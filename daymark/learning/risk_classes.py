"""Risk classes: k-means clusters of instruments by volatility and market exposure."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.model import INSTRUMENT_KEY
from daymark.storage.scratch import materialize

_FEATURES = ("volatility", "beta")


def assign_risk_classes(
    exposure: DataFrame, k: int = 5, max_attempts: int = 20
) -> DataFrame:
    """Assign each instrument a ``cluster_id`` by clustering on standardized volatility and beta.

    K-means can converge to a poor local optimum. A fit is accepted only if it has no empty clusters and its cost
    is no higher than that of simple volatility quantile bands; otherwise other seeds are tried and the best is kept.
    """
    profiles = materialize(
        exposure.select(*INSTRUMENT_KEY, *_FEATURES).fillna({"beta": 0.0}),
        "risk-profiles",
    )
    summary = profiles.agg(
        F.count_distinct(*_FEATURES).alias("different"),
        F.percentile_approx("volatility", [band / k for band in range(1, k)]).alias(
            "band_limits"
        ),
        *(_mean_and_spread(feature) for feature in _FEATURES),
    ).first()
    if summary.different <= 1:
        return profiles.withColumn("cluster_id", F.lit(0))

    z_scores = [
        (F.col(feature) - summary[feature].mean) / summary[feature].spread
        for feature in _FEATURES
    ]
    points = profiles.withColumn("features", array_to_vector(F.array(*z_scores)))
    band = sum(
        (F.col("volatility") > limit).cast("int") for limit in summary.band_limits
    )
    sum_of_squares = (F.count("*") * sum(map(F.var_pop, z_scores))).alias("scatter")
    baseline_cost = (
        profiles.groupBy(band).agg(sum_of_squares).agg(F.sum("scatter")).first()[0]
    )

    fits = []
    for seed in range(max_attempts):
        model = KMeans(
            k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
        ).fit(points)
        empty_clusters = min(k, summary.different) - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        fits.append((empty_clusters, model.summary.trainingCost, seed, model))
        if not empty_clusters and model.summary.trainingCost <= baseline_cost + 1e-9:
            break
    return min(fits)[-1].transform(points).drop("features")


def class_centroids(clustered: DataFrame) -> DataFrame:
    """Return the size and feature means of each cluster, in the original units."""
    means = (F.avg(feature).alias(feature) for feature in _FEATURES)
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("instruments"), *means
    )


def _mean_and_spread(feature: str) -> Column:
    # Use an infinite standard deviation for a constant feature so that its z-score is 0.
    stddev = F.when(F.min(feature) < F.max(feature), F.stddev_samp(feature)).otherwise(
        float("inf")
    )
    return F.struct(F.avg(feature).alias("mean"), stddev.alias("spread")).alias(feature)
