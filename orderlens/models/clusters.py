"""Customer segmentation using k-means clustering rather than fixed rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.customers.rfm import RFM_MEASURES, buyers
from orderlens.functions.draws import DEFAULT_SEED
from orderlens.functions.money import cast_decimals_to_double
from orderlens.model import Tables
from orderlens.operators.frames import run_concurrently
from orderlens.sources.scratch import materialize

# A run converges when no centroid moves by more than this many standard deviations. There is no other stopping criterion.
TOLERANCE = 0.01
UNLIMITED_ITERATIONS = 2**31 - 1


def rfm_clusters(
    shop: Tables, k: int = 5, restarts: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each buyer's RFM measures and k-means cluster, numbered from 1 by descending spend.

    The features are standardised recency, log frequency and log spend. K-means can converge to a poor local
    optimum, so several restarts run concurrently and the model with the lowest training cost is used.
    """
    rfm_df = cast_decimals_to_double(buyers(shop))
    features = _standardise_features(
        rfm_df,
        [
            F.col("recency_days"),
            F.log("frequency"),
            F.log1p(F.greatest("monetary", F.lit(0))),
        ],
    )
    centroids = sorted(
        _fit_centres(rfm_df, features, k, restarts, seed),
        key=lambda centroid: centroid[::-1],
        reverse=True,
    )
    distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_cluster = (
        F.array_position(distances, F.array_min(distances))
        if centroids
        else F.lit(1).cast("long")
    )
    return rfm_df.select(
        "customer_id", *RFM_MEASURES, nearest_cluster.alias("cluster_no")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    stats = df.agg(
        *(
            F.array(F.avg(col), F.stddev_pop(col), F.max(col) - F.min(col))
            for col in features
        )
    ).first()
    return [
        (col - mean) / stddev if value_range else F.lit(0.0)
        for col, (mean, stddev, value_range) in zip(features, stats)
    ]


def _fit_centres(
    df: DataFrame, features: list[Column], k: int, restarts: int, seed: int
) -> list[list[float]]:
    """Fit k-means on distinct points weighted by count, so that duplicates cannot dominate centroid initialisation."""
    counts_df = df.groupBy(F.array(*features).alias("point")).count()
    points_df = materialize(
        counts_df.select(array_to_vector("point").alias("features"), "count"), "points"
    )
    sample_rows = points_df.take(k + 1)
    if len(sample_rows) <= k:
        return [row.features.toArray().tolist() for row in sample_rows]

    def fit(restart: int) -> KMeansModel:
        return KMeans(
            k=k,
            weightCol="count",
            seed=seed + restart,
            maxIter=UNLIMITED_ITERATIONS,
            tol=TOLERANCE,
        ).fit(points_df)

    best_model = min(
        run_concurrently(df.sparkSession, fit, range(restarts)),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
