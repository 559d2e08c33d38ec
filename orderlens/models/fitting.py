"""Shared model helpers: the training cutoff and a regularised GLM that works with any amount of history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.measures import order_date_range
from orderlens.model import Tables
from orderlens.operators.frames import union_by_name
from orderlens.sources.scratch import materialize

L2_PENALTY = 1e-4


def cutoff_date(shop: Tables, holdout_days: int) -> date:
    """Return the last date of the training period. With no orders the date is arbitrary, so count back from today."""
    return (order_date_range(shop).first().last_day or date.today()) - timedelta(
        days=holdout_days
    )


def fit_logistic_regression(
    examples_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    exposure: Column | float = 1.0,
) -> Column:
    """Fit a logistic regression with odds proportional to ``exposure`` and return a probability strictly between 0 and 1."""
    log_odds = _fit_glm(
        examples_df,
        features,
        "binomial",
        label=label,
        offset=F.log(F.lit(exposure)),
        weight=F.lit(1),
    )
    return 1 / (1 + F.exp(-clamp(log_odds, -12, 12)))


def fit_poisson_regression(
    examples_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    exposure: Column,
    weight: Column,
) -> Column:
    """Fit a weighted Poisson regression and return the expected count, which is proportional to ``exposure``."""
    return F.exp(
        _fit_glm(
            examples_df,
            features,
            "poisson",
            label=label,
            offset=F.log(exposure),
            weight=weight,
        )
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _fit_glm(
    examples_df: DataFrame,
    features: Sequence[Column],
    family: str,
    **glm_columns: Column,
) -> Column:
    """Fit a GLM and return its linear predictor, including the offset, as a column expression so scoring needs no UDF."""
    features = [feature.cast("double") for feature in features]
    observed_df = examples_df.select(
        F.array(*features).alias("features"),
        *(column.cast("double").alias(name) for name, column in glm_columns.items()),
    )
    training_df = union_by_name(
        [
            observed_df,
            _build_pseudo_observations(examples_df.sparkSession, len(features)),
        ]
    )
    regression = GeneralizedLinearRegression(
        family=family, offsetCol="offset", weightCol="weight", regParam=L2_PENALTY
    )
    model = regression.fit(
        materialize(
            training_df.withColumn("features", array_to_vector("features")), "training"
        )
    )
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return sum(terms, glm_columns["offset"] + model.intercept)


def _build_pseudo_observations(spark: SparkSession, num_features: int) -> DataFrame:
    """Build pseudo-observations with labels 0 and 1 at the origin and at each feature's unit vector.

    They act as a prior that shrinks the coefficients towards zero. This keeps the fit unique and finite even with
    no training data or only one label value, and has little effect on a large training set.
    """
    one_hot = F.array(
        *((F.col("id") == index).cast("double") for index in range(num_features))
    )
    points_df = spark.range(0, num_features + 1, numPartitions=1).select(
        one_hot.alias("features")
    )
    return points_df.selectExpr(
        "features", "explode(array(0D, 1D)) AS label", "0D AS offset", "1D AS weight"
    )
