"""Shared forecasting helpers: a time-based train/test split and linear model fitting."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from bellgap.functions.prices import finite_or_null
from bellgap.sources.locations import materialize

# Default start of the test period. Models are trained only on earlier dates.
TEST_START_DATE = date(2024, 12, 10)

# Task completion order adds floating-point noise to a fit. Round scores to keep them reproducible.
SCORE_DECIMALS = 6


def build_feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble features into an array, imputing null or non-finite values with the neutral 0."""
    imputed = (
        coalesce(finite_or_null(value.cast("double")), lit(0.0))
        for value in features.values()
    )
    return array(*imputed).alias("features")


def train_test_split_by_date(
    examples_df: DataFrame, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """Materialize and vectorize the examples, then split them. `test_from` starts the test set."""
    vectorized_df = materialize(examples_df).withColumn(
        "features", array_to_vector("features")
    )
    is_training = col("trade_date") < test_from
    return vectorized_df.filter(is_training), vectorized_df.filter(~is_training)


def fit_with_prior(
    estimator: Estimator,
    train_df: DataFrame,
    num_features: int,
    prior_labels: Sequence[float],
) -> Model:
    """Fit with additive smoothing: one all-zero pseudo-observation for each of `prior_labels`.

    The prior is negligible next to real data, and keeps the fit well-defined when the training set
    is empty or has only one distinct label.
    """
    prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(lit([0.0] * num_features)).alias("features"),
        explode(lit(list(prior_labels))).alias("label"),
    )
    return estimator.fit(train_df.select("features", "label").unionByName(prior_df))
