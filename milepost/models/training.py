"""Helpers for time-based train/test splits, model fitting and scoring."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, zeroifnull

from milepost.functions.times import HOUR
from milepost.sources.scratch import materialize

# Train/test cutoff for recorded data: models train on earlier rows and score the rest.
TRAIN_BEFORE = 3 * HOUR

# Just enough ridge penalty to keep a fit defined when features are constant or collinear.
_REG_PARAM = 1e-3


def split_train_test(
    dataset: DataFrame,
    passthrough_cols: list[str],
    features: Mapping[str, Column],
    is_training: Column,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the features once and return the training and test sets.

    Both contain ``passthrough_cols`` and a ``features`` vector with nulls replaced by 0.
    """
    feature_cols = [
        zeroifnull(value.cast("double")).alias(name) for name, value in features.items()
    ]
    materialized = materialize(
        dataset.select(*passthrough_cols, *feature_cols), "cases"
    )
    vectors = materialized.select(
        *passthrough_cols, array_to_vector(array(*features)).alias("features")
    )
    return vectors.filter(is_training), vectors.filter(~is_training)


def predict_linear(
    train_df: DataFrame, test_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit a linear regression on ``train_df`` and add ``prediction`` to ``test_df``."""
    constant = _get_constant_label(train_df, label_col)
    if constant is not None:
        return test_df.withColumn("prediction", lit(constant))
    estimator = LinearRegression(
        labelCol=label_col, regParam=_REG_PARAM, solver="normal"
    )
    return estimator.fit(train_df).transform(test_df)


def predict_probability(
    train_df: DataFrame, test_df: DataFrame, label_col: str
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add ``prediction`` to ``test_df``.

    The prediction is the probability that the boolean ``label_col`` is true.
    """
    constant = _get_constant_label(train_df, label_col)
    if constant is not None:
        return test_df.withColumn("prediction", lit(constant))
    labelled = train_df.withColumn("label", col(label_col).cast("double"))
    model = LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-4).fit(labelled)
    return model.transform(test_df).withColumn(
        "prediction", vector_to_array("probability")[1]
    )


def _get_constant_label(train_df: DataFrame, label_col: str) -> float | None:
    """Return the label if it is constant, 0 if there are no labels, or None if it varies."""
    label = col(label_col).cast("double")
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    return (min_label or 0.0) if min_label == max_label else None
