"""Linear models, trained by MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from stationflow.sources.scratch import materialize

# Just enough L2 regularisation to keep the fit stable with constant or collinear features.
_RIDGE_PENALTY = 1e-4


def fit_linear_regression(
    df: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Fit least squares in one pass and return the prediction column, or 0 if ``df`` is empty."""
    train_df = df.select(
        _assemble_features(feature_cols), label.cast("double").alias("label")
    )
    if train_df.isEmpty():
        return lit(0.0)
    return _linear_predictor(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df),
        feature_cols,
    )


def fit_logistic_regression(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on a boolean label and return the positive-class probability.

    Identical rows are pre-aggregated into counts. With coarsely binned features, the optimiser then
    iterates over a small weighted table, regardless of the input size.
    """
    weighted_df = materialize(df.groupBy(*feature_cols, label_col).count())
    classes = [value for (value,) in weighted_df.select(label_col).distinct().collect()]
    if len(classes) < 2:
        return lit(float(any(classes)))
    label = col(label_col).cast("double").alias("label")
    estimator = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, maxIter=25, tol=1e-4
    )
    model = estimator.fit(
        weighted_df.select(_assemble_features(feature_cols), label, "count")
    )
    return 1 / (1 + exp(-_linear_predictor(model, feature_cols)))


def _assemble_features(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(array(*feature_cols).cast("array<double>")).alias("features")


def _linear_predictor(model, feature_cols: Sequence[str]) -> Column:
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, lit(float(model.intercept)))
