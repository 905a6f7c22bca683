"""Model evaluation metrics for held-out data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, greatest, lit, log

# Scores are bucketed on a log scale, with this many buckets per unit of ln(score).
_SCORE_STEPS = 200
_MIN_SCORE = 1e-12


@dataclass(frozen=True)
class Estimates:
    """Predictions, with the mean absolute error (MAE) of the model and a baseline on the test set."""

    rows: DataFrame
    test_rows: int
    model_error: float | None
    baseline_error: float | None

    def describe(self) -> str:
        if not self.test_rows:
            return "no rows to test on"
        return (
            f"mean absolute error {self.model_error:.2f} against {self.baseline_error:.2f} "
            f"on {self.test_rows} test rows"
        )


def evaluate(
    df: DataFrame, actual: Column, prediction: Column, baseline: Column
) -> Estimates:
    """Compute the model and baseline MAE over the rows where ``actual`` is not null."""
    errors = (avg(F.abs(estimate - actual)) for estimate in (prediction, baseline))
    return Estimates(df, *df.agg(count(actual), *errors).first())


def ranking_quality(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the approximate ROC AUC, or None unless both classes are present.

    Scores are grouped into buckets about 0.5% wide and count as tied within a bucket, so at most a
    few thousand rows are collected to the driver.
    """
    bucket = floor(log(greatest(score_col, lit(_MIN_SCORE))) * _SCORE_STEPS)
    histogram = (
        df.groupBy(bucket).agg(count_if(label_col), count_if(~col(label_col))).collect()
    )
    u_statistic = total_pos = total_neg = 0
    for _, positives, negatives in sorted(histogram):
        u_statistic += positives * (total_neg + negatives / 2)
        total_pos += positives
        total_neg += negatives
    return u_statistic / (total_pos * total_neg) if total_pos and total_neg else None
