"""Test statistical fits against Python reference implementations and ML models on held-out data."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from statistics import fmean, pstdev, pvariance

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, when

from stationflow.models import zones
from stationflow.models.baseline import clipped_monthly_baseline
from stationflow.models.missing_lows import estimate_missing_lows
from stationflow.models.next_day import predict_next_day_high
from stationflow.models.quality import predict_quality_failures
from stationflow.queries import models
from stationflow.queries.common import DAY_HIGHS_SQL
from stationflow.sources.dataset import Dataset
from stationflow.tables import DAILY_WEATHER, STAGED_READINGS, STATIONS
from tests import build
from tests.build import collect_sorted_rows
from tests.compare import assert_matches_sql, run_sql

TEST_START_DATE = date(2010, 1, 1)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "patchy_dir", "awkward_dir", "empty_dir"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_highs(data_dir: str) -> pd.DataFrame:
    sql = f"""
        SELECT station_id, state, tmax, year(obs_date) AS year, month(obs_date) AS month,
            dayofyear(obs_date) AS day
        FROM ({DAY_HIGHS_SQL}) LEFT JOIN stations USING (station_id)
    """
    return run_sql(sql, data_dir).to_pandas()


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-7)
            if isinstance(value, float)
            else value
        )

    assert actual == [tuple(map(approx_if_float, row)) for row in sorted(expected)]


def sigma_clip(highs: list[int]) -> tuple:
    values, iterations = [Fraction(high) for high in highs], 0
    while True:
        mean, squared_threshold = sum(values) / len(values), 9 * pvariance(values)
        inliers = [high for high in values if (high - mean) ** 2 <= squared_threshold]
        if inliers == values:
            return (
                len(highs),
                len(values),
                iterations,
                float(mean / 10),
                pstdev(values) / 10,
            )
        values, iterations = inliers, iterations + 1


@parametrize_datasets
def test_clipped_baseline(spark, data_dir):
    groups = load_highs(data_dir).groupby(["station_id", "month"])["tmax"]
    expected = [(*key, *sigma_clip(highs.tolist())) for key, highs in groups]
    assert_close(
        collect_sorted_rows(models.clipped_monthly_baseline(spark, data_dir)), expected
    )


def test_sigma_clipping_keeps_boundary_values_and_iterates_to_convergence(spark):
    groups = {
        "alone": [7],
        "limit": [1] * 9 + [72],
        "stairs": [0] * 20 + [1, 10, 100, 1000, 10_000, 99_999],
    }
    rows = [
        {"station_id": name, "obs_date": date(2010, 1, day), "tmax": high}
        for name, highs in groups.items()
        for day, high in enumerate(highs, start=1)
    ]
    result = collect_sorted_rows(
        clipped_monthly_baseline(build.make_daily_df(spark, *rows))
    )
    assert [row[2:5] for row in result] == [(1, 1, 0), (10, 10, 0), (26, 20, 6)]
    assert_close(
        result, [(name, 1, *sigma_clip(highs)) for name, highs in groups.items()]
    )


@parametrize_datasets
def test_seasonal_curves(spark, data_dir):
    expected = []
    for station_id, days in load_highs(data_dir).groupby("station_id"):
        if days["month"].nunique() == 12:
            angle = 2 * np.pi * days["day"] / 365.25
            design_matrix = np.column_stack(
                [np.ones(len(days)), np.cos(angle), np.sin(angle)]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, days["tmax"] / 10)
            expected.append(
                (station_id, len(days), *coefficients, np.sqrt(rss / len(days)))
            )
    assert_close(
        collect_sorted_rows(models.seasonal_curve_fit(spark, data_dir)), expected
    )


@parametrize_datasets
def test_state_year_index(spark, data_dir):
    means_by_state = defaultdict(dict)
    for (state, *key), highs in load_highs(data_dir).groupby(
        ["state", "station_id", "year"]
    )["tmax"]:
        if state and len(highs) >= 300:
            means_by_state[state][tuple(key)] = highs.mean() / 10
    expected = []
    for state, means in means_by_state.items():
        values = pd.Series(means).unstack()
        year_effects = pd.Series(0.0, values.columns)
        for _ in range(10):
            station_offsets = (values - year_effects).mean(axis="columns")
            year_effects = values.sub(station_offsets, axis="index").mean()
        for year, column in values.items():
            adjusted = year_effects[year] + station_offsets.mean()
            expected.append((state, year, column.count(), column.mean(), adjusted))
    assert_close(
        collect_sorted_rows(models.state_year_index(spark, data_dir)), expected
    )


@pytest.mark.parametrize("data_dir", ["medium_dir", "patchy_dir"], indirect=True)
def test_zone_clustering_converges_with_correct_centroids(spark, data_dir):
    profiles = (
        load_highs(data_dir).pivot_table("tmax", "station_id", "month").dropna() / 10
    )
    result = zones.climate_zones(Dataset(spark, data_dir).read(DAILY_WEATHER))
    assignments = result.stations.toPandas().set_index("station_id").sort_index()
    assert assignments.index.equals(profiles.index)
    assert assignments["zone"].unique().tolist() == [1, 2, 3, 4, 5]

    centroids = profiles.groupby(assignments["zone"]).mean().to_numpy()
    costs = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_costs = costs[np.arange(len(assignments)), assignments["zone"] - 1]
    np.testing.assert_allclose(list(result.mean_profiles.values()), centroids)
    np.testing.assert_allclose(
        assignments["distance_c"] ** 2, assigned_costs, atol=1e-9
    )
    np.testing.assert_allclose(
        assignments["annual_high_c"], profiles.mean(axis="columns")
    )
    assert costs.min(axis=1).sum() >= 0.999 * assigned_costs.sum()


def make_flat_profiles_df(spark, levels):
    rows = (
        {"station_id": f"S{index:02d}", "obs_date": date(2010, month, 1), "tmax": level}
        for index, level in enumerate(levels)
        for month in range(1, 13)
    )
    return build.make_daily_df(spark, *rows, {"station_id": "JANUARY ONLY", "tmax": 5})


@pytest.mark.parametrize(
    ("levels", "expected"),
    [([], []), ([1] * 7, [1] * 7), ([3, 1, 3, 2, 1, 1, 3], [1, 2, 1, 3, 2, 2, 1])],
)
def test_zone_count_does_not_exceed_distinct_profiles(spark, levels, expected):
    assignments = zones.climate_zones(make_flat_profiles_df(spark, levels)).stations
    assert [
        zone for _, zone in collect_sorted_rows(assignments, "station_id", "zone")
    ] == expected


def test_zone_clustering_recovers_from_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda _: [np.zeros(12)])
    levels = [0, 1, 100, 101, 200, 201, 300, 301, 900, 901]
    assignments = zones.climate_zones(make_flat_profiles_df(spark, levels)).stations
    assert set(collect_sorted_rows(assignments, "zone")) == {
        (zone,) for zone in range(1, 6)
    }


@parametrize_datasets
def test_predicts_high_for_every_day_following_an_observed_high(spark, data_dir):
    predictions = models.predict_next_day_high(spark, data_dir)
    assert_matches_sql(
        predictions.drop("predicted_c"), models.DAYS_TO_PREDICT_SQL, data_dir
    )
    assert np.isfinite(predictions.toArrow()["predicted_c"]).all()


def test_predicted_highs_beat_persistence_baseline_without_lookahead(spark, medium_dir):
    daily = Dataset(spark, medium_dir).read(DAILY_WEATHER)
    result = predict_next_day_high(daily, TEST_START_DATE)
    errors = [abs(row.predicted_c - row.actual_c) for row in result.rows.collect()]
    assert result.model_error == pytest.approx(fmean(errors))
    assert result.model_error < 0.95 * result.baseline_error

    cutoff_date = TEST_START_DATE + timedelta(100)
    tmax_offset = when(col("obs_date") >= cutoff_date, 70).otherwise(0)
    perturbed = daily.withColumn("tmax", col("tmax") + tmax_offset)
    before, after = (
        collect_sorted_rows(
            df.where(col("obs_date") <= cutoff_date),
            "station_id",
            "obs_date",
            "predicted_c",
        )
        for df in (result.rows, predict_next_day_high(perturbed, TEST_START_DATE).rows)
    )
    np.testing.assert_allclose(
        [row[2] for row in after], [row[2] for row in before], atol=1e-9
    )


@parametrize_datasets
def test_estimates_low_for_every_row_outside_training_set(spark, data_dir):
    estimates = models.estimate_missing_lows(spark, data_dir)
    assert_matches_sql(
        estimates.drop("estimated_tmin"), models.ROWS_TO_ESTIMATE_SQL, data_dir
    )
    assert all(-np.inf < row.estimated_tmin <= row.tmax for row in estimates.collect())


def test_estimated_lows_beat_fixed_range_baseline_without_target_leakage(
    spark, medium_dir
):
    dataset = Dataset(spark, medium_dir)
    days = [date(2000, 6, 1), date(2010, 6, 1)]
    missing_tmin_rows = [
        {"daily_id": -index, "station_id": "USC90000001", "obs_date": day, "tmax": 250}
        for index, day in enumerate(days, start=1)
    ]
    daily = dataset.read(DAILY_WEATHER).union(
        build.make_daily_df(spark, *missing_tmin_rows)
    )
    result = estimate_missing_lows(daily, dataset.read(STATIONS), TEST_START_DATE)
    assert result.test_rows > 1000
    assert result.model_error < 0.7 * result.baseline_error

    for day in days:
        is_target = (col("station_id") == "USC90000001") & (col("obs_date") == day)
        assert not daily.where(is_target & col("tmin").isNotNull()).isEmpty()
        perturbed = daily.withColumn(
            "tmin", col("tmin") - when(is_target, 90).otherwise(0)
        )
        perturbed_result = estimate_missing_lows(
            perturbed, dataset.read(STATIONS), TEST_START_DATE
        )
        before, after = (
            collect_sorted_rows(run.rows.where(is_target), "daily_id", "estimated_tmin")
            for run in (result, perturbed_result)
        )
        assert_close(after, before)


@parametrize_datasets
def test_scores_every_reading_in_test_period(spark, data_dir):
    scored = models.predict_quality_failures(spark, data_dir)
    assert_matches_sql(scored.drop("score"), models.READINGS_TO_SCORE_SQL, data_dir)
    assert all(0 <= score <= 1 for (score,) in collect_sorted_rows(scored, "score"))


def test_quality_model_has_high_auc_without_label_leakage(spark, medium_dir):
    readings = Dataset(spark, medium_dir).read(STAGED_READINGS)
    test_start_date = date(2011, 1, 1)
    result = predict_quality_failures(readings, test_start_date)
    scored = result.rows.toPandas()
    num_failed = scored["failed"].sum()
    u_statistic = (
        scored["score"].rank()[scored["failed"]].sum()
        - num_failed * (num_failed + 1) / 2
    )
    assert result.ranking_quality == pytest.approx(
        u_statistic / num_failed / (len(scored) - num_failed), abs=0.01
    )
    assert result.ranking_quality > 0.9

    masked_readings = readings.withColumn(
        "qflag", when(col("obs_date") < test_start_date, col("qflag"))
    )
    masked_result = predict_quality_failures(masked_readings, test_start_date)
    assert masked_result.ranking_quality is None
    assert_close(
        collect_sorted_rows(masked_result.rows, "seq", "score"),
        collect_sorted_rows(result.rows, "seq", "score"),
    )
