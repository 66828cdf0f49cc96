"""Tests for the quantile forecaster on small synthetic panels."""

import json
import math
import random
from dataclasses import replace

import numpy as np
import pytest

from panelworks import PanelSpec, WindowShape
from panelworks.forecasting.importance import feature_importance
from panelworks.forecasting.inputs import Encoder, calendar_fractions, median_of_present
from panelworks.forecasting.model import QuantileForecaster
from panelworks.forecasting.prediction import (
    forecast_at_origin,
    forecast_future,
    forecast_unseen_series,
    predict_point,
    predict_quantiles,
)
from panelworks.forecasting.segments import sum_over_windows, training_segments
from panelworks.forecasting.settings import ForecastSettings
from panelworks.forecasting.training import fit_quantile_forecaster, fit_variants
from panelworks.forecasting.tuning import load_best_settings, run_grid_search
from panelworks.functions.quantiles import QUANTILES
from panelworks.functions.times import hour_step, step_of, step_time
from panelworks.operators.gaps import resample_mean
from panelworks.operators.metrics import quantile_loss
from tests.builders import daily_cycle_value, hour
from tests.compare import assert_same_rows

SPEC = PanelSpec(("shop id",), "sold")
SCHEMA = "`shop id` string, step bigint, sold double"
SETTINGS = ForecastSettings(
    shape=WindowShape(history=12, horizon=6, min_history=8, min_horizon=1),
    season=4,
    max_rounds=5,
)
SEASONAL_PATTERN = (10.0, 30.0, 20.0, 5.0)
LAST_STEP = 99
SCALING_EXPRS = ("*", "15D AS center", "4D AS scale")


def make_shop_series(shop_id, scale, steps=range(-20, LAST_STEP + 1)):
    rng = random.Random(shop_id)
    return [
        (shop_id, step, scale * SEASONAL_PATTERN[step % 4] * rng.gauss(1, 0.05))
        for step in steps
    ]


@pytest.fixture(scope="module")
def panel(spark):
    rows = [row for i in range(80) for row in make_shop_series(f"s{i}", 1 + i)]
    edge_cases = [("flat", step, 3.0) for step in range(LAST_STEP + 1)]
    edge_cases += [("holes", 1, None), ("holes", 2, math.nan), ("holes", 3, 1.0)]
    return spark.createDataFrame(
        rows + edge_cases + make_shop_series("gappy", 2, range(0, LAST_STEP + 1, 3)),
        SCHEMA,
    ).cache()


@pytest.fixture(scope="module")
def model(panel):
    return fit_quantile_forecaster(panel, SPEC, SETTINGS, LAST_STEP - 6)


def test_holdout_coverage_matches_quantile_levels(model, panel):
    scores = quantile_loss(forecast_at_origin(model, panel, LAST_STEP - 6)).collect()
    assert {row.quantile: row.coverage for row in scores} == pytest.approx(
        QUANTILES, abs=0.07
    )


def test_forecasts_unseen_series_at_their_own_scale(spark, model):
    rows = (
        make_shop_series("s1", 2)
        + make_shop_series("huge", 1e6)
        + make_shop_series("no history", 5, range(LAST_STEP - 5, LAST_STEP + 1))
    )
    result = forecast_unseen_series(
        model, spark.createDataFrame(rows, SCHEMA), LAST_STEP - 6
    ).collect()
    assert {(row["shop id"], row.seen, row.history_steps) for row in result} == {
        ("huge", False, 12),
        ("no history", False, 0),
    }
    assert all(
        math.isfinite(row.q02) and 0 <= row.q02 <= row.q50 < row.q98 for row in result
    )
    assert all(
        row.q50 == pytest.approx(row.actual, rel=0.2)
        for row in result
        if row["shop id"] == "huge"
    )


def test_future_forecast_includes_only_active_series_with_enough_history(spark, model):
    panel_df = spark.createDataFrame(
        make_shop_series("s1", 2)
        + make_shop_series("ended", 2, range(LAST_STEP))
        + make_shop_series("young", 2, range(LAST_STEP - 6, LAST_STEP + 1)),
        SCHEMA,
    )
    forecast_df = forecast_future(model, panel_df)
    assert_same_rows(
        forecast_df.select("shop id", "step"),
        [("s1", LAST_STEP + horizon) for horizon in range(1, 7)],
    )
    medians_df = predict_point(model, panel_df.filter("`shop id` = 's1'"), LAST_STEP)
    assert_same_rows(
        medians_df, forecast_df.select("shop id", "step", "horizon", "q50")
    )


def test_multi_origin_predictions_match_single_origin_predictions(model, panel):
    origins = [-15, 0, 17, 18, 60, LAST_STEP]
    subset_df = panel.filter("`shop id` IN ('s1', 'gappy', 'holes')")
    expected = [
        row
        for origin in origins
        for row in predict_quantiles(model, subset_df, origin).collect()
    ]
    assert_same_rows(
        predict_quantiles(model, subset_df, *origins), expected, tolerance=1e-6
    )


def test_loaded_model_produces_identical_forecasts(spark, model, panel, tmp_path):
    model.save(str(tmp_path))
    loaded = QuantileForecaster.load(spark, str(tmp_path))
    assert (loaded.spec, loaded.encoder, loaded.log) == (
        model.spec,
        model.encoder,
        model.log,
    )
    assert_same_rows(
        predict_quantiles(loaded, panel, 50), predict_quantiles(model, panel, 50)
    )


def test_aggregates_each_window_once_regardless_of_segmentation_and_partitioning(spark):
    rows = make_shop_series("a", 1) + make_shop_series(
        "b", 3, range(0, LAST_STEP + 1, 3)
    )
    panel_df = spark.createDataFrame(rows, SCHEMA).selectExpr(*SCALING_EXPRS)
    cutoff = LAST_STEP - 6
    origins = [(shop_id, step) for shop_id, step, _ in rows if step < cutoff] + [
        ("a", cutoff),
        ("b", cutoff),
    ]
    expected_total = sum(
        value
        for shop_id, origin in origins
        for other_id, step, value in rows
        if other_id == shop_id and -12 < step - origin <= 6
    )

    def count_and_sum(windows):
        values = (
            np.hstack([windows.history, windows.future]) * windows.scale
            + windows.center
        )
        yield "sums", np.array([len(values), np.nansum(values)])

    for segment_length, num_tasks in ((2048, 1), (7, 9)):
        segments_df = training_segments(
            panel_df, SPEC, SETTINGS, cutoff, num_tasks, segment_length
        )
        sums = sum_over_windows(
            segments_df,
            num_tasks,
            Encoder(SETTINGS, "hour", 0, cutoff),
            count_and_sum,
            fan_in=2,
        )
        assert sums["sums"] == pytest.approx([len(origins), expected_total], rel=1e-6)


def test_window_sampling_is_deterministic_and_matches_fraction(panel):
    def sample_origins(num_tasks, **overrides):
        segments_df = training_segments(
            panel.selectExpr(*SCALING_EXPRS),
            SPEC,
            replace(SETTINGS, **overrides),
            LAST_STEP,
            num_tasks,
        )
        return set(segments_df.selectExpr("`shop id`", "explode(origins)").collect())

    half_sample = sample_origins(1, window_fraction=0.5)
    assert (
        half_sample
        == sample_origins(5, window_fraction=0.5)
        != sample_origins(1, window_fraction=0.5, seed=1)
    )
    assert len(half_sample) / len(sample_origins(1)) == pytest.approx(0.5, abs=0.03)


def test_jointly_trained_variants_match_individually_trained_models(
    spark, model, panel, tmp_path
):
    variants = fit_variants(
        panel, SPEC, SETTINGS, [{"ridge": 5.0, "max_rounds": 2}, {}], LAST_STEP - 6
    )
    assert [len(variant.log) for variant in variants] == [2, 5]
    np.testing.assert_allclose(variants[1].weights, model.weights, atol=1e-5)
    path = str(tmp_path / "trials")
    trials_df = run_grid_search(
        panel, SPEC, path, LAST_STEP - 6, {"ridge": (0.001, 50.0)}, SETTINGS
    )
    (best_trial,) = trials_df.filter("is_best").collect()
    assert load_best_settings(spark, path, SETTINGS) == replace(
        SETTINGS, **json.loads(best_trial.params)
    )
    with pytest.raises(ValueError, match="season"):
        fit_variants(panel, SPEC, SETTINGS, [{"season": 2}])


def test_forecasts_next_day_from_raw_readings(spark):
    rows = [
        (sensor, hour(half_hour / 2), daily_cycle_value(half_hour // 2))
        for sensor in "ab"
        for half_hour in range(2 * 240)
    ]
    readings_df = spark.createDataFrame(
        rows, "sensor string, time timestamp_ntz, value double"
    )
    spec = PanelSpec(series=["sensor"], target="value")
    hourly_df = readings_df.withColumn("step", hour_step("time")).transform(
        resample_mean, spec
    )
    forecast_df = forecast_future(fit_quantile_forecaster(hourly_df, spec), hourly_df)
    expected = [
        (sensor, hour(offset), daily_cycle_value(offset))
        for sensor in "ab"
        for offset in range(240, 264)
    ]
    assert_same_rows(
        forecast_df.select("sensor", step_time("step"), "q50"), expected, tolerance=1e-4
    )


def test_early_stopping_is_enabled_by_default(panel):
    settings = ForecastSettings(shape=SETTINGS.shape, season=SETTINGS.season)
    training_log = fit_quantile_forecaster(panel, SPEC, settings).log
    assert (
        training_log[-1].stale_rounds == settings.patience
        and len(training_log) < settings.max_rounds
    )


def test_assigns_unique_codes_to_training_series_and_zero_to_unseen(spark, model):
    codes = sorted(model.scales.select("shop id", "code").collect())
    assert [row.code for row in codes] == list(range(1, 84))
    forecast_df = predict_quantiles(
        model,
        spark.createDataFrame(
            make_shop_series("flat", 1) + make_shop_series("new", 1), SCHEMA
        ),
        50,
        60,
    )
    expected = [
        (shop_id, origin, code)
        for shop_id, code in (("flat", 1), ("new", 0))
        for origin in (50, 60)
    ]
    assert_same_rows(
        forecast_df.select("shop id", "origin", "code").distinct(), expected
    )


def test_calendar_fractions_match_calendar_dates():
    fractions = calendar_fractions(
        np.array([step_of(hour(36)), step_of(hour(48))]), "hour"
    )
    assert fractions["hour"].tolist() == [0.5, 0] and fractions["day"].tolist() == [
        28.5 / 29,
        0,
    ]
    assert (
        fractions["day_of_week"] == pytest.approx([3.5 / 7, 4 / 7])
        and fractions["month"][1] == 2 / 12
    )


def test_injected_weekday_effect_dominates_known_covariate_importance(spark):
    rng, steps = random.Random(1), range(8 * 168)
    rows = [
        (
            f"s{i}",
            step_of(hour(step)),
            rng.gauss(100, 4) + 8 * (hour(step).weekday() == 1),
        )
        for i in range(12)
        for step in steps
    ]
    panel_df = spark.createDataFrame(rows, SCHEMA)
    fitted = fit_quantile_forecaster(
        panel_df, SPEC, ForecastSettings(shape=WindowShape(history=72, horizon=24))
    )
    importances = {
        row.input: row.share
        for row in feature_importance(
            fitted, panel_df, fitted.encoder.last_step
        ).collect()
    }
    del importances["sold"]
    assert importances.pop("day_of_week") > 3 * max(importances.values())


def test_median_skips_missing_values():
    values = np.array([[3, np.nan, 1, 2], [np.nan, 4, 1, np.nan], [np.nan] * 4])
    assert median_of_present(values).tolist() == [2, 2.5, 0]


@pytest.mark.parametrize(
    "changes",
    [
        {"season": 5},
        {"learning_rate": 0},
        {"max_rounds": 0},
        {"window_fraction": 2},
        {"lookback": 8},
    ],
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(ValueError):
        replace(SETTINGS, **changes)
