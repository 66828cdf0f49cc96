"""Tests for per-series effects, using noisy panels with injected weekly seasonality and one-off events."""

import random
from dataclasses import replace

import pytest

from panelworks import WindowShape
from panelworks.forecasting.effects import fit_effects, series_effects
from panelworks.forecasting.model import QuantileForecaster
from panelworks.forecasting.prediction import predict_quantiles
from panelworks.forecasting.segments import training_segments
from panelworks.forecasting.settings import ForecastSettings
from panelworks.forecasting.training import MEDIAN_PLACE, fit_quantile_forecaster
from tests.compare import assert_same_rows
from tests.test_forecaster import SCHEMA, SPEC

# A three-day history cannot capture weekly seasonality, so forecasts can only get it from per-series effects.
SETTINGS = ForecastSettings(
    shape=WindowShape(history=72, horizon=24), max_rounds=3, effect_turns=2
)
WEEK, LAST = 168, 8 * 168
HOURLY_EFFECTS = {
    "market": dict.fromkeys(range(10, 14), 20),
    "closed": dict.fromkeys(range(11, 13), -20),
}


@pytest.fixture(scope="module")
def panel(spark):
    rng, rows = random.Random(0), []
    for name in (*HOURLY_EFFECTS, "festival", *(f"plain{i}" for i in range(12))):
        for step in range(LAST + 1):
            spike = 60 * (name == "festival" and 500 <= step < 510)
            rows.append(
                (
                    name,
                    step,
                    rng.gauss(100, 2)
                    + HOURLY_EFFECTS.get(name, {}).get(step % WEEK, 0)
                    + spike,
                )
            )
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def model(panel):
    return fit_quantile_forecaster(panel, SPEC, SETTINGS)


def predict_medians(model, panel):
    return {
        (row["shop id"], row.step % WEEK): row.q50
        for row in predict_quantiles(model, panel, LAST).collect()
    }


def test_seasonality_is_learned_per_series(model, panel):
    medians = predict_medians(model, panel)
    assert medians == pytest.approx(
        {key: 100 + HOURLY_EFFECTS.get(key[0], {}).get(key[1], 0) for key in medians},
        abs=4,
    )
    baseline = predict_medians(
        fit_quantile_forecaster(panel, SPEC, replace(SETTINGS, effect_turns=0)), panel
    )
    assert baseline["market", 12] < 105 and baseline["closed", 12] > 95


def test_effects_ignore_noise_and_one_off_events(model):
    effects = {
        (row["shop id"], row.slot): row.effect
        for row in series_effects(model).collect()
    }
    assert {name for name, _ in effects} == set(HOURLY_EFFECTS)
    expected = {
        (name, slot): size
        for name, profile in HOURLY_EFFECTS.items()
        for slot, size in profile.items()
    }
    assert {
        key: effect for key, effect in effects.items() if abs(effect) > 6
    } == pytest.approx(expected, abs=4)


def test_unseen_series_falls_back_to_global_model(model, panel):
    unseen_df = panel.filter("`shop id` = 'market'").selectExpr(
        "'twin' AS `shop id`", "step", "sold"
    )
    global_model = replace(model, scales=model.scales.limit(0))
    predictions = predict_quantiles(model, unseen_df, LAST).collect()
    assert all(row.code == 0 and abs(row.q50 - 100) < 5 for row in predictions)
    assert_same_rows(predict_quantiles(global_model, unseen_df, LAST), predictions)


def test_effects_are_saved_with_the_model(spark, model, panel, tmp_path):
    model.save(str(tmp_path))
    assert predict_medians(
        QuantileForecaster.load(spark, str(tmp_path)), panel
    ) == pytest.approx(predict_medians(model, panel))


def test_effects_are_stable_across_segment_lengths(model, panel):
    scaled_df = panel.join(model.scales.drop("effects"), "shop id")
    cutoff = model.encoder.last_step
    segmentations = (
        training_segments(scaled_df, SPEC, SETTINGS, cutoff, 3, length)
        for length in (2048, 100)
    )
    unsplit, split = (
        fit_effects(segments, model.encoder, model.weights[:, MEDIAN_PLACE])
        for segments in segmentations
    )
    assert_same_rows(split, unsplit, tolerance=0.1)
