"""Tests that training only runs a gradient pass over all windows when it will apply the update."""

from dataclasses import replace

import numpy as np
import pytest

from panelworks.forecasting import training
from panelworks.forecasting.training import fit_quantile_forecaster
from panelworks.forecasting.training_set import TrainingSet
from tests.test_forecaster import SCHEMA, SETTINGS, SPEC, make_shop_series

FAST_SETTINGS = replace(SETTINGS, effect_turns=0, calibration_origins=0)


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(
        [row for size in range(1, 9) for row in make_shop_series(f"s{size}", size)],
        SCHEMA,
    ).coalesce(1)


@pytest.fixture
def slopes(monkeypatch):
    """Capture the name of every gradient computed during a test."""
    names, original_total = [], TrainingSet.total

    def spy_total(*args):
        sums = original_total(*args)
        names.extend(name for name in sums if name.startswith("slope"))
        return sums

    monkeypatch.setattr(TrainingSet, "total", spy_total)
    return names


def test_early_stopping_skips_gradient_in_last_round(panel, slopes):
    model = fit_quantile_forecaster(
        panel, SPEC, FAST_SETTINGS, stop=lambda log: len(log) == 2
    )
    assert len(model.log) == 2 and len(slopes) == 1


def test_scoring_before_gradient_pass_does_not_change_weights(
    panel, slopes, monkeypatch
):
    early_stop_settings = replace(FAST_SETTINGS, patience=1, max_rounds=45)
    model = fit_quantile_forecaster(panel, SPEC, early_stop_settings)
    assert 1 < len(slopes) == len(model.log) - 1
    monkeypatch.setattr(training._FitState, "may_end", lambda fit, stop: False)
    single_pass_model = fit_quantile_forecaster(panel, SPEC, early_stop_settings)
    assert single_pass_model.log == model.log
    np.testing.assert_array_equal(single_pass_model.weights, model.weights)
