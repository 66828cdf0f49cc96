"""Tests for hyperparameter tuning studies on a small synthetic panel."""

import json
from dataclasses import replace

import pytest
from hypothesis import given, settings
from panelworks.forecasting.prediction import predict_quantiles
from panelworks.forecasting.training import fit_quantile_forecaster
from tests.compare import assert_same_rows
from tests.test_forecaster import SCHEMA, SETTINGS, SPEC, make_shop_series

FAST_SETTINGS = replace(SETTINGS, max_rounds=3, effect_turns=0)


@pytest.fixture(scope="module")
def panel(spark):
    rows = [row for i in range(20) for row in make_shop_series(f"s{i}", 1 + i)]
    rows = [
        (name, step, 0.0 if name == "s0" and step % 7 == 0 else sold)
        for name, step, sold in rows
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2).cache()


def test_forecast_depends_only_on_configured_history_window(panel):
    model = fit_quantile_forecaster(panel, SPEC, FAST_SETTINGS.with_history(10))

    def predict_medians(perturb_until):
        perturbed_df = panel.selectExpr(
            "`shop id`", "step", f"IF(step <= {perturb_until}, 3 * sold, sold) AS sold"
        )
        return (
            predict_quantiles(model, perturbed_df, 50)
            .select(*SPEC.keys, "q50")
            .collect()
        )

    assert_same_rows(predict_medians(40), predict_medians(0))
    assert sorted(predict_medians(41)) != sorted(predict_medians(0))
