"""Tests that forecasting from multiple origins shuffles each panel row roughly once."""

import re
from statistics import fmean, stdev

import numpy as np
import pytest

from panelworks.forecasting.inputs import Encoder
from panelworks.forecasting.model import QuantileForecaster
from panelworks.forecasting.prediction import forecast_from, history_segments
from panelworks.operators.windows import around_origins
from tests.compare import assert_same_rows
from tests.test_forecaster import SCHEMA, SETTINGS, SPEC, make_shop_series
from tests.test_scale import get_query_plan

ORIGINS = [*range(10, 60, 2), 10, 95, 200]
EDGE_CASE_ROWS = [
    ("odd", 12, None),
    ("odd", 14, 2.0),
    ("odd", 14, 3.0),
    ("odd", 50, None),
    ("seen", 20, 7.0),
]
ROWS = [
    *make_shop_series("seen", 1),
    *make_shop_series("new", 3),
    *((None, step, 0.1) for step in range(40)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark):
    encoder = Encoder(SETTINGS, "hour", 0, 50)
    scales = spark.sql(
        "SELECT 'seen' `shop id`, 1L code, 15D center, 4D scale, CAST(NULL AS array<float>) effects"
    )
    weights = np.zeros((len(encoder.input_names()), 7, 6))
    return QuantileForecaster(
        SPEC,
        encoder,
        weights,
        np.zeros((3, 6)),
        weights[:, 0, 0],
        scales,
        (9.0, 2.0),
        [],
    )


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_closely_spaced_origins_replicate_rows_at_most_twice(model, panel, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        "panelworks.forecasting.prediction.around_origins",
        lambda *args: captured_dfs.append(around_origins(*args)) or captured_dfs[-1],
    )
    history_segments(model, panel.filter("`shop id` = 'new'"), ORIGINS)
    assert (
        captured_dfs[0].groupBy("step").count().groupBy().max("count").first()[0] == 2
    )


@pytest.mark.parametrize("with_future", [False, True])
def test_window_and_scale_are_computed_per_origin(model, panel, with_future):
    expected = []
    for name, origin in {
        (name, origin)
        for name, step, _ in ROWS
        for origin in ORIGINS
        if -12 < step - origin <= 6
    }:
        points = [
            (step, y)
            for shop, step, y in ROWS
            if shop == name and y is not None and -12 < step - origin <= 6
        ]
        history = [y for step, y in points if step <= origin]
        stats = (
            (fmean(history), stdev(history) if len(set(history)) > 1 else 1.0)
            if history
            else model.typical_scale
        )
        steps = sorted(step for step, _ in points if with_future or step <= origin)
        expected.append(
            (
                name,
                origin,
                len(history),
                *((15.0, 4.0) if name == "seen" else stats),
                steps,
            )
        )
    segments = history_segments(model, panel, ORIGINS, with_future)
    columns = (
        "`shop id`",
        "origin",
        "history_steps",
        "center",
        "scale",
        "sort_array(points.step)",
    )
    assert_same_rows(segments.selectExpr(*columns), expected)


def test_last_values_are_added_without_shuffling_forecasts(model, panel, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    forecasts = forecast_from(model, panel, *ORIGINS)
    assert not any(
        "q50" in columns
        for columns in re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(forecasts)
        )
    )
    expected = [
        (name, step, y)
        for name, step, y in ROWS
        if name in ("seen", "new") and step in ORIGINS
    ]
    assert_same_rows(forecasts.select("shop id", "origin", "last_value"), expected * 6)
