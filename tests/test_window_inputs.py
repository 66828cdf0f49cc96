"""Test that overlapping windows share history computations and yield the same inputs as per-window encoding."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from panelworks import WindowShape
from panelworks.forecasting import inputs
from panelworks.forecasting.inputs import Encoder, Histories, median_of_present
from panelworks.forecasting.settings import HOURLY, LONG_LIVED

STEPS = 700
LONG_HORIZON = replace(
    HOURLY,
    shape=WindowShape(history=60, horizon=7, min_history=9, min_horizon=2),
    season=4,
)


@pytest.fixture(scope="module")
def series():
    """Generate synthetic series with outages (zeros) and increasing rates of missing values."""
    rng = np.random.default_rng(0)
    values = rng.normal(20, 4, (3, STEPS)) * (rng.random((3, STEPS)) > 0.03)
    return np.where(rng.random(values.shape) < [[0], [0.1], [0.6]], np.nan, values)


@pytest.fixture(scope="module")
def segments(series):
    rows = []
    for series_idx, values in enumerate(series):
        steps = np.flatnonzero(~np.isnan(values)).tolist()
        points = [{"step": step, "value": values[step]} for step in steps]
        effects = np.arange(168, dtype=np.float32) * series_idx
        rows.append(
            {
                "center": 20.0 + series_idx,
                "scale": 4.0,
                "points": points,
                "origins": steps,
                "effects": effects,
            }
        )
    return pa.RecordBatch.from_pylist(rows)


@pytest.mark.parametrize(
    "chosen", [HOURLY, LONG_LIVED, LONG_LIVED.with_history(100), LONG_HORIZON]
)
def test_shared_encoding_matches_per_window_encoding(series, segments, chosen):
    encoder = Encoder(chosen, "hour", 0, STEPS - 25)
    shape = chosen.shape
    n_windows = 0
    padded = np.pad(series, [(0, 0), (0, shape.longest)], constant_values=np.nan)
    for windows in encoder.windows(segments):
        series_idx = windows.segment[:, None]
        steps = windows.origin[:, None] + range(1 - shape.history, shape.horizon + 1)
        values = ((padded[series_idx, steps] - (20 + series_idx)) / 4).astype(
            np.float32
        )
        history, future = np.split(values, [shape.history], axis=1)
        history[:, : shape.history - chosen.seen_steps] = np.nan
        profile = median_of_present(
            history.reshape(len(history), -1, chosen.season).swapaxes(1, 2)
        )
        effect = (steps[:, shape.history :] % 168 * series_idx).astype(np.float32)
        reference = Histories(
            windows.origin, windows.center, windows.scale, history, profile, effect
        )
        for actual, expected in zip(
            [*windows.histories(), *encoder.encode(windows)],
            [*reference, *encoder.encode(reference)],
        ):
            np.testing.assert_array_equal(actual, expected)
        np.testing.assert_array_equal(windows.future, future)

        target_mask = ~np.isnan(future) & (
            steps[:, shape.history :] <= encoder.last_step
        )
        is_usable = ((~np.isnan(history)).sum(1) >= shape.min_history) & (
            target_mask.sum(1) >= shape.min_horizon
        )
        np.testing.assert_array_equal(
            encoder.for_training(windows)[1], target_mask[is_usable]
        )
        n_windows += len(history)
    assert n_windows == np.count_nonzero(~np.isnan(series))


def test_values_are_transformed_once_per_cycle_not_per_window(segments, monkeypatch):
    sizes, softplus = [], inputs._softplus
    monkeypatch.setattr(
        inputs,
        "_softplus",
        lambda values: sizes.append(values.size) or softplus(values),
    )
    encoder = Encoder(LONG_LIVED, "hour", 0, STEPS)
    for windows in encoder.windows(segments):
        encoder.encode(windows)
    assert 0 < sum(sizes) < 9 * len(segments) * STEPS
