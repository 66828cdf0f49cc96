"""Tests that a training pass avoids redundant and unnecessary computation."""

import numpy as np
import pyarrow as pa

from panelworks.forecasting import inputs, training
from panelworks.forecasting.inputs import Encoder, Windows
from panelworks.forecasting.settings import LONG_LIVED

STEPS = 900
ENCODER = Encoder(LONG_LIVED, "hour", 0, STEPS)


def segment(**extra_fields):
    points = [{"step": step, "value": float(step % 7)} for step in range(STEPS)]
    row = {"center": 3.0, "scale": 2.0, "points": points, "origins": list(range(STEPS))}
    return pa.RecordBatch.from_pylist([row | extra_fields])


def test_value_transform_is_not_recomputed_per_cycle(monkeypatch):
    sizes, softplus = [], inputs._softplus
    monkeypatch.setattr(
        inputs,
        "_softplus",
        lambda values: sizes.append(values.size) or softplus(values),
    )
    ENCODER.encode(next(ENCODER.windows(segment())))
    assert STEPS < sum(sizes) < 3 * STEPS


def test_effects_are_materialized_only_when_present():
    no_effects, with_effects = (
        next(ENCODER.windows(batch))
        for batch in (segment(), segment(effects=[1.0] * 168))
    )
    np.testing.assert_array_equal(
        ENCODER.encode(no_effects).base + 1, ENCODER.encode(with_effects).base
    )
    assert "effect" in vars(with_effects) and "effect" not in vars(no_effects)


def test_block_without_validation_windows_is_not_copied_for_scoring(monkeypatch):
    windows = next(ENCODER.windows(segment()))
    monkeypatch.delattr(Windows, "take")
    assert list(training._validation_sums(ENCODER, {}, windows)) == []
