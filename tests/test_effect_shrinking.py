"""Tests for computing per-series effects from one pre-aggregated row per segment."""

import numpy as np
import pyarrow as pa
import pytest

from panelworks.forecasting import effects
from panelworks.forecasting.inputs import Encoder
from panelworks.forecasting.settings import HOURLY
from panelworks.operators import partitions


def test_shuffles_one_row_per_segment_instead_of_per_slot():
    points = [{"step": step, "value": float(step % 7)} for step in range(500)]
    segment = {
        "center": 3.0,
        "scale": 2.0,
        "points": points,
        "origins": list(range(499)),
    }
    segments = pa.RecordBatch.from_pylist([segment | {"code": code} for code in (1, 2)])
    encoder = Encoder(HOURLY, "hour", 0, 499)
    weights = np.zeros((len(encoder.input_names()), HOURLY.shape.horizon), np.float32)
    assert effects._slot_sums(segments, encoder, weights)["code"].to_pylist() == [1, 2]


def test_effect_requires_consistent_weekly_errors_across_segments():
    # Synthetic errors: one week per segment, filling the first two of three slots.
    weekly_errors = [
        (1, [9, 1]),
        (1, [11, -1]),
        (2, [9, 1]),
        (2, [-9, -1]),
        (3, [50, 50]),
    ]
    segment_sums = [
        np.pad(np.array(errors, float) ** np.arange(3)[:, None], [(0, 0), (0, 1)])
        for _, errors in weekly_errors
    ]
    segments = pa.table(
        {
            "code": [code for code, _ in weekly_errors],
            "sums": [sums.tobytes() for sums in segment_sums],
        }
    )
    noise = 2
    signal = 9 * 11 - effects.SLOT_MARGIN * noise
    (actual,) = effects._compute_shrunk_effects(segments, 3).to_pylist()
    assert actual == {
        "code": 1,
        "effects": pytest.approx([20 / (2 + noise / signal), 0, 0]),
    }


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
@pytest.mark.parametrize("rows", [1, 2, 100])
def test_rebatch_by_key_preserves_rows_without_splitting_keys(batch_rows, rows):
    keys = [1, 1, 1, 2, 3, 3, 4, 4, 4, 4, 4, 5]
    tables = partitions.rebatch_by_key(
        pa.table({"key": keys}).to_batches(batch_rows), "key", rows
    )
    key_batches = [table["key"].to_pylist() for table in tables]
    assert [key for batch in key_batches for key in batch] == keys
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))
    assert all(0 < len(batch) < rows + 5 for batch in key_batches)
