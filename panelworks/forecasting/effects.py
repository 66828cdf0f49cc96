"""Per-series calendar effects that capture patterns the shared weights do not explain.

An effect is a series' mean residual in one calendar slot, such as Tuesday 08:00, shrunk toward zero according to how
weakly the residuals correlate across weeks. This is a random-effects estimate, with both variance components estimated
from the series itself. The signal may be concentrated in one slot or spread weakly across all of them. In both cases
recurring patterns are retained, while noise and one-off events of any size produce no effect.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelworks.forecasting.inputs import EFFECT_SLOTS, SEGMENTS_PER_SLICE, Encoder
from panelworks.forecasting.model import QuantileForecaster
from panelworks.forecasting.segments import select_window_columns
from panelworks.functions.sql import quoted
from panelworks.operators.partitions import rebatch_by_key

# Soft thresholds on the between-week covariance, in standard errors under pure noise, for a whole series and for one
# slot. The slot threshold is higher to account for multiple comparisons and a heavy-tailed null distribution.
SERIES_MARGIN, SLOT_MARGIN = 3, 12


def _slot_sums(
    segments: pa.RecordBatch, encoder: Encoder, weights: np.ndarray
) -> pa.RecordBatch:
    """Compute each segment's per-slot count, sum and sum of squares of standardized residuals, packed into ``sums``.

    A step's residual is averaged over all windows in the segment that forecast it.
    """
    n_slots = EFFECT_SLOTS[encoder.unit]
    limit = encoder.settings.outlier_limit
    origins = segments["origins"].flatten().to_numpy()
    counts = segments["origins"].value_lengths().to_numpy()
    # Each segment covers the step after each of its origins, which avoids double counting. All segments are
    # concatenated into one flat array.
    first = origins[counts.cumsum() - counts] + 1
    last = origins[counts.cumsum() - 1] + 1
    lengths = last - first + 1
    offsets = lengths.cumsum() - lengths - first
    error_sums, forecast_counts = np.zeros((2, lengths.sum()))
    for windows, mask in map(encoder.for_training, encoder.windows(segments)):
        if len(mask):
            encoded = encoder.encode(windows)
            errors = (encoded.targets(windows) - encoded.inputs @ weights).clip(
                -limit, limit
            ) * encoded.spread
            steps = windows.origin[:, None] + np.arange(1, mask.shape[1] + 1)
            mask &= steps <= last[windows.segment, None]
            idx = (steps + offsets[windows.segment, None])[mask]
            np.add.at(error_sums, idx, errors[mask].astype(float))
            np.add.at(forecast_counts, idx, 1.0)
    idx = np.flatnonzero(forecast_counts)
    segment_idx, errors = (
        np.searchsorted(lengths.cumsum(), idx, "right"),
        error_sums[idx] / forecast_counts[idx],
    )
    bin_idx = segment_idx * n_slots + (idx - offsets[segment_idx]) % n_slots
    sums = np.hstack(
        [
            np.bincount(bin_idx, errors**p, len(first) * n_slots).reshape(-1, n_slots)
            for p in range(3)
        ]
    )
    return pa.record_batch(
        {
            "code": segments["code"],
            "sums": [row.tobytes() for row in sums.astype("<f8")],
        }
    )


def _safe_divide(numer: np.ndarray, denom: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is not positive."""
    return np.divide(
        numer, denom, out=np.zeros(np.broadcast(numer, denom).shape), where=denom > 0
    )


def _compute_shrunk_effects(segments: pa.Table, n_slots: int) -> pa.RecordBatch:
    """Compute shrinkage estimates of each series' ``effects``, omitting series that have none.

    ``segments`` must be sorted by ``code`` and contain all ``_slot_sums`` rows for each series it includes.
    """
    codes, starts = np.unique(segments["code"].to_numpy(), return_index=True)
    sums = np.frombuffer(b"".join(segments["sums"].to_pylist()), "<f8").reshape(
        -1, 3, n_slots
    )
    counts, total, sum_sq = np.add.reduceat(sums, starts).swapaxes(0, 1)

    def sum_over_slots(values: np.ndarray) -> np.ndarray:
        return values.sum(1, keepdims=True)

    def estimate_variance(
        cross_products: np.ndarray, n_pairs: np.ndarray, margin: float
    ) -> np.ndarray:
        """Estimate the variance of the true effects from residual cross products over pairs of distinct weeks."""
        return np.maximum(
            _safe_divide(
                cross_products - margin * noise_var * np.sqrt(n_pairs), n_pairs
            ),
            0,
        )

    within_ss = sum_sq - _safe_divide(total * total, counts)
    dof = np.maximum(counts - 1, 0)
    noise_var = np.maximum(
        _safe_divide(sum_over_slots(within_ss), sum_over_slots(dof)), 0
    )
    pair_stats = (total * total - sum_sq) / 2, counts * dof / 2
    slot_signal = estimate_variance(*pair_stats, SLOT_MARGIN)
    pooled_stats = (
        sum_over_slots(np.where(slot_signal > 0, 0, stat)) for stat in pair_stats
    )
    signal = np.where(
        counts > 0, slot_signal + estimate_variance(*pooled_stats, SERIES_MARGIN), 0
    )
    effects = np.where(
        signal > 0, _safe_divide(total, counts + _safe_divide(noise_var, signal)), 0
    ).astype(np.float32)
    has_effects = (signal > 0).any(1)
    list_offsets = np.arange(has_effects.sum() + 1, dtype=np.int32) * n_slots
    effect_lists = pa.ListArray.from_arrays(list_offsets, effects[has_effects].ravel())
    return pa.record_batch({"code": codes[has_effects], "effects": effect_lists})


def fit_effects(
    segments: DataFrame, encoder: Encoder, weights: np.ndarray
) -> DataFrame:
    """Fit per-slot ``effects`` for each series ``code``, given the shared median ``weights``. Omits series with none.

    Tasks reduce each segment to one row, so a series of any length yields one short array. Nothing is collected to the
    driver.
    """
    encoder = replace(encoder, common_effects=())

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SEGMENTS_PER_SLICE):
                yield _slot_sums(
                    batch.slice(start, SEGMENTS_PER_SLICE), encoder, weights
                )

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for series_batch in rebatch_by_key(batches, "code", SEGMENTS_PER_SLICE):
            yield _compute_shrunk_effects(series_batch, EFFECT_SLOTS[encoder.unit])

    sums = (
        select_window_columns(segments, "code")
        .drop("effects")
        .mapInArrow(compute_partial_sums, "code bigint, sums binary")
    )
    return (
        sums.repartition("code")
        .sortWithinPartitions("code")
        .mapInArrow(shrink, "code bigint, effects array<float>")
    )


def series_effects(model: QuantileForecaster) -> DataFrame:
    """Return one ``effect`` row per series, ``code`` and ``slot`` (the time step modulo the number of slots).

    Effects are in target units, or in transformed target units when softplus is enabled.
    """
    id_cols = list(map(quoted, model.spec.series))
    exploded_df = model.scales.selectExpr(
        *id_cols, "code", "scale", "posexplode(effects) AS (slot, effect)"
    )
    return exploded_df.selectExpr(*id_cols, "code", "slot", "effect * scale AS effect")
