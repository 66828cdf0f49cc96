"""Conformal calibration of prediction intervals (Romano et al., "Conformalized Quantile Regression", 2019).

An observation's nonconformity score is its distance outside the interval, in units of window spread, and is negative
inside it. Widening both bounds by the appropriate score quantile gives the interval its nominal coverage. Tasks bin the
scores into a fine-grained histogram, so only model-sized sums are collected. The median forecast is unchanged.

All series cover the same dates, so a single period can be unrepresentative. The origins are therefore split into
several periods. The median across periods sets the widening, and the latest period, which is held out from training,
applies a bounded correction.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from panelworks.forecasting.inputs import (
    Encoder,
    Windows,
    is_present,
    median_of_present,
)
from panelworks.forecasting.model import QuantileForecaster
from panelworks.forecasting.prediction import history_segments
from panelworks.forecasting.segments import Sums, sum_over_windows
from panelworks.forecasting.training_set import TrainingSet
from panelworks.functions.quantiles import BANDS, QUANTILES

COVERAGES = np.array([QUANTILES[upper] - QUANTILES[lower] for lower, upper in BANDS])
# Upper bin edges, in units of window spread: spaced 0.01 apart near zero and 2% apart in the tails.
HISTOGRAM_EDGES = np.sinh(np.linspace(-4, 6, 501)) / 2
# Number of scores at which the per-horizon quantile and the pooled quantile get equal weight.
HORIZON_PRIOR = 300
# Number of windows at which half the adjustment is applied. Errors within a window are correlated, so a few windows
# carry little information.
WINDOW_PRIOR = 5
MAX_PERIODS = 7
# The median widening moves halfway toward the latest period's, capped per interval at these multiples of the spread.
LATEST_REACH = np.array([[0.6], [0.4], [0.2]])


def _score_histograms(
    encoder: Encoder, weights: np.ndarray, period_ends: np.ndarray, windows: Windows
) -> Sums:
    """Yield each period's nonconformity score histograms, one per interval and horizon."""
    windows = windows.take(encoder.has_history(windows))
    if not len(windows.origin):
        return
    encoded = encoder.encode(windows)
    num_bands = len(BANDS)
    quantiles = encoded.quantiles(weights)
    actual = encoded.targets(windows)[:, None]
    scores = np.maximum(
        quantiles[:, :num_bands] - actual, actual - quantiles[:, :num_bands:-1]
    )
    histogram_idx = np.arange(scores[0].size).reshape(scores[0].shape)
    bin_idx = histogram_idx * len(HISTOGRAM_EDGES) + np.searchsorted(
        HISTOGRAM_EDGES[:-1], scores
    )
    periods = np.searchsorted(period_ends, windows.origin)
    for period in np.unique(periods):
        mask = is_present(scores) & (periods == period)[:, None, None]
        yield str(period), np.bincount(
            bin_idx[mask], minlength=histogram_idx.size * len(HISTOGRAM_EDGES)
        )


def _make_scorer(
    encoder: Encoder, weights: np.ndarray, origins: Sequence[int]
) -> Callable[[Windows], Sums]:
    periods = np.array_split(np.unique(origins), MAX_PERIODS)
    return partial(
        _score_histograms,
        encoder,
        weights,
        np.array([period[-1] for period in periods if len(period)]),
    )


def _conformal_quantiles(counts: np.ndarray) -> np.ndarray:
    """Estimate the score thresholds for nominal coverage from histograms indexed by period, interval and horizon."""
    total = counts.sum(-1)
    rank = np.minimum(np.ceil((total + 1) * COVERAGES[:, None]), total)
    by_period = np.where(
        total > 0,
        HISTOGRAM_EDGES[(counts.cumsum(-1) < rank[..., None]).sum(-1)],
        np.nan,
    )
    median = median_of_present(np.moveaxis(by_period, 0, -1))
    return median + np.nan_to_num((by_period[-1] - median) / 2).clip(
        -LATEST_REACH, LATEST_REACH
    )


def _compute_widening(sums: Mapping[str, np.ndarray], horizon: int) -> np.ndarray:
    """Compute per-horizon conformal quantiles, shrunk toward the pooled quantile and toward zero for small samples."""
    if not sums:
        return np.zeros((len(BANDS), horizon))
    counts = np.array([sums[period] for period in sorted(sums, key=int)]).reshape(
        len(sums), len(BANDS), horizon, -1
    )
    num_scores = counts.sum((0, -1))
    unpooled = _conformal_quantiles(counts)
    pooled = _conformal_quantiles(counts.sum(2, keepdims=True))
    blended = (num_scores * unpooled + HORIZON_PRIOR * pooled) / (
        num_scores + HORIZON_PRIOR
    )
    return blended * num_scores.max() / (num_scores.max() + WINDOW_PRIOR)


def fit_widening(data: TrainingSet, weights: np.ndarray) -> np.ndarray:
    """Fit a model's ``widening`` on the last ``calibration_origins`` horizons of its training set."""
    encoder = data.encoder
    horizon = data.encoder.settings.shape.horizon
    origins = [
        encoder.last_step - i * horizon
        for i in range(encoder.settings.calibration_origins)
    ]
    return _compute_widening(
        data.total(_make_scorer(encoder, weights, origins), origins) if origins else {},
        horizon,
    )


def recalibrate(
    model: QuantileForecaster, panel: DataFrame, origins: Sequence[int]
) -> QuantileForecaster:
    """Return a copy of the model with its intervals recalibrated on the forecast errors after ``origins``.

    Useful when the data has become more volatile. Requires one pass over those windows and no retraining.
    """
    num_tasks = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = history_segments(model, panel, origins, with_future=True)
    sums = sum_over_windows(
        segments,
        num_tasks,
        model.encoder,
        _make_scorer(model.encoder, model.weights, origins),
    )
    return replace(model, widening=_compute_widening(sums, model.shape.horizon))
