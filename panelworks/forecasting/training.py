"""Model training: alternating least-squares fits of weights and effects, then damped Newton steps on the pinball loss.

Each step is one Spark pass over all windows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from panelworks.forecasting.calibration import fit_widening
from panelworks.forecasting.effects import fit_effects
from panelworks.forecasting.inputs import CALENDAR_CYCLES, Encoder, Windows, is_present
from panelworks.forecasting.model import QuantileForecaster, RoundScore, best_round
from panelworks.forecasting.segments import Sums
from panelworks.forecasting.settings import HOURLY, OPTIMIZER_SETTINGS, ForecastSettings
from panelworks.forecasting.training_set import TrainingSet
from panelworks.functions.quantiles import MEDIAN, QUANTILES
from panelworks.panel import PanelSpec

logger = logging.getLogger(__name__)

LEVELS = np.array(list(QUANTILES.values()))[:, None]
MEDIAN_PLACE = list(QUANTILES).index(MEDIAN)
# Quantiles of Gaussian noise with a mean absolute deviation of one spread unit.
NORMAL_OFFSETS = np.vectorize(NormalDist(sigma=(np.pi / 2) ** 0.5).inv_cdf)(LEVELS)
# Calendar features get extra regularization when the training data spans fewer than this many cycles.
_CYCLES_TO_TRUST = 4
# Shrink calendar effects with a prior of this many zero-effect series, to avoid overfitting to a few series.
_PRIOR_SERIES_COUNT = 4
# Initial intervals are the Gaussian width scaled by the learning rate. This is the lower bound on that factor.
_MIN_INITIAL_WIDTH = 0.5

# Early stopping callback on a model's score history. Also called speculatively with a non-improving next round.
StopRule = Callable[[Sequence[RoundScore]], bool]


def _training_examples(
    windows: Windows, encoder: Encoder
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return features, targets in spread units, and an observed mask that excludes steps after the training period."""
    windows, is_observed = encoder.for_training(windows)
    if not len(is_observed):
        return None
    encoded = encoder.encode(windows)
    targets = encoded.targets(windows)
    np.copyto(targets, 0, where=~is_observed)
    return encoded.inputs, targets, is_observed


def _least_squares_sums(encoder: Encoder, windows: Windows) -> Sums:
    if examples := _training_examples(windows, encoder):
        inputs, targets, _ = examples
        limit = encoder.settings.outlier_limit
        yield "gram", inputs.T @ inputs
        yield "moments", inputs.T @ targets.clip(-limit, limit)


def _validation_sums(
    encoder: Encoder, weights: Mapping[int, np.ndarray], windows: Windows
) -> Sums:
    """Yield each model's total pinball loss and median-forecast absolute error in target units, and the value count."""
    if not (is_validation := windows.origin == encoder.last_step).any():
        return
    windows = windows.take(is_validation & encoder.has_history(windows))
    if not len(windows.origin):
        return
    encoded = encoder.encode(windows)
    actual = encoder.restore(windows, windows.future[:, None])
    for model_id, model_weights in weights.items():
        errors = actual - encoder.forecast(windows, encoded, model_weights)
        loss = np.nansum(np.maximum(LEVELS * errors, (LEVELS - 1) * errors)) / len(
            LEVELS
        )
        absolute_error = np.nansum(np.abs(errors[:, MEDIAN_PLACE]))
        yield f"validation{model_id}", np.array(
            [loss, absolute_error, is_present(actual).sum()]
        )


def _tile_by_level(by_horizon: np.ndarray) -> np.ndarray:
    """Tile each window's row horizontally, once per quantile level."""
    rows = np.ascontiguousarray(by_horizon, np.float32)
    return rows.repeat(len(LEVELS), 0).reshape(-1, len(LEVELS) * rows.shape[1])


def _round_sums(
    encoder: Encoder,
    weights: Mapping[int, np.ndarray],
    smoothing: Mapping[int, float],
    windows: Windows,
) -> Sums:
    """Yield validation sums for every model, plus gradient and curvature terms for the models in ``smoothing``."""
    yield from _validation_sums(encoder, weights, windows)
    if smoothing and (examples := _training_examples(windows, encoder)):
        inputs, targets, is_observed = examples
        partial_rows = np.flatnonzero(~is_observed.all(1))
        counts = len(is_observed) - (~is_observed[partial_rows]).sum(0)
        partial_mask = _tile_by_level(is_observed[partial_rows])
        tilts = (2 * LEVELS - 1).astype(np.float32).repeat(is_observed.shape[1])
        for model_id, width in smoothing.items():
            # Twice the negative gradient of the smoothed loss is clip(error / width, -1, 1) + 2 * level - 1.
            neg_grad = inputs @ (weights[model_id] / -width).reshape(-1, len(tilts))
            y = _tile_by_level(targets / width)
            neg_grad += y
            abs_err = np.abs(neg_grad.clip(-1, 1, out=neg_grad), out=y)
            neg_grad += tilts
            for values in (neg_grad, abs_err):
                values[partial_rows] *= partial_mask
            yield f"density{model_id}", (
                counts - np.einsum("wh->h", abs_err).reshape(len(LEVELS), -1)
            ).mean(1) / width
            yield f"slope{model_id}", inputs.T @ neg_grad / 2


class _FitState:
    """Training state for one model. Memory use scales with the model size, not the data size."""

    def __init__(self, encoder: Encoder, sums: Mapping[str, np.ndarray]) -> None:
        self.encoder = encoder
        self.settings = encoder.settings
        names = encoder.input_names()
        gram = sums.get("gram", np.zeros(len(names) ** 2)).reshape(len(names), -1)
        moments = sums.get(
            "moments", np.zeros(len(names) * self.settings.shape.horizon)
        ).reshape(len(names), -1)
        self.window_count = max(gram[0, 0], 1)
        self.input_means = gram[0] / self.window_count
        self.penalty = self._penalty(names)
        # Avoid ``inv``: the threaded LU routine of some OpenBLAS builds deadlocks in a process that has forked the JVM.
        self.inverse = np.linalg.pinv(gram + np.diag(self.penalty), hermitian=True)
        weights = np.repeat((self.inverse @ moments)[:, None], len(LEVELS), axis=1)
        weights[0] += (
            max(self.settings.learning_rate, _MIN_INITIAL_WIDTH) * NORMAL_OFFSETS
        )
        self.weights = self.best_weights = weights.astype(np.float32)
        self.log: list[RoundScore] = []

    def _penalty(self, names: np.ndarray) -> np.ndarray:
        """Return the ridge penalty for each feature.

        Long calendar cycles are penalized more: all series share one calendar, so there are few independent samples.
        """
        penalty = np.full(
            len(names), self.settings.ridge * self.window_count + len(names), float
        )
        span = max(self.encoder.last_step - self.encoder.first_step, 1)
        periods = {
            name: period
            for name, (period, _) in CALENDAR_CYCLES[self.encoder.unit].items()
        } | {"elapsed": span}
        for name, period in periods.items():
            cycle_penalty = max(_CYCLES_TO_TRUST * period / span - 1, 0) ** 2
            penalty[names == name] += (
                cycle_penalty * self.window_count + _PRIOR_SERIES_COUNT * span
            )
        return np.where(names == "intercept", 1e-9, penalty)

    def record(self, val_sums: np.ndarray) -> None:
        """Log validation metrics, track the best weights, and count consecutive rounds without improvement."""
        loss, mae = (float(total) for total in val_sums[:2] / max(val_sums[2], 1))
        bests = [score for score in self.log if score.stale_rounds == 0]
        stale = (
            0
            if not bests or bests[-1].val_loss - loss > self.settings.min_delta
            else self.log[-1].stale_rounds + 1
        )
        self.log.append(
            RoundScore(len(self.log) + 1, loss, mae, int(val_sums[2]), stale)
        )
        logger.info(
            "Training round %d: validation loss %.6f, stale for %d",
            len(self.log),
            loss,
            stale,
        )
        if best_round(self.log) is self.log[-1] or val_sums[2] == 0:
            self.best_weights = self.weights

    def ends_with(self, log: Sequence[RoundScore], stop: StopRule | None) -> bool:
        """Return whether the scores in ``log`` meet a stopping criterion."""
        is_done = (
            len(log) == self.settings.max_rounds
            or log[-1].stale_rounds == self.settings.patience
        )
        return is_done or bool(stop and stop(log))

    def may_end(self, stop: StopRule | None) -> bool:
        """Return whether training would stop if the next round did not improve the validation loss."""
        if not self.log:
            return self.settings.max_rounds == 1
        last_score = self.log[-1]
        stale_score = last_score._replace(
            round=last_score.round + 1, stale_rounds=last_score.stale_rounds + 1
        )
        return self.ends_with([*self.log, stale_score], stop)

    def step(self, neg_grad: np.ndarray, density: np.ndarray) -> None:
        """Take a damped Newton step, approximating each quantile's Hessian as Gram matrix times residual density."""
        curvature = np.maximum(
            density[:, None] / self.window_count, np.minimum(LEVELS, 1 - LEVELS) / 2
        )
        rhs = (
            neg_grad.reshape(self.weights.shape) / curvature
            - self.penalty[:, None, None] * self.weights
        )
        update = self.settings.learning_rate * np.tensordot(self.inverse, rhs, 1)
        self.weights = (self.weights + update).astype(np.float32)


def _fit_least_squares(dataset: TrainingSet) -> Mapping[str, np.ndarray]:
    """Alternately fit shared weights and per-series effects, and return the last weight fit's sufficient statistics.

    Those weights only initialize the Newton steps, which refit them against the final effects.
    """
    num_iterations = dataset.encoder.settings.effect_turns
    for _ in range(max(num_iterations, 1)):
        sums = dataset.total(partial(_least_squares_sums, dataset.encoder))
        weights = _FitState(dataset.encoder, sums).weights[:, MEDIAN_PLACE]
        if not (
            num_iterations
            and dataset.use_effects(
                fit_effects(dataset.segments, dataset.encoder, weights)
            )
        ):
            break
    return sums


def _run_training_rounds(
    dataset: TrainingSet, fits: Sequence[_FitState], stop: StopRule | None
) -> None:
    """Alternate validation and Newton steps until every model stops.

    If a round may be a model's last, validation runs in its own pass first to avoid computing unused gradients.
    """
    active_fits = dict(enumerate(fits))

    def compute_sums(with_gradients: bool) -> Mapping[str, np.ndarray]:
        weights = {model_id: fit.weights for model_id, fit in active_fits.items()}
        smoothing = {
            model_id: fit.settings.smoothing
            for model_id, fit in active_fits.items()
            if with_gradients
        }
        origins = None if with_gradients else [dataset.encoder.last_step]
        return dataset.total(
            partial(_round_sums, dataset.encoder, weights, smoothing), origins
        )

    while active_fits:
        may_end = any(fit.may_end(stop) for fit in active_fits.values())
        sums = compute_sums(with_gradients=not may_end)
        for model_id, fit in list(active_fits.items()):
            fit.record(sums.get(f"validation{model_id}", np.zeros(3)))
            if fit.ends_with(fit.log, stop):
                del active_fits[model_id]
        if may_end and active_fits:
            sums = compute_sums(with_gradients=True)
        for model_id, fit in active_fits.items():
            if f"slope{model_id}" in sums:
                fit.step(sums[f"slope{model_id}"], sums[f"density{model_id}"])


def train(
    dataset: TrainingSet,
    variants: Sequence[Mapping[str, float]] = ({},),
    stop: StopRule | None = None,
) -> list[QuantileForecaster]:
    """Train and calibrate one model per set of setting overrides, sharing data passes and per-series effects."""
    sums = _fit_least_squares(dataset)
    settings = dataset.encoder.settings
    fits = [
        _FitState(replace(dataset.encoder, settings=replace(settings, **params)), sums)
        for params in variants
    ]
    _run_training_rounds(dataset, fits, stop)
    return [
        QuantileForecaster(
            spec=dataset.spec,
            encoder=fit.encoder,
            weights=fit.best_weights,
            widening=fit_widening(dataset, fit.best_weights),
            input_means=fit.input_means,
            scales=dataset.series,
            typical_scale=dataset.typical_scale,
            log=fit.log,
        )
        for fit in fits
    ]


def fit_variants(
    panel: DataFrame,
    spec: PanelSpec,
    settings: ForecastSettings,
    variants: Sequence[Mapping[str, float]],
    last_step: int | None = None,
    stop: StopRule | None = None,
) -> list[QuantileForecaster]:
    """Train one model per set of ``settings`` overrides, sharing every pass over the data."""
    if unsupported := {name for params in variants for name in params} - set(
        OPTIMIZER_SETTINGS
    ):
        raise ValueError(
            f"only {OPTIMIZER_SETTINGS} can vary between models trained together, not {sorted(unsupported)}"
        )
    with TrainingSet(panel, spec, settings, last_step) as dataset:
        return train(dataset, variants, stop)


def fit_quantile_forecaster(
    panel: DataFrame,
    spec: PanelSpec,
    settings: ForecastSettings = HOURLY,
    last_step: int | None = None,
    stop: StopRule | None = None,
) -> QuantileForecaster:
    """Train one global model on all series. Gaps are allowed.

    Data after ``last_step`` (default: the panel's last step) is ignored. The horizon ending there is held out to select
    the best round and calibrate prediction intervals; weights and effects are fitted on earlier steps. ``panel`` is
    scanned twice.
    """
    return fit_variants(panel, spec, settings, [{}], last_step, stop)[0]


def select_best_model(
    panel: DataFrame,
    spec: PanelSpec,
    path: str,
    settings: ForecastSettings = HOURLY,
    last_step: int | None = None,
) -> QuantileForecaster:
    """Train with early stopping, save the best model to ``path``, and return the reloaded model."""
    fit_quantile_forecaster(panel, spec, settings, last_step).save(path)
    return QuantileForecaster.load(panel.sparkSession, path)
