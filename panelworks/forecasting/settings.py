"""Forecaster configuration."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from panelworks.panel import HOURLY_WINDOWS, MONTHLY_WINDOWS, WindowShape

# Settings that do not affect input features. Models that differ only in these can be trained together.
OPTIMIZER_SETTINGS = (
    "learning_rate",
    "ridge",
    "smoothing",
    "max_rounds",
    "patience",
    "min_delta",
)


@dataclass(frozen=True)
class ForecastSettings:
    """Preprocessing, training and calibration settings for a forecaster.

    Attributes:
        shape: History and horizon lengths.
        season: Seasonal period in steps. The history length must be a multiple of it.
        lookback: Maximum number of history steps to use. Set this to mask part of the oldest seasonal cycle.
        non_negative: Whether to constrain forecasts to be non-negative.
        softplus: Whether to apply inverse softplus to the target before standardizing it.
        scale_on_validation: Whether to include the validation period when fitting series codes, centers and scales.
        median_for_unseen: Whether unseen series use the median center and scale instead of fitting their own.
        outlier_limit: Clipping threshold for history values, in spread units from the seasonal profile.
        effect_turns: Number of iterations that alternate between fitting per-series effects and shared weights.
            0 disables per-series effects.
        calibration_origins: Number of forecast origins used to calibrate prediction intervals, spaced one horizon
            apart and ending at the validation origin. 0 disables calibration.
        window_fraction: Fraction of training windows to sample. Sampling is deterministic for a given ``seed``.
        learning_rate: Fraction of a full Newton step taken in each training round.
        ridge: L2 regularization strength, per window.
        smoothing: Smoothing width of the pinball loss, in spread units.
        patience: Number of consecutive rounds without validation loss improvement before stopping early.
        max_rounds: Maximum number of training rounds.
        min_delta: Minimum decrease in validation loss, in target units, that counts as an improvement.
    """

    shape: WindowShape = HOURLY_WINDOWS
    season: int = 24
    lookback: int | None = None
    non_negative: bool = True
    softplus: bool = False
    scale_on_validation: bool = False
    median_for_unseen: bool = False
    outlier_limit: float = 10.0
    effect_turns: int = 1
    calibration_origins: int = 7
    window_fraction: float = 1.0
    seed: int = 42
    learning_rate: float = 0.8
    ridge: float = 0.003
    smoothing: float = 0.4
    patience: int = 5
    max_rounds: int = 45
    min_delta: float = 1e-4

    def __post_init__(self) -> None:
        if self.shape.history % self.season:
            raise ValueError(
                f"a history of {self.shape.history} steps is no whole number of {self.season}-step cycles"
            )
        if not (0 < self.window_fraction <= 1 and 0 < self.learning_rate <= 1):
            raise ValueError(
                "window_fraction and learning_rate must lie above 0 and at most at 1"
            )
        if (
            self.max_rounds < 1
            or self.patience < 1
            or self.smoothing <= 0
            or self.ridge < 0
        ):
            raise ValueError(
                "max_rounds, patience and smoothing must be positive, and ridge must not be negative"
            )
        if not (
            0 <= self.shape.history - self.seen_steps < self.season
            and self.seen_steps >= self.shape.min_history
        ):
            raise ValueError(
                "the lookback must end within the oldest cycle, and cover the least history"
            )
        if min(self.effect_turns, self.calibration_origins) < 0:
            raise ValueError(
                "effect_turns and calibration_origins must not be negative"
            )

    @property
    def seen_steps(self) -> int:
        """Maximum number of history steps that a forecast depends on."""
        return self.shape.history if self.lookback is None else self.lookback

    def with_history(self, steps: int) -> ForecastSettings:
        """Return a copy with a lookback of ``steps`` and the history length rounded up to whole seasonal cycles."""
        padded_history = math.ceil(steps / self.season) * self.season
        return replace(
            self, shape=replace(self.shape, history=padded_history), lookback=steps
        )


HOURLY = ForecastSettings()
# For models that are saved and reused on later data. Series codes and softplus scales also use the validation period.
LONG_LIVED = ForecastSettings(
    softplus=True, scale_on_validation=True, median_for_unseen=True
)
MONTHLY = ForecastSettings(shape=MONTHLY_WINDOWS, season=12, non_negative=False)
