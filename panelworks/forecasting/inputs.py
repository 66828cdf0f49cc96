"""Executor-side feature engineering: convert batches of segments into blocks of windows and their feature matrices.

Consecutive windows share all but one seasonal phase, so phase statistics are computed once and looked up per window.
Large blocks are stored column-major, so each operation is vectorized across all windows rather than across one cycle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelworks.forecasting.settings import ForecastSettings

WINDOWS_PER_BLOCK = 1_024
SEGMENTS_PER_SLICE = 256

# Calendar features per step unit, as (mean period in steps, number of harmonics).
CALENDAR_CYCLES = {
    "hour": {
        "hour": (24, 2),
        "day_of_week": (168, 3),
        "day": (730.485, 1),
        "month": (8765.82, 1),
    },
    "month": {"month": (12, 2)},
}
# Number of slots (hours of the week or months of the year) per step unit. A series can have a seasonal effect in each.
EFFECT_SLOTS = {"hour": 168, "month": 12}
# The hourly step of 5 January 1970.
_FIRST_MONDAY = 96

# Lower bound on the spread, even for a perfectly periodic window. Spreads are in standard deviations of the series.
_MIN_SPREAD = 0.01
# Fallback spread for a window with only one observation per phase. Its weight decays as observations are added.
_DEFAULT_SPREAD = 0.5
# Standardized values are clipped to this magnitude so that their sums fit in float32.
_MAX_ABS_VALUE = 1e9
# Fraction of the noise assumed to be proportional to the level.
_PROPORTIONAL_NOISE = 0.8
# Values below this fraction of their usual level are down-weighted as likely outages or suppressed counts.
_DROPOUT_SHARE = 0.25
# Above this many history cycles, a regular sort finds the phase medians faster than an exchange sort.
_MAX_EXCHANGE_SORT_ROWS = 12
# Minimum block size for column-major layout, and minimum mean run length for copying consecutive windows in bulk.
_LEAST_BY_COLUMNS, _LEAST_NEIGHBOURS = 320, 32


class PhaseStats(NamedTuple):
    """Statistics per seasonal phase, i.e. over history values whole cycles apart. The last axis indexes the phases.

    Attributes:
        profile: Median of each phase.
        departures: Residuals from the median, by cycle. Missing values give 0 and likely outages are down-weighted.
        swing: The level that the noise is expected to scale with.
        freedom: Degrees of freedom: the number of observations, minus one for fitting the profile.
    """

    profile: np.ndarray
    departures: np.ndarray
    swing: np.ndarray
    freedom: np.ndarray


class Histories(NamedTuple):
    """The data needed to build features for ``Windows``, materialized as plain arrays that can be replaced."""

    origin: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    history: np.ndarray
    profile: np.ndarray
    effect: np.ndarray


class _SegmentBuffer(NamedTuple):
    """Concatenated data of several segments, shared by all of their windows.

    Attributes:
        values: The standardized value at each step.
        present_before: For each index in ``values``, the number of non-missing values before it.
        phases: Statistics for each step at which a phase of any window starts.
        recent_phases: The same statistics without the oldest value, if the settings mask part of the oldest cycle.
        effects: Each segment's seasonal effects by slot, padded with one horizon of wraparound.
        has_effects: Whether any effect is nonzero.
        time_inputs: Time features, with one row per feature and one column per distinct origin.
    """

    settings: ForecastSettings
    values: np.ndarray
    present_before: np.ndarray
    phases: PhaseStats
    recent_phases: PhaseStats | None
    effects: np.ndarray
    has_effects: bool
    time_inputs: np.ndarray


def _runs(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Copy ``length`` consecutive values from each index in ``starts``. For a matrix, copy them from every row."""
    if values.ndim > 1:
        starts = starts[:, None] + np.arange(0, values.size, values.shape[1])
    # View each run as one void-dtype element so that it is copied in a single operation.
    runs = np.ndarray(
        values.size - length + 1,
        f"V{length * values.itemsize}",
        values,
        strides=values.itemsize,
    )
    return runs[starts.ravel()].view(values.dtype).reshape(*starts.shape, length)


def _allocate_matrix(num_windows: int, width: int) -> np.ndarray:
    """Allocate an uninitialized matrix with one row per window."""
    return np.empty(
        (num_windows, width),
        np.float32,
        "F" if num_windows >= _LEAST_BY_COLUMNS else "C",
    )


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Return row sums as a column. Both layouts use pairwise summation, so rounding does not depend on the block."""
    width = values.shape[1]
    if width < 8 or values.strides[1] == values.itemsize:
        return values.sum(1, keepdims=True)
    if width > 128:
        return _row_sums(values[:, : width // 16 * 8]) + _row_sums(
            values[:, width // 16 * 8 :]
        )
    sums = values.T[: width // 8 * 8].reshape(-1, 8, len(values)).sum(0)
    while len(sums) > 1:
        sums = sums[::2] + sums[1::2]
    return sum(values.T[width // 8 * 8 :], sums).T


@dataclass(frozen=True, eq=False)
class Windows:
    """A block of windows, one per array row. Values are standardized, with NaN for missing steps.

    Each window stores only its offsets into the shared buffer, ``line``. Values are copied out on demand.
    """

    line: _SegmentBuffer
    segment: np.ndarray
    origin: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    future_at: np.ndarray
    phases_at: np.ndarray
    effects_at: np.ndarray
    time_at: np.ndarray

    def take(self, mask: np.ndarray, offset: int = 0) -> Windows:
        """Select windows with a boolean mask that starts at row ``offset``."""
        metadata = (self.segment, self.origin, self.center, self.scale)
        rows = np.flatnonzero(mask) + offset
        buffer_offsets = self.future_at, self.phases_at, self.effects_at, self.time_at
        return Windows(
            self.line, *(field.take(rows, 0) for field in (*metadata, *buffer_offsets))
        )

    def count_present(self, after: int, until: int | np.ndarray) -> np.ndarray:
        """Count each window's non-missing values in the step range ``(origin + after, origin + until]``."""
        return (
            self.line.present_before[self.future_at + until]
            - self.line.present_before[self.future_at + after]
        )

    @cached_property
    def history(self) -> np.ndarray:
        settings = self.line.settings
        history = _runs(
            self.line.values,
            self.future_at - settings.shape.history,
            settings.shape.history,
        )
        history[:, : -settings.seen_steps] = np.nan
        return history

    @cached_property
    def _neighbours(self) -> list[slice]:
        """Row slices for each run of consecutive origins; empty if the block is too small or too fragmented."""
        num_windows = len(self.origin)
        breaks = (
            np.flatnonzero((np.diff(self.origin) != 1) | (np.diff(self.segment) != 0))
            + 1
        )
        if num_windows < max(_LEAST_BY_COLUMNS, _LEAST_NEIGHBOURS * len(breaks)):
            return []
        return [
            slice(*bounds) for bounds in pairwise([0, *breaks.tolist(), num_windows])
        ]

    def _copy(
        self, values: np.ndarray, starts: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Fill ``out`` with ``_runs``. Consecutive windows start one index apart, so each column is a plain slice."""
        if not self._neighbours:
            out[:] = _runs(values, starts, out.shape[-1])
        for rows in self._neighbours:
            offset = starts[rows.start] * values.itemsize
            strides = (values.itemsize, *values.strides)
            out[rows] = np.ndarray(
                out[rows].shape, values.dtype, values, offset, strides
            )
        return out

    @cached_property
    def future(self) -> np.ndarray:
        return self._copy(
            self.line.values,
            self.future_at,
            _allocate_matrix(len(self.origin), self.line.settings.shape.horizon),
        )

    @cached_property
    def effect(self) -> np.ndarray:
        """The series' additive seasonal effect at each horizon."""
        effect = _allocate_matrix(len(self.origin), self.line.settings.shape.horizon)
        effect[:] = _runs(self.line.effects, self.effects_at, effect.shape[1])
        return effect

    def phases(self, departures: np.ndarray | None = None) -> PhaseStats:
        """Copy each window's phase statistics. ``departures`` is an optional output matrix for the residuals."""
        settings = self.line.settings
        num_windows = len(self.origin)
        history = settings.shape.history
        season = settings.season
        departures = (
            _allocate_matrix(num_windows, history) if departures is None else departures
        )
        profile, noise_level, dof = (
            _allocate_matrix(num_windows, season) for _ in range(3)
        )
        phases = PhaseStats(
            profile,
            departures.reshape(num_windows, history // season, season),
            noise_level,
            dof,
        )
        for field, shared in zip(phases, self.line.phases):
            self._copy(shared, self.phases_at, field)
        for field, recent in zip(phases, self.line.recent_phases or ()):
            self._copy(
                recent, self.phases_at, field[..., : history - settings.seen_steps]
            )
        return phases

    def histories(self) -> Histories:
        return Histories(
            self.origin,
            self.center,
            self.scale,
            self.history,
            self.phases().profile,
            self.effect,
        )


class Encoded(NamedTuple):
    """Encoded windows. The standardized forecast is ``base + spread * (inputs @ weights)``."""

    inputs: np.ndarray
    base: np.ndarray
    spread: np.ndarray

    def quantiles(self, weights: np.ndarray) -> np.ndarray:
        """Predict scaled residuals with shape (window, quantile, horizon), sorted to prevent quantile crossing."""
        return np.sort(np.tensordot(self.inputs, weights, 1), axis=1)

    def targets(self, windows: Windows) -> np.ndarray:
        """Return the actuals as residuals from ``base``, scaled by ``spread``."""
        return (windows.future - self.base) / self.spread


def is_present(values: np.ndarray) -> np.ndarray:
    return ~np.isnan(values)


def _softplus(values: np.ndarray) -> np.ndarray:
    return np.maximum(values, 0) + np.log1p(np.exp(-np.minimum(np.abs(values), 50)))


def median_of_present(values: np.ndarray) -> np.ndarray:
    """Return the median along the last axis, ignoring NaN. All-NaN slices give 0, the standardized series mean."""
    sorted_values = np.sort(values)
    count = np.count_nonzero(is_present(sorted_values), axis=-1, keepdims=True)
    low, high = (
        np.take_along_axis(sorted_values, index, -1)
        for index in ((count - 1) // 2, count // 2)
    )
    return np.where(count > 0, (low + high) / 2, 0)[..., 0]


def _gather_cycles(
    line: np.ndarray, starts: np.ndarray, settings: ForecastSettings
) -> np.ndarray:
    """Gather one row per history cycle, where row ``i`` is ``line[starts + i * season]``."""
    cycles = np.empty(
        (settings.shape.history // settings.season, len(starts)), line.dtype
    )
    for i, row in enumerate(cycles):
        # All indices are in bounds, but only the non-raising modes write to ``out`` without buffering.
        line[i * settings.season :].take(starts, out=row, mode="clip")
    return cycles


def _cycle_medians(cycles: np.ndarray) -> np.ndarray:
    """Compute ``median_of_present`` along the first axis. An odd-even exchange sort is faster for a few long rows."""
    if len(cycles) > _MAX_EXCHANGE_SORT_ROWS:
        return median_of_present(cycles.T)
    rows = list(cycles)
    for sort_pass in range(len(cycles)):
        for i in range(sort_pass % 2, len(cycles) - 1, 2):
            # ``maximum`` propagates NaN and ``fmin`` does not, so missing values sort last.
            rows[i : i + 2] = np.fmin(*rows[i : i + 2]), np.maximum(*rows[i : i + 2])
    medians = np.zeros_like(rows[0])
    for rank, row in enumerate(rows):
        np.add(
            rows[rank // 2], rows[(rank + 1) // 2], out=medians, where=is_present(row)
        )
    return medians / 2


def calendar_fractions(steps: np.ndarray, unit: str) -> dict[str, np.ndarray]:
    """Return the elapsed fraction (0 to 1) of the calendar day, week, month and year at each step."""
    if unit == "month":
        return {"month": steps % 12 / 12}
    months = steps.astype("datetime64[h]").astype("datetime64[M]")
    month_start, month_end = (
        month.astype("datetime64[h]").astype(np.int64) for month in (months, months + 1)
    )
    day = (steps - month_start) / (month_end - month_start)
    month = (months.astype(np.int64) % 12 + day) / 12
    return {
        "hour": steps % 24 / 24,
        "day_of_week": (steps - _FIRST_MONDAY) % 168 / 168,
        "day": day,
        "month": month,
    }


def _magnitude(
    values: np.ndarray, center: np.ndarray, scale: np.ndarray, softplus: bool
) -> np.ndarray:
    """Return the original magnitude of standardized values, in units of ``scale``."""
    uncentered = values - (-center / scale).clip(
        -_MAX_ABS_VALUE, _MAX_ABS_VALUE
    ).astype(np.float32)
    if not softplus:
        return np.abs(uncentered, out=uncentered)
    clipped_scale = scale.clip(1 / _MAX_ABS_VALUE, _MAX_ABS_VALUE).astype(np.float32)
    return _softplus(uncentered * clipped_scale) / clipped_scale


def _compute_phase_stats(
    cycles: np.ndarray,
    magnitudes: np.ndarray,
    profile: np.ndarray,
    center: np.ndarray,
    scale: np.ndarray,
    softplus: bool,
) -> PhaseStats:
    """Compute phase statistics from ``cycles`` and their ``magnitudes``. The other arrays have no cycle axis."""
    level = _magnitude(profile, center, scale, softplus) + 1e-6
    # Inverse softplus expands the range of small values, which also amplifies their noise.
    noise_level = (
        level / -np.expm1(-level * scale).astype(np.float32) if softplus else level
    )
    is_missing = np.isnan(cycles)
    damping = magnitudes / (_DROPOUT_SHARE * level[..., None, :])
    residuals = cycles - profile[..., None, :]
    residuals *= np.square(np.minimum(damping, 1, out=damping), out=damping)
    residuals[is_missing] = 0
    return PhaseStats(
        profile,
        residuals,
        noise_level,
        np.maximum(cycles.shape[-2] - 1 - is_missing.sum(-2, np.float32), 0),
    )


def _estimate_noise_scales(phases: PhaseStats) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each window's spread and the relative noise factor of each of its phases.

    The spread is the mean absolute residual. ``phases.departures`` is divided by both in place.
    """
    _, residuals, noise_level, dof = phases
    noise_factor = (
        1
        - _PROPORTIONAL_NOISE
        + _PROPORTIONAL_NOISE
        * noise_level
        / (_row_sums(noise_level) / noise_level.shape[1])
    )
    residuals /= noise_factor[:, None]
    dof = dof.sum(1, keepdims=True)
    spread = _row_sums(np.abs(residuals.reshape(len(noise_factor), -1))) / np.maximum(
        dof, 1
    )
    spread = spread + _MIN_SPREAD + _DEFAULT_SPREAD / (1 + dof) ** 2
    residuals /= spread[:, None]
    return spread, noise_factor


def widen_bands(quantiles: np.ndarray, widening: np.ndarray) -> np.ndarray:
    """Widen each prediction interval on both sides by its ``widening`` per horizon. Bounds never cross the median."""
    num_bands = len(widening)
    median = quantiles[:, [num_bands]]
    lower = quantiles[:, :num_bands] - widening
    upper = quantiles[:, num_bands + 1 :] + widening[::-1]
    return np.sort(
        np.hstack([np.minimum(lower, median), median, np.maximum(upper, median)]),
        axis=1,
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes segments as model features. ``first_step`` and ``last_step`` bound the training period.

    ``common_effects`` holds the default seasonal effects, by slot, for series without their own. Empty means all zeros.
    """

    settings: ForecastSettings
    unit: str
    first_step: int
    last_step: int
    common_effects: tuple[float, ...] = ()

    def _effect_table(self, segments: pa.RecordBatch) -> np.ndarray:
        """Return each segment's seasonal effects by slot."""
        table = np.full(
            (len(segments), EFFECT_SLOTS[self.unit]),
            self.common_effects or 0,
            np.float32,
        )
        if "effects" in segments.schema.names:
            effects = segments["effects"]
            table[effects.is_valid().to_numpy(zero_copy_only=False)] = (
                effects.flatten().to_numpy().reshape(-1, table.shape[1])
            )
        return table

    def common_effect(self, windows: Histories) -> np.ndarray:
        """Look up ``common_effects`` for each window and horizon."""
        steps = windows.origin[:, None] + np.arange(1, self.settings.shape.horizon + 1)
        return np.array(self.common_effects or [0], np.float32)[
            steps % max(len(self.common_effects), 1)
        ]

    def _line_up(
        self, segments: pa.RecordBatch, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate each segment's standardized values for steps ``first`` to ``last`` into one flat buffer.

        Also returns the per-segment offset to add to a step to get its buffer index.
        """
        lengths = last - first + 1
        offsets = lengths.cumsum() - lengths - first
        steps, values = (
            field.to_numpy(zero_copy_only=False)
            for field in segments["points"].flatten().flatten()
        )
        counts = segments["points"].value_lengths().to_numpy()
        center, scale = (
            segments[name].to_numpy().repeat(counts) for name in ("center", "scale")
        )
        in_range = (steps >= first.repeat(counts)) & (steps <= last.repeat(counts))
        buffer = np.full(lengths.sum(), np.nan, np.float32)
        buffer[(steps + offsets.repeat(counts))[in_range]] = (
            (values - center) / scale
        )[in_range].clip(-_MAX_ABS_VALUE, _MAX_ABS_VALUE)
        return buffer, offsets

    def _all_windows(self, segments: pa.RecordBatch, segment_offset: int) -> Windows:
        """Build all windows for a slice of segments, numbering the segments from ``segment_offset``."""
        settings = self.settings
        shape = self.settings.shape
        num_slots = EFFECT_SLOTS[self.unit]
        flat_origins = segments["origins"].flatten()
        origin_counts = segments["origins"].value_lengths().to_numpy()
        origins = flat_origins.to_numpy()
        encoded_origins = flat_origins.dictionary_encode()
        segment_ids = np.arange(len(segments))
        first = origins[origin_counts.cumsum() - origin_counts]
        last = origins[origin_counts.cumsum() - 1]
        values, offsets = self._line_up(
            segments, first - shape.history + 1, last + shape.horizon
        )
        center = segments["center"].to_numpy()
        scale = segments["scale"].to_numpy()

        phase_counts = last - first + settings.season
        phase_offsets = phase_counts.cumsum() - phase_counts - first
        starts = np.arange(phase_counts.sum()) + (
            offsets - shape.history + 1 - phase_offsets
        ).repeat(phase_counts)
        lengths = last - first + shape.longest
        magnitudes = _magnitude(
            values, center.repeat(lengths), scale.repeat(lengths), settings.softplus
        )
        cycles, magnitudes = (
            _gather_cycles(buffer, starts, settings) for buffer in (values, magnitudes)
        )
        scaling = (
            center.repeat(phase_counts),
            scale.repeat(phase_counts),
            settings.softplus,
        )
        phases = _compute_phase_stats(
            cycles, magnitudes, _cycle_medians(cycles), *scaling
        )
        recent_phases = None
        if settings.seen_steps < shape.history:
            cycles[0] = np.nan
            recent_phases = _compute_phase_stats(
                cycles, magnitudes, _cycle_medians(cycles), *scaling
            )

        effects = self._effect_table(segments).take(
            range(num_slots + shape.horizon), 1, mode="wrap"
        )
        present_before = np.concatenate([[0], is_present(values).cumsum()])
        unique_origins = encoded_origins.dictionary.to_numpy()
        time_indices = encoded_origins.indices.to_numpy().astype(np.intp)
        time_features = np.ascontiguousarray(self._time_columns(unique_origins).T)
        return Windows(
            _SegmentBuffer(
                settings,
                values,
                present_before,
                phases,
                recent_phases,
                effects.ravel(),
                effects.any(),
                time_features,
            ),
            segment=(segment_ids + segment_offset).repeat(origin_counts),
            origin=origins,
            center=center.repeat(origin_counts)[:, None],
            scale=scale.repeat(origin_counts)[:, None],
            future_at=origins + (offsets + 1).repeat(origin_counts),
            phases_at=origins + phase_offsets.repeat(origin_counts),
            effects_at=(segment_ids * effects.shape[1]).repeat(origin_counts)
            + ((unique_origins + 1) % num_slots)[time_indices],
            time_at=time_indices,
        )

    def windows(self, segments: pa.RecordBatch) -> Iterator[Windows]:
        """Yield blocks of windows at each segment's sorted ``origins``, using its ``points``, scaling and any ``effects``.

        Validation windows (one per series) are yielded in separate blocks so that they can be scored together.
        """
        for segment_offset in range(0, segments.num_rows, SEGMENTS_PER_SLICE):
            windows = self._all_windows(
                segments.slice(segment_offset, SEGMENTS_PER_SLICE), segment_offset
            )
            is_validation = windows.origin == self.last_step
            for block_start in range(0, len(is_validation), WINDOWS_PER_BLOCK):
                if (
                    non_validation := ~is_validation[
                        block_start : block_start + WINDOWS_PER_BLOCK
                    ]
                ).any():
                    yield windows.take(non_validation, block_start)
            if is_validation.any():
                yield windows.take(is_validation)

    def has_history(self, windows: Windows) -> np.ndarray:
        """Return a mask of the windows with enough history for training or scoring."""
        return (
            windows.count_present(-self.settings.seen_steps, 0)
            >= self.settings.shape.min_history
        )

    def for_training(self, windows: Windows) -> tuple[Windows, np.ndarray]:
        """Return the windows usable for training and a mask of their future steps observed in the training period."""
        shape = self.settings.shape
        steps_in_period = (self.last_step - windows.origin).clip(0, shape.horizon)
        is_usable = self.has_history(windows) & (
            windows.count_present(0, steps_in_period) >= shape.min_horizon
        )
        windows = windows.take(is_usable)
        steps_in_period = steps_in_period[is_usable]
        is_observed = is_present(windows.future)
        truncated_rows = np.flatnonzero(steps_in_period < shape.horizon)
        is_observed[truncated_rows] &= (
            np.arange(shape.horizon) < steps_in_period[truncated_rows, None]
        )
        return windows, is_observed

    def _time_inputs(self, origin: np.ndarray) -> dict[str, np.ndarray]:
        """Build a trend feature and Fourier terms for the first forecast step. Per-horizon weights shift their phase."""
        elapsed = (origin - self.first_step) / max(self.last_step - self.first_step, 1)
        features = {"elapsed": elapsed.clip(0, 1).astype(np.float32)[:, None]}
        for name, fraction in calendar_fractions(
            origin.astype(np.int64) + 1, self.unit
        ).items():
            angles = np.outer(
                2 * np.pi * fraction, range(1, CALENDAR_CYCLES[self.unit][name][1] + 1)
            ).astype(np.float32)
            features[name] = np.hstack([np.sin(angles), np.cos(angles)])
        return features

    def _time_columns(self, origin: np.ndarray) -> np.ndarray:
        return np.hstack(list(self._time_inputs(origin).values()))

    def _own_phases(self, histories: Histories, departures: np.ndarray) -> PhaseStats:
        """Compute the equivalent of ``Windows.phases`` for histories that have no shared buffer."""
        cycles = histories.history.reshape(
            len(histories.origin), -1, self.settings.season
        )
        scaling = histories.center, histories.scale, self.settings.softplus
        phases = _compute_phase_stats(
            cycles,
            _magnitude(histories.history, *scaling).reshape(cycles.shape),
            histories.profile,
            *scaling,
        )
        departures[:] = phases.departures.reshape(departures.shape)
        return phases._replace(departures=departures.reshape(cycles.shape))

    def encode(self, windows: Windows | Histories) -> Encoded:
        """Build the feature matrix for a block of windows, along with the baseline and spread at each horizon.

        All features are bounded and follow the order of ``input_names``. The widest groups are computed in place.
        """
        shape = self.settings.shape
        season = self.settings.season
        limit = self.settings.outlier_limit
        has_buffer = isinstance(windows, Windows)
        time_features = (
            windows.line.time_inputs.take(windows.time_at, 1).T
            if has_buffer
            else self._time_columns(windows.origin)
        )
        ends = list(
            accumulate([1, shape.history, season, 1, 1, 1, 1, time_features.shape[1]])
        )
        features = _allocate_matrix(len(time_features), ends[-1])
        intercept, residuals, roughness, *other_groups = (
            features[:, start:end] for start, end in pairwise([0, *ends])
        )
        if has_buffer:
            phases = windows.phases(residuals)
            num_present = windows.count_present(-self.settings.seen_steps, 0)
        else:
            phases = self._own_phases(windows, residuals)
            num_present = is_present(windows.history).sum(1)
        spread, noise_factor = _estimate_noise_scales(phases)
        profile, phase_spread = phases.profile, spread * noise_factor
        padded = np.hstack([profile[:, -1:], profile, profile[:, :1]])
        standardized_zero = (
            (-windows.center / windows.scale)
            .clip(-_MAX_ABS_VALUE, _MAX_ABS_VALUE)
            .astype(np.float32)
        )
        history_features = (
            np.tanh(np.log(spread) / 3),
            (shape.history - num_present[:, None]) / shape.history,
        )
        series_features = np.tanh(standardized_zero / 8), np.tanh(
            np.log(windows.scale) / 8
        )

        intercept[:] = 1
        residuals.clip(-limit, limit, out=residuals)
        ((profile - (padded[:, :-2] + padded[:, 2:]) / 2) / phase_spread).clip(
            -limit / 2, limit / 2, out=roughness
        )
        for columns, values in zip(
            other_groups,
            (*history_features, *series_features, time_features),
            strict=True,
        ):
            columns[:] = values
        if shape.horizon != season:
            profile, phase_spread = (
                array[:, np.arange(shape.horizon) % season]
                for array in (profile, phase_spread)
            )
        baseline = (
            profile
            if has_buffer and not windows.line.has_effects
            else profile + windows.effect
        )
        return Encoded(features, baseline, phase_spread)

    def input_names(self) -> np.ndarray:
        """Return the feature group name for each column of the feature matrix."""
        widths = {
            "intercept": 1,
            "history": self.settings.shape.history + self.settings.season + 2,
            "series": 2,
        }
        widths |= {
            name: block.shape[1]
            for name, block in self._time_inputs(np.ones(1)).items()
        }
        return np.repeat(list(widths), list(widths.values()))

    def restore(
        self, windows: Windows | Histories, standardized: np.ndarray
    ) -> np.ndarray:
        """Inverse-transform standardized values with shape (window, quantile, horizon) to the target's units."""
        values = standardized * windows.scale[:, None] + windows.center[:, None]
        return _softplus(values) if self.settings.softplus else values

    def forecast(
        self,
        windows: Windows | Histories,
        encoded: Encoded,
        weights: np.ndarray,
        widening: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return forecasts in the target's units, with shape (window, quantile, horizon)."""
        quantiles = encoded.quantiles(weights)
        if widening is not None:
            quantiles = widen_bands(quantiles, widening)
        values = self.restore(
            windows, encoded.base[:, None] + encoded.spread[:, None] * quantiles
        )
        return np.maximum(values, 0) if self.settings.non_negative else values
