"""Panel column specifications and window shapes.

A panel is a DataFrame with one row per series and step. A step is the number of whole hours or months since the Unix
epoch, so it does not depend on which rows are loaded. Indexes relative to the start of the data are derived only
for output.

Raw rows are aggregated into a panel with a map-side combine. After that, the size of a series is bounded by its time
range (at most 8,784 rows per year) regardless of key skew in the raw data. Gap filling can greatly increase a series'
row count, so gap fills, sliding windows and backtests are partitioned into time segments.
"""

from __future__ import annotations

from dataclasses import dataclass

STEP_UNITS = ("hour", "month")


@dataclass(frozen=True)
class PanelSpec:
    """A panel's series ID columns, target column, time index column and step unit."""

    series: tuple[str, ...]
    target: str
    index: str = "step"
    unit: str = "hour"

    def __post_init__(self) -> None:
        if isinstance(self.series, str) or not self.series:
            raise ValueError("series must be a non-empty sequence of column names")
        if self.unit not in STEP_UNITS:
            raise ValueError(f"unit must be one of {STEP_UNITS}, not {self.unit!r}")
        object.__setattr__(self, "series", tuple(self.series))

    @property
    def ids(self) -> list[str]:
        """The columns that identify a series."""
        return list(self.series)

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return [*self.series, self.index]

    @property
    def columns(self) -> list[str]:
        """The key columns and the target column."""
        return [*self.keys, self.target]


@dataclass(frozen=True)
class WindowShape:
    """Window lengths: ``history`` steps followed by ``horizon`` steps. Each minimum defaults to the full length."""

    history: int
    horizon: int
    min_history: int | None = None
    min_horizon: int | None = None

    def __post_init__(self) -> None:
        if self.min_history is None:
            object.__setattr__(self, "min_history", self.history)
        if self.min_horizon is None:
            object.__setattr__(self, "min_horizon", self.horizon)
        if not (
            1 <= self.min_history <= self.history
            and 1 <= self.min_horizon <= self.horizon
        ):
            raise ValueError(f"each minimum must lie between 1 and its maximum: {self}")

    @property
    def longest(self) -> int:
        return self.history + self.horizon

    @property
    def shortest(self) -> int:
        return self.min_history + self.min_horizon


HOURLY_WINDOWS = WindowShape(history=168, horizon=24, min_history=84, min_horizon=1)
MONTHLY_WINDOWS = WindowShape(history=24, horizon=12)
