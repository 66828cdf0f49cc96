"""Forecast quantile levels and pinball loss expressions."""

from __future__ import annotations

# Maps each forecast column to its quantile level.
QUANTILES = {
    "q02": 0.02,
    "q10": 0.1,
    "q25": 0.25,
    "q50": 0.5,
    "q75": 0.75,
    "q90": 0.9,
    "q98": 0.98,
}
MEDIAN = "q50"
# Lower and upper bounds of each central prediction interval, widest first.
BANDS = (("q02", "q98"), ("q10", "q90"), ("q25", "q75"))


def pinball_loss(actual: str, forecast: str, level: str) -> str:
    """Build SQL for one quantile's pinball loss from SQL expressions. At level 0.5 it is half the absolute error."""
    error = f"({actual} - {forecast})"
    return f"greatest({level} * {error}, ({level} - 1) * {error})"


def mean_pinball_loss(actual: str = "actual") -> str:
    """Build SQL for a row's pinball loss, averaged over all quantiles."""
    losses = (
        pinball_loss(actual, name, f"{level}D") for name, level in QUANTILES.items()
    )
    return f"({' + '.join(losses)}) / {len(QUANTILES)}"
