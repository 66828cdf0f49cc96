"""A global quantile regression model shared by all series in a panel.

The model is linear, with one head per horizon and quantile, and is trained on the pinball loss. It forecasts deviations
from each window's seasonal profile, normalized by the window's spread, so it generalizes across series of different
magnitudes and to unseen series. Spark scales the series, splits them into bounded segments and aggregates the per-task
results; only model-sized sums are collected to the driver. Per-series state (scales and effects) stays in a
distributed table.
"""
