"""Ingest, prepare, forecast and score panel time series on Spark."""

import sys

from pyspark import cloudpickle

from panelworks.panel import HOURLY_WINDOWS, MONTHLY_WINDOWS, PanelSpec, WindowShape

__all__ = ["HOURLY_WINDOWS", "MONTHLY_WINDOWS", "PanelSpec", "WindowShape"]

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
