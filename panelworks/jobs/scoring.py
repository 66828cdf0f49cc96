"""Join previously issued forecasts to the actual counts received since."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelworks.functions.quantiles import QUANTILES
from panelworks.functions.sql import finite_or_default, with_expressions
from panelworks.jobs.panels import extract_valid_totals
from panelworks.operators.series import latest_values

FORECAST_RUN_KEY = ["model_name", "census_id", "origin_time"]
BLOCK_HOUR_KEY = ["census_id", "time"]


def with_target_hour(forecasts: DataFrame) -> DataFrame:
    """Add each forecast's target hour as ``time``, and replace NaN and infinite quantiles with null."""
    quantiles = {name: finite_or_default(name) for name in QUANTILES}
    return with_expressions(
        forecasts, quantiles | {"time": "timestampadd(HOUR, horizon, origin_time)"}
    )


def block_actuals(rows: DataFrame) -> DataFrame:
    """Return the most recently received total per block and ``time`` as ``actual``."""
    return latest_values(
        extract_valid_totals(rows).withColumnRenamed("xpop_total", "actual"),
        BLOCK_HOUR_KEY,
        ["actual"],
    )


def with_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Deduplicate forecasts and join the ``actual`` for each target hour, or null if there is no observation."""
    return with_target_hour(
        forecasts.dropDuplicates([*FORECAST_RUN_KEY, "horizon"])
    ).join(actuals, BLOCK_HOUR_KEY, "left")
