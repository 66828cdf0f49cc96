"""Grid search over optimizer settings on a single time-based split.

Trials are trained together, so the search costs little more than one model. To search ranges, or settings that affect
input features, see ``study``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from panelworks.folders import write_table
from panelworks.forecasting.model import best_round
from panelworks.forecasting.settings import HOURLY, ForecastSettings
from panelworks.forecasting.training import fit_variants
from panelworks.functions.sql import quoted, create_small_table
from panelworks.operators.baseline import last_values
from panelworks.operators.metrics import forecast_mae
from panelworks.operators.windows import lookback_slice
from panelworks.panel import PanelSpec

DEFAULT_GRID = {"learning_rate": (0.5, 0.9), "ridge": (0.001, 0.1)}
TRIAL_COLUMNS = {
    "trial": "int",
    "params": "string",
    "val_rows": "bigint",
    "val_mae": "double",
    "baseline_mae": "double",
    "is_best": "boolean",
}


def _baseline_mae(
    panel: DataFrame, spec: PanelSpec, settings: ForecastSettings, last_step: int
) -> float | None:
    shape = settings.shape
    window_df = lookback_slice(panel, spec, shape.longest, last_step)
    baseline_df = last_values(window_df, spec, last_step - shape.horizon).filter(
        f"earlier_steps >= {shape.min_history}"
    )
    val_df = lookback_slice(panel, spec, shape.horizon, last_step).selectExpr(
        "*", f"{quoted(spec.target)} AS actual"
    )
    return (
        forecast_mae(val_df.join(baseline_df, spec.ids), prediction="last_value")
        .collect()[0]
        .mae
    )


def run_grid_search(
    panel: DataFrame,
    spec: PanelSpec,
    path: str,
    last_step: int,
    grid: Mapping[str, Sequence[float]] = DEFAULT_GRID,
    settings: ForecastSettings = HOURLY,
) -> DataFrame:
    """Evaluate every combination in ``grid`` on the horizon ending at ``last_step`` and write the trial results."""
    variants = [dict(zip(grid, values)) for values in product(*grid.values())]
    scores = [
        best_round(model.log)
        for model in fit_variants(panel, spec, settings, variants, last_step)
    ]
    baseline_mae = _baseline_mae(panel, spec, settings, last_step)
    best_index = min(range(len(scores)), key=lambda index: scores[index].val_mae)
    trials = [
        (
            index + 1,
            json.dumps(params),
            score.val_rows,
            score.val_mae if score.val_rows else None,
            baseline_mae,
            index == best_index,
        )
        for index, (params, score) in enumerate(zip(variants, scores))
    ]
    return write_table(
        create_small_table(panel.sparkSession, trials, TRIAL_COLUMNS), path
    )


def load_best_settings(
    spark: SparkSession, path: str, settings: ForecastSettings = HOURLY
) -> ForecastSettings:
    """Return ``settings`` overridden with the parameters of the best trial saved at ``path``."""
    (best_trial,) = (
        spark.read.schema("params string, is_best boolean")
        .parquet(path)
        .filter("is_best")
        .collect()
    )
    return replace(settings, **json.loads(best_trial.params))
