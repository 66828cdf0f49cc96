"""Naive baseline forecast that repeats the last observed value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from panelworks.functions.sql import array_of, quoted
from panelworks.operators.windows import (
    SEGMENT_STEPS,
    prediction_windows,
    with_segments,
)
from panelworks.panel import PanelSpec, WindowShape


def last_values(panel: DataFrame, spec: PanelSpec, origin: int) -> DataFrame:
    """Return each series' ``last_value`` and row count (``earlier_steps``) over all steps at or before ``origin``."""
    grouped_history = panel.filter(f"{quoted(spec.index)} <= {origin}").groupBy(
        *spec.series
    )
    return grouped_history.agg(
        max_by(spec.target, spec.index).alias("last_value"),
        expr("count(*) AS earlier_steps"),
    )


def naive_forecast(panel: DataFrame, spec: PanelSpec, shape: WindowShape) -> DataFrame:
    """Forecast the final steps of each series in a panel without gaps.

    Returns the series ids, ``horizon``, the step, ``actual`` and ``prediction``.
    """
    id_cols = list(map(quoted, spec.series))
    forecast_df = prediction_windows(panel, spec, shape).selectExpr(
        *id_cols,
        "first_prediction_idx",
        "element_at(history, -1) AS prediction",
        "posexplode(target) AS (_place, actual)",
    )
    step_expr = f"first_prediction_idx + _place AS {quoted(spec.index)}"
    return forecast_df.selectExpr(
        *id_cols, "_place + 1 AS horizon", step_expr, "actual", "prediction"
    )


def backtest_naive_forecast(
    panel: DataFrame,
    spec: PanelSpec,
    shape: WindowShape,
    segment_steps: int = SEGMENT_STEPS,
) -> DataFrame:
    """Compute the naive forecast's ``mae`` per series and ``horizon``, over all ``origins`` with a full horizon.

    The panel must have no gaps. Each segment of a series evaluates its own origins, using only as much overlap with
    adjacent segments as it needs.
    """
    id_cols = list(map(quoted, spec.series))
    index = quoted(spec.index)
    target = quoted(spec.target)
    segments_df = with_segments(
        panel.select(*spec.columns),
        spec,
        shape.min_history - 1,
        shape.horizon,
        segment_steps,
    )
    window = f"OVER (PARTITION BY {', '.join(id_cols)}, segment ORDER BY {index})"
    horizons = range(1, shape.horizon + 1)
    error_exprs = (
        f"abs(lead({target}, {horizon}) {window} - {target}) AS _error{horizon}"
        for horizon in horizons
    )
    in_segment = f"floor({index} / {segment_steps}) = segment"
    origins_df = segments_df.selectExpr(
        "*", f"row_number() {window} AS _seen", *error_exprs
    ).filter(
        f"{in_segment} AND _seen >= {shape.min_history} AND _error{shape.horizon} IS NOT NULL"
    )
    mae_array = array_of(f"avg(_error{horizon})" for horizon in horizons)
    mae_df = origins_df.groupBy(*spec.series).agg(
        expr("count(*) AS origins"), expr(f"{mae_array} AS _means")
    )
    by_horizon_df = mae_df.selectExpr(
        *id_cols, "origins", "posexplode(_means) AS (_place, mae)"
    )
    return by_horizon_df.selectExpr(*id_cols, "_place + 1 AS horizon", "origins", "mae")
