"""Batch inference with a trained forecasting model."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelworks.forecasting.model import QuantileForecaster
from panelworks.forecasting.segments import (
    transform_target,
    collect_points_sql,
    select_window_columns,
)
from panelworks.functions.quantiles import MEDIAN, QUANTILES
from panelworks.functions.sql import (
    array_of,
    evaluate_once,
    finite_or_default,
    quoted,
    with_expressions,
)
from panelworks.operators.series import time_bounds
from panelworks.operators.windows import around_origins


def _group_origins(origins: Sequence[int], max_span: int) -> dict[int, list[int]]:
    """Split the distinct origins into groups spanning fewer than ``max_span`` steps, keyed by their first origin."""
    start, groups = min(origins), {}
    for origin in sorted(set(origins)):
        start = start if origin - start < max_span else origin
        groups.setdefault(start, []).append(origin)
    return groups


def _collect_history_spans(
    model: QuantileForecaster, panel: DataFrame, origins: Sequence[int]
) -> DataFrame:
    """Collect the window ``points`` and the ``last_values`` at the origins, per series and group of ``origins``.

    Overlapping windows are merged into one span, so a row is shuffled at most twice, however close the origins are.
    """
    spec = model.spec
    settings = model.encoder.settings
    index = quoted(spec.index)
    target = quoted(spec.target)
    groups = _group_origins(origins, model.shape.longest)
    lookahead = model.shape.horizon + max(
        group[-1] - start for start, group in groups.items()
    )
    span_rows = around_origins(
        panel.select(*spec.columns), spec, groups, settings.seen_steps, lookahead
    )
    origin_point_sql = f"IF({index} IN ({', '.join(map(str, origins))}), struct({index} AS step, {target} AS value), NULL)"
    cleaned_rows = with_expressions(
        span_rows,
        {spec.target: finite_or_default(target), "_at_origin": origin_point_sql},
    )
    spans = transform_target(cleaned_rows, spec, settings).groupBy(
        *spec.series, "origin"
    )
    spans = spans.agg(
        expr(collect_points_sql(spec)), expr("collect_list(_at_origin) AS last_values")
    )
    map_entries = ", ".join(
        f"{start}L, {array_of(f'{origin}L' for origin in group)}"
        for start, group in groups.items()
    )
    return with_expressions(
        spans, {"origins": f"map({map_entries})[origin]"}, drop=["origin"]
    )


def history_segments(
    model: QuantileForecaster,
    panel: DataFrame,
    origins: Sequence[int],
    with_future: bool = False,
) -> DataFrame:
    """Build one segment per origin and series, for series with at least one row in that origin's window.

    Values after the origin are excluded unless ``with_future`` is set. A series not seen in training has ``code`` 0
    and null ``effects``. It is scaled by its own history, if any, unless the settings request median scaling.
    ``last_values`` holds the target of each row at the origin.
    """
    spec = model.spec
    settings = model.encoder.settings

    def in_window_sql(lookahead: int) -> str:
        return f"point.step <= origin + {lookahead} AND point.step > origin - {settings.seen_steps}"

    def observed_points_sql(lookahead: int) -> str:
        return f"filter(points, point -> {in_window_sql(lookahead)} AND point.value IS NOT NULL)"

    windows = (
        _collect_history_spans(model, panel, origins)
        .join(model.scales, spec.ids, "left")
        .selectExpr("*", "explode(origins) AS origin")
        .filter(f"exists(points, point -> {in_window_sql(model.shape.horizon)})")
        .withColumn("_past", evaluate_once(expr(observed_points_sql(0))))
    )
    center, scale = model.typical_scale
    use_own_history = (
        "false" if settings.median_for_unseen else "code IS NULL AND size(_past) > 0"
    )
    mean = "aggregate(_past, 0D, (total, point) -> total + point.value) / size(_past)"
    sum_of_squares = (
        "aggregate(_past, 0D, (total, point) -> total + pow(point.value - _mean, 2))"
    )
    stddev = f"IF(array_min(_past.value) < array_max(_past.value), sqrt({sum_of_squares} / (size(_past) - 1)), 0)"
    return windows.withColumn(
        "_mean", evaluate_once(expr(f"IF({use_own_history}, {mean}, NULL)"))
    ).selectExpr(
        *map(quoted, spec.series),
        "coalesce(code, 0) AS code",
        "bigint(size(_past)) AS history_steps",
        f"coalesce(center, _mean, {center}D) AS center",
        f"coalesce(scale, IF(_mean IS NULL, {scale}D, nullif({stddev}, 0)), 1) AS scale",
        "effects",
        f"{observed_points_sql(model.shape.horizon) if with_future else '_past'} AS points",
        "filter(last_values, last -> last.step = origin).value AS last_values",
        "origin",
        "array(origin) AS origins",
    )


def _predict(
    model: QuantileForecaster, segments: DataFrame, *extra_cols: str
) -> DataFrame:
    """Forecast from the output of ``history_segments``, appending the segment columns named in ``extra_cols``."""
    encoder = model.encoder
    weights = model.weights.astype(np.float64)
    widening = model.widening
    metadata_cols = [*model.spec.series, "code", "history_steps", "origin"]
    passthrough_cols = [*metadata_cols, *extra_cols]
    horizons = np.arange(1, model.shape.horizon + 1, dtype=np.int32)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows in encoder.windows(batch):
                values = encoder.forecast(
                    windows, encoder.encode(windows), weights, widening
                )
                columns = (
                    batch.select(passthrough_cols)
                    .take(np.repeat(windows.segment, len(horizons)))
                    .columns
                )
                columns += [
                    np.tile(horizons, len(values)),
                    *values.swapaxes(0, 1).reshape(len(QUANTILES), -1),
                ]
                yield pa.record_batch(
                    columns, names=[*passthrough_cols, "horizon", *QUANTILES]
                )

    placeholder_exprs = ("0 AS horizon", *(f"0D AS {name}" for name in QUANTILES))
    schema = segments.selectExpr(
        *map(quoted, passthrough_cols), *placeholder_exprs
    ).schema.toNullable()
    derived_exprs = (
        "code > 0 AS seen",
        f"origin + horizon AS {quoted(model.spec.index)}",
    )
    forecasts = select_window_columns(segments, *passthrough_cols).mapInArrow(
        predict_partition, schema
    )
    return forecasts.selectExpr(
        *map(quoted, metadata_cols), "horizon", *QUANTILES, *derived_exprs, *extra_cols
    )


def predict_quantiles(
    model: QuantileForecaster, panel: DataFrame, *origins: int
) -> DataFrame:
    """Forecast the steps after each origin, using the history up to and including that origin.

    Returns one row per series, ``origin`` and ``horizon``, with its step, the seven quantiles in the target's units,
    the series' ``code``, whether it was ``seen`` in training, and its number of ``history_steps``.
    """
    return _predict(model, history_segments(model, panel, origins))


def predict_point(
    model: QuantileForecaster, panel: DataFrame, origin: int
) -> DataFrame:
    """Return only the median forecast, as ``prediction``."""
    return predict_quantiles(model, panel, origin).select(
        *model.spec.keys, "horizon", col(MEDIAN).alias("prediction")
    )


def with_actuals(
    forecasts: DataFrame,
    model: QuantileForecaster,
    panel: DataFrame,
    origins: Sequence[int],
) -> DataFrame:
    """Inner join the forecasts made at ``origins`` to the panel, adding its target as ``actual``."""
    spec = model.spec
    actuals = panel.filter(
        f"{quoted(spec.index)} BETWEEN {min(origins) + 1} AND {max(origins) + model.shape.horizon}"
    )
    return forecasts.join(
        actuals.selectExpr(*map(quoted, spec.keys), f"{quoted(spec.target)} AS actual"),
        spec.keys,
    )


def forecast_at_origin(
    model: QuantileForecaster, panel: DataFrame, *origins: int
) -> DataFrame:
    """Backtest from past origins, returning the forecast and ``actual`` for each step present in the panel."""
    return with_actuals(
        predict_quantiles(model, panel, *origins), model, panel, origins
    )


def forecast_unseen_series(
    model: QuantileForecaster, panel: DataFrame, origin: int
) -> DataFrame:
    """Run ``forecast_at_origin`` on only the series not seen in training."""
    return forecast_at_origin(
        model, panel.join(model.scales, model.spec.ids, "left_anti"), origin
    )


def forecast_from(
    model: QuantileForecaster, panel: DataFrame, *origins: int
) -> DataFrame:
    """Forecast from each origin for series with a row at that step and enough history. Adds ``last_value``."""
    has_id = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in model.spec.series)
    segments = history_segments(model, panel, origins).filter(
        f"{has_id} AND history_steps >= {model.shape.min_history}"
    )
    forecasts = _predict(
        model,
        segments.selectExpr("*", "explode(last_values) AS last_value"),
        "last_value",
    )
    return forecasts.selectExpr(
        *map(quoted, dict.fromkeys([*model.spec.series, "origin", *forecasts.columns]))
    )


def forecast_future(
    model: QuantileForecaster, panel: DataFrame, last_step: int | None = None
) -> DataFrame:
    """Run ``forecast_from`` with the panel's last step as the origin."""
    return forecast_from(
        model,
        panel,
        time_bounds(panel, model.spec).last if last_step is None else last_step,
    )
