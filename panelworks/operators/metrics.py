"""Forecast evaluation metrics. Each input row holds a forecast's quantiles and its ``actual`` (null if unknown)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from panelworks.functions.quantiles import (
    MEDIAN,
    QUANTILES,
    mean_pinball_loss,
    pinball_loss,
)
from panelworks.functions.sql import array_of, literal, quoted
from panelworks.functions.times import HOURS_PER_DAY, hour_step, step_time
from panelworks.operators.joins import value_as_of
from panelworks.operators.series import union_all

# SQL predicate for whether the actual is between q10 and q90; null if any of the three is null.
IS_COVERED = "IF(isnull(q10 + q90), NULL, actual BETWEEN q10 AND q90)"


def filter_scored_rows(forecasts: DataFrame, prediction: str = MEDIAN) -> DataFrame:
    """Return the rows that have both a prediction and an actual."""
    return forecasts.filter(f"actual IS NOT NULL AND {quoted(prediction)} IS NOT NULL")


def forecast_mae(
    forecasts: DataFrame, group_cols: Sequence[str] = (), prediction: str = MEDIAN
) -> DataFrame:
    """Compute ``scored`` and ``unscored`` row counts, ``mean_actual`` and ``mae``, overall or per group."""
    abs_error = f"abs(actual - {quoted(prediction)})"
    return forecasts.groupBy(*group_cols).agg(
        expr(f"count({abs_error}) AS scored"),
        expr(f"count_if({abs_error} IS NULL) AS unscored"),
        expr(f"avg(IF({abs_error} IS NULL, NULL, actual)) AS mean_actual"),
        expr(f"avg({abs_error}) AS mae"),
    )


def forecast_mae_by_series(
    forecasts: DataFrame, series: Sequence[str], prediction: str = MEDIAN
) -> DataFrame:
    """Compute ``scored``, ``mean_actual`` and ``mae`` for each series with at least one scored row."""
    return forecast_mae(
        filter_scored_rows(forecasts, prediction), series, prediction
    ).drop("unscored")


def pool_series_errors(errors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Roll up per-series ``forecast_mae`` results into larger groups, and count the ``series`` with a scored row."""
    return errors.groupBy(*group_cols).agg(
        expr("sum(scored) AS scored"),
        expr("sum(unscored) AS unscored"),
        expr("count_if(scored > 0) AS series"),
        expr("try_divide(sum(mae * scored), sum(scored)) AS mae"),
    )


def compare_with_baseline(
    forecasts: DataFrame, group_cols: Sequence[str] = (), baseline: str = "last_value"
) -> DataFrame:
    """Compute ``scored``, ``model_mae``, ``baseline_mae`` and ``mae_ratio``, overall or per group.

    ``mae_ratio`` is null when ``baseline_mae`` is 0.
    """
    errors = (
        filter_scored_rows(forecasts)
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS scored"),
            expr(f"avg(abs(actual - {MEDIAN})) AS model_mae"),
            expr(f"avg(abs(actual - {quoted(baseline)})) AS baseline_mae"),
        )
    )
    return errors.selectExpr("*", "try_divide(model_mae, baseline_mae) AS mae_ratio")


def backtest_scores(forecasts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``scored``, ``model_mae``, ``baseline_mae``, pinball ``loss`` and q10-q90 ``coverage`` per group."""
    return (
        filter_scored_rows(forecasts)
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS scored"),
            expr(f"avg(abs(actual - {MEDIAN})) AS model_mae"),
            expr("avg(abs(actual - last_value)) AS baseline_mae"),
            expr(f"avg({mean_pinball_loss()}) AS loss"),
            expr(f"avg(double({IS_COVERED})) AS coverage"),
        )
    )


def _filter_hour_aligned_runs(runs: DataFrame) -> DataFrame:
    """Add the ``_origin`` step and drop runs that do not start on the hour, since their steps never match an actual."""
    return runs.withColumn("_origin", hour_step("origin_time")).filter(
        step_time("_origin") == col("origin_time")
    )


def last_value_at_origins(
    forecasts: DataFrame, actuals: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Return each series' latest actual as of each ``origin_time`` in ``last_value``, omitting origins without one."""
    observations = actuals.selectExpr(
        *map(quoted, series), "time AS origin_time", "actual AS last_value"
    )
    origins = _filter_hour_aligned_runs(forecasts)
    return value_as_of(
        origins, observations, series, "origin_time", "last_value"
    ).filter("last_value IS NOT NULL")


def _unpivot_quantiles(forecasts: DataFrame, keep: Sequence[str]) -> DataFrame:
    structs = (
        f"struct({literal(name)} AS quantile, {level}D AS level, {name} AS value)"
        for name, level in QUANTILES.items()
    )
    unpivoted = forecasts.selectExpr(
        *map(quoted, keep), "actual", f"inline({array_of(structs)})"
    )
    return unpivoted.selectExpr(
        "*", f"{pinball_loss('actual', 'value', 'level')} AS loss"
    )


def quantile_loss(forecasts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the ``scored`` count, mean pinball ``loss`` and empirical ``coverage`` per group and ``quantile``."""
    scored = _unpivot_quantiles(forecasts, group_cols).filter(
        "actual IS NOT NULL AND value IS NOT NULL"
    )
    return scored.groupBy(*group_cols, "quantile").agg(
        expr("count(*) AS scored"),
        expr("avg(loss) AS loss"),
        expr("avg(double(actual <= value)) AS coverage"),
    )


def forecast_vs_actual(
    forecasts: DataFrame,
    actuals: DataFrame,
    series: Sequence[str],
    model_cols: Sequence[str],
    lookback: int,
) -> DataFrame:
    """Combine hourly forecast runs with actuals for plotting. A run is keyed by model, series and ``origin_time``.

    Each run has its forecast rows (``step`` is the horizon) and the actuals for the ``lookback`` hours ending at its
    origin (``step`` <= 0), all with the run's mean pinball loss. Actuals are joined in daily buckets.
    """
    run_keys = [*model_cols, *series, "origin_time"]
    runs = (
        _unpivot_quantiles(forecasts, run_keys)
        .groupBy(*run_keys)
        .agg(avg("loss").alias("run_loss"))
    )
    forecast_rows = forecasts.join(runs, run_keys).withColumnRenamed("horizon", "step")

    hourly_actuals = actuals.withColumn("_hour", hour_step("time"))
    actuals_by_day = hourly_actuals.groupBy(
        *series, expr(f"floor(_hour / {HOURS_PER_DAY}) AS _day")
    ).agg(expr("collect_list(struct(_hour, time, actual)) AS _hours"))
    lookback_days = f"sequence(floor((_origin - {lookback - 1}) / {HOURS_PER_DAY}), floor(_origin / {HOURS_PER_DAY}))"
    history_rows = (
        _filter_hour_aligned_runs(runs)
        .selectExpr("*", f"explode({lookback_days}) AS _day")
        .join(actuals_by_day, [*series, "_day"])
        .selectExpr(*map(quoted, run_keys), "run_loss", "_origin", "inline(_hours)")
        .selectExpr("*", "int(_hour - _origin) AS step")
        .filter(f"step BETWEEN {1 - lookback} AND 0")
    )
    return union_all(forecast_rows, history_rows).select(
        *run_keys, "step", "time", "actual", *QUANTILES, "run_loss"
    )


def actual_vs_predicted_by_variable(
    forecasts: DataFrame,
    group_cols: Sequence[str],
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    num_bins: int = 10,
    prediction: str = MEDIAN,
) -> DataFrame:
    """Compute ``scored``, ``mean_actual`` and ``mean_predicted`` per group, ``variable`` and ``bucket``.

    Categorical columns are bucketed by value. Numeric columns use equal-width bins between their minimum and maximum
    over all scored rows.
    """
    scored = filter_scored_rows(forecasts, prediction)
    buckets = {name: quoted(name) for name in categorical_cols}
    if numeric_cols:
        bounds = scored.selectExpr(
            *(f"array(min({name}), max({name}))" for name in map(quoted, numeric_cols))
        )
        for name, (low, high) in zip(numeric_cols, bounds.collect()[0]):
            bin_index = (
                f"floor({num_bins} * ({quoted(name)} - {low}D) / ({high}D - {low}D))"
            )
            buckets[name] = (
                "0"
                if low == high
                else f"IF({bin_index} = {num_bins}, {num_bins - 1}, {bin_index})"
            )
    structs = array_of(
        f"struct({literal(name)} AS variable, string({sql}) AS bucket)"
        for name, sql in buckets.items()
    )
    unpivoted = scored.selectExpr(
        *map(quoted, [*group_cols, "actual", prediction]), f"inline({structs})"
    )
    return unpivoted.groupBy(*group_cols, "variable", "bucket").agg(
        expr("count(*) AS scored"),
        avg("actual").alias("mean_actual"),
        avg(prediction).alias("mean_predicted"),
    )
