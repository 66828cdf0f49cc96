"""Queries that score forecasts from external models against the actuals received so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelworks.folders import materialize, resolve_run_folder, write_report
from panelworks.functions.quantiles import QUANTILES
from panelworks.functions.times import EPOCH, calendar_features, hour_step
from panelworks.jobs.recalibration import recalibrate_bands
from panelworks.jobs.scoring import FORECAST_RUN_KEY, block_actuals, with_actuals
from panelworks.operators import metrics
from panelworks.operators.sketches import approx_quantiles
from panelworks.panel import HOURLY_WINDOWS
from panelworks.sources.tables import ISSUED_FORECASTS, POP_ROWS, read_table


def _read_forecasts_with_actuals(spark: SparkSession, tables: str) -> DataFrame:
    return with_actuals(
        read_table(spark, tables, ISSUED_FORECASTS),
        block_actuals(read_table(spark, tables, POP_ROWS)),
    )


def forecast_mae(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the MAE of each model's median forecast, with counts of scored rows and blocks."""
    block_errors = metrics.forecast_mae(
        _read_forecasts_with_actuals(spark, tables), ["model_name", "census_id"]
    )
    return metrics.pool_series_errors(block_errors, ["model_name"]).withColumnRenamed(
        "series", "blocks"
    )


def forecast_mae_by_block(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the MAE and mean actual per model and block, to show where a model performs poorly."""
    return metrics.forecast_mae_by_series(
        _read_forecasts_with_actuals(spark, tables), ["model_name", "census_id"]
    )


def forecast_quantile_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the pinball loss and coverage of all seven quantiles, by model and horizon."""
    return metrics.quantile_loss(
        _read_forecasts_with_actuals(spark, tables), ["model_name", "horizon"]
    )


def forecast_vs_actual(spark: SparkSession, tables: str) -> DataFrame:
    """Return plot data for each forecast run: a week of history, the actuals, the quantile bands and the loss."""
    actuals = materialize(block_actuals(read_table(spark, tables, POP_ROWS)), "actuals")
    forecasts = with_actuals(
        read_table(spark, tables, ISSUED_FORECASTS).filter("horizon >= 1"), actuals
    )
    forecasts = materialize(forecasts, "scored")
    return metrics.forecast_vs_actual(
        forecasts, actuals, ["census_id"], ["model_name"], HOURLY_WINDOWS.history
    )


def actual_vs_predicted_by_variable(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the mean actual and mean forecast across the values of each feature to reveal systematic bias."""
    scored = metrics.filter_scored_rows(
        _read_forecasts_with_actuals(spark, tables)
    ).selectExpr("model_name", "census_id", "horizon", "time", "actual", "q50")
    # Equal-width bins of elapsed hours do not depend on the origin, so the step needs no rebasing.
    features = materialize(scored, "scored").select(
        "*", *calendar_features("time"), hour_step("time").alias("hours_from_start")
    )
    categorical_columns = [
        "census_id",
        "horizon",
        "hour",
        "day",
        "day_of_week",
        "month",
    ]
    return metrics.actual_vs_predicted_by_variable(
        features, ["model_name"], categorical_columns, ["hours_from_start"]
    )


def forecast_gain_over_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each model with the last-value baseline over the same hours, by horizon."""
    actuals = materialize(block_actuals(read_table(spark, tables, POP_ROWS)), "actuals")
    issued_forecasts = read_table(spark, tables, ISSUED_FORECASTS)
    baselines = metrics.last_value_at_origins(issued_forecasts, actuals, ["census_id"])
    forecasts = with_actuals(issued_forecasts, actuals).join(
        baselines, ["census_id", "origin_time"]
    )
    return metrics.compare_with_baseline(forecasts, ["model_name", "horizon"])


def approx_error_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate quantiles of the signed error per model and horizon, for calibrating quantile bands."""
    errors = metrics.filter_scored_rows(
        _read_forecasts_with_actuals(spark, tables)
    ).selectExpr("*", "actual - q50 AS error")
    return approx_quantiles(errors, ["model_name", "horizon"], "error", count="scored")


def forecast_band_calibration(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    hours: int = HOURLY_WINDOWS.history,
) -> DataFrame:
    """Recalibrate forecast bands for the last ``hours`` from each model's past errors. Write a ``coverage`` report."""
    run_folder = resolve_run_folder(spark, work_dir, "calibration")
    actuals = materialize(block_actuals(read_table(spark, tables, POP_ROWS)), "actuals")
    cutoff = (
        actuals.agg(expr(f"timestampadd(HOUR, {-hours}, max(time))")).first()[0]
        or EPOCH
    )
    issued_forecasts = read_table(spark, tables, ISSUED_FORECASTS)
    forecasts, coverage = recalibrate_bands(
        issued_forecasts, actuals, cutoff, ["census_id"], ["model_name"]
    )
    write_report(coverage, f"{run_folder}/coverage")
    return forecasts.select(
        *FORECAST_RUN_KEY, "horizon", "actual", "errors", *QUANTILES
    )
