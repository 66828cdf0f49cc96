"""Queries for the hourly population panel and its model inputs. Indexes are hours since midnight on the first day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.folders import materialize, resolve_run_folder, write_report
from panelworks.functions.bands import ROLLUP_COUNT_COLUMNS
from panelworks.functions.times import step_time
from panelworks.functions.transforms import SOFTPLUS
from panelworks.jobs.panels import (
    BLOCKS,
    block_measure_panel,
    block_measures,
    block_panel,
    check_block_eligibility,
    extract_valid_totals,
)
from panelworks.operators import windows
from panelworks.operators.baseline import backtest_naive_forecast, naive_forecast
from panelworks.operators.completeness import eligible_series
from panelworks.operators.gaps import handle_missing_steps
from panelworks.operators.metrics import forecast_mae
from panelworks.operators.reshape import unpivot_measures
from panelworks.operators.scaling import (
    encode_categories,
    fit_scales,
    with_fallback_scales,
)
from panelworks.operators.series import (
    StepRange,
    from_midnight,
    keep_series,
    series_mean,
    series_measure_mean,
    sort_by_time,
    time_bounds,
    with_time_features,
)
from panelworks.panel import HOURLY_WINDOWS
from panelworks.sources.tables import POP_ROWS, read_table


def _read_totals(spark: SparkSession, tables: str) -> DataFrame:
    return extract_valid_totals(read_table(spark, tables, POP_ROWS))


def _get_step_range(totals: DataFrame) -> StepRange:
    return from_midnight(time_bounds(totals, BLOCKS))


def _build_filled_panel(totals: DataFrame, last_steps: int | None = None) -> DataFrame:
    return handle_missing_steps(block_panel(totals), BLOCKS, last_steps=last_steps)


def population_panel_build(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Return each eligible block's time-sorted hourly totals with time features. Report the rest in ``left_out``."""
    run_folder = resolve_run_folder(spark, work_dir, "population-panel")
    totals = _read_totals(spark, tables)
    eligibility, step_range = check_block_eligibility(totals)
    write_report(eligibility.filter("NOT eligible"), f"{run_folder}/left_out")
    panel = keep_series(block_panel(totals), eligible_series(eligibility, BLOCKS))
    return with_time_features(sort_by_time(panel, BLOCKS), BLOCKS, step_range.first)


def measure_panel(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot each block's total and two age bands into rows keyed by measure code, and add time features."""
    rows = read_table(spark, tables, POP_ROWS)
    return with_time_features(
        block_measure_panel(rows),
        BLOCKS,
        _get_step_range(extract_valid_totals(rows)).first,
    )


def block_measure_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each block's mean population, in total and by sex and ten-year age band."""
    means = series_measure_mean(
        block_measures(read_table(spark, tables, POP_ROWS), ROLLUP_COUNT_COLUMNS),
        BLOCKS,
        ROLLUP_COUNT_COLUMNS,
    )
    unpivoted = unpivot_measures(means, ROLLUP_COUNT_COLUMNS, "mean_xpop")
    return unpivoted.selectExpr(
        "census_id", "measure", "xpop_id", "steps AS hours", "mean_xpop"
    )


def block_mean_population(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each block's mean population and its first and last observed hour."""
    means = series_mean(block_panel(_read_totals(spark, tables)), BLOCKS)
    summary = means.withColumns(
        {"first_time": step_time("first_step"), "last_time": step_time("last_step")}
    )
    return summary.selectExpr(
        "census_id", "steps AS hours", "mean AS mean_xpop", "first_time", "last_time"
    )


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Split the panel chronologically into training rows and a final 24-hour holdout."""
    totals = _read_totals(spark, tables)
    first_step, last_step = _get_step_range(totals)
    split = windows.holdout_split(
        block_panel(totals), BLOCKS, HOURLY_WINDOWS.horizon, last_step
    )
    return split.selectExpr(
        "census_id",
        f"step - {first_step} AS hours_from_start",
        "xpop",
        f"cutoff - {first_step} AS cutoff",
        "split",
    )


def missing_step_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Forward-fill the missing hours in each block's series."""
    totals = _read_totals(spark, tables)
    step_range = _get_step_range(totals)
    filled = handle_missing_steps(block_panel(totals), BLOCKS)
    return filled.withColumn("time", step_time("step")).selectExpr(
        "census_id",
        "time",
        f"step - {step_range.first} AS hours_from_start",
        "xpop",
        "is_filled",
    )


def population_training_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return all sliding training windows (84 to 168 history hours, 1 to 24 target hours) and their means."""
    totals = _read_totals(spark, tables)
    first_step, last_step = _get_step_range(totals)
    training = _build_filled_panel(
        totals.filter(f"step <= {last_step - HOURLY_WINDOWS.horizon}")
    )
    samples = windows.training_windows(training, BLOCKS, HOURLY_WINDOWS)
    return windows.rebase_window_indexes(samples, first_step).drop("history", "target")


def population_prediction_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return one validation window per block: its last 24 hours and up to a week of preceding history."""
    totals = _read_totals(spark, tables)
    samples = windows.prediction_windows(
        _build_filled_panel(totals, HOURLY_WINDOWS.longest),
        BLOCKS,
        HOURLY_WINDOWS,
        most_steps=HOURLY_WINDOWS.longest,
    )
    return windows.rebase_window_indexes(samples, _get_step_range(totals).first)


def block_codes_and_scales(spark: SparkSession, tables: str) -> DataFrame:
    """Return each block's category code and target scale. Blocks unseen in training get code 0 and the median scale."""
    totals = _read_totals(spark, tables)
    eligibility, step_range = check_block_eligibility(totals)
    training = block_panel(totals).filter(
        f"step <= {step_range.last - HOURLY_WINDOWS.horizon}"
    )
    scales = keep_series(
        fit_scales(training, BLOCKS, SOFTPLUS), eligible_series(eligibility, BLOCKS)
    )
    scales = materialize(scales, "scales")
    encoded = encode_categories(eligibility.select("census_id"), scales, BLOCKS.series)
    return with_fallback_scales(encoded, scales, BLOCKS)


def population_baseline_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last-value forecast for each block's final 24 hours, with per-block and overall MAE."""
    forecasts = naive_forecast(
        _build_filled_panel(_read_totals(spark, tables), HOURLY_WINDOWS.longest),
        BLOCKS,
        HOURLY_WINDOWS,
    )
    block_mae_expr = (
        "avg(abs(actual - prediction)) OVER (PARTITION BY census_id) AS block_mae"
    )
    scored = materialize(forecasts.selectExpr("*", block_mae_expr), "baseline")
    overall_mae = forecast_mae(scored, prediction="prediction").select("mae").scalar()
    result = scored.withColumns({"time": step_time("step"), "overall_mae": overall_mae})
    return result.selectExpr(
        "census_id",
        "horizon",
        "time",
        "actual",
        "prediction",
        "block_mae",
        "overall_mae",
    )


def baseline_backtest_by_horizon(spark: SparkSession, tables: str) -> DataFrame:
    """Run a rolling-origin backtest of the last-value forecast and return the MAE per block and horizon."""
    return backtest_naive_forecast(
        _build_filled_panel(_read_totals(spark, tables)), BLOCKS, HOURLY_WINDOWS
    )
