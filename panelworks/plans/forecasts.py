"""Pipelines to train, run and evaluate the quantile forecaster. Models, forecasts and reports go to ``work_dir``."""

from __future__ import annotations

import datetime as dt
import logging
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, when

from panelworks.folders import (
    materialize,
    resolve_run_folder,
    scratch_path,
    write_report,
    write_table,
)
from panelworks.forecasting.boosting import BoostedForecaster, fit_boosted_forecaster
from panelworks.forecasting.calibration import recalibrate
from panelworks.forecasting.effects import series_effects
from panelworks.forecasting.importance import feature_importance, history_importance
from panelworks.forecasting.model import QuantileForecaster, best_round
from panelworks.forecasting.prediction import (
    forecast_at_origin,
    forecast_from,
    forecast_future,
    forecast_unseen_series,
    predict_point,
    with_actuals,
)
from panelworks.forecasting.settings import HOURLY, LONG_LIVED, MONTHLY
from panelworks.forecasting.study import (
    DEFAULT_RANGES,
    LogRange,
    Ranges,
    Study,
    tune_forecaster,
)
from panelworks.forecasting.training import fit_quantile_forecaster, select_best_model
from panelworks.forecasting.tuning import load_best_settings, run_grid_search
from panelworks.functions.quantiles import QUANTILES
from panelworks.functions.sql import create_small_table
from panelworks.functions.times import (
    EPOCH,
    HOURS_PER_DAY,
    calendar_features,
    day_steps,
    step_time,
)
from panelworks.jobs.holdout import (
    forecast_holdout,
    forecast_with_baseline,
    report_errors,
    score_model,
    score_saved_model,
)
from panelworks.jobs.ingest import ingest_daily, write_daily_parquet
from panelworks.jobs.issuing import (
    forecast_with_saved_model,
    issue_forecasts,
    with_known_actuals,
)
from panelworks.jobs.panels import (
    BLOCK_MEASURES,
    BLOCKS,
    METERS,
    STATIONS,
    TRAFFIC_YEARS,
    block_measure_panel,
    block_panel,
    extract_valid_totals,
    eligible_block_panel,
    export_station_panel,
    filter_eligible_blocks,
    truncate_meter_panel,
    meter_hours,
    month_span,
    filter_date_range,
)
from panelworks.jobs.store_forecast import forecast_from_store
from panelworks.operators.baseline import last_values
from panelworks.operators.cleaning import filter_valid_rows
from panelworks.operators.metrics import (
    actual_vs_predicted_by_variable,
    backtest_scores,
    compare_with_baseline,
    forecast_vs_actual,
    quantile_loss,
)
from panelworks.operators.sampling import (
    DEFAULT_SEED,
    sample_series,
    sample_unseen_series,
)
from panelworks.operators.series import (
    filter_time_range,
    keep_series,
    series_mean,
    time_bounds,
    union_all,
    with_time_features,
)
from panelworks.operators.windows import lookback_slice
from panelworks.plans.meters import FIRST_PREDICTED_INDEX, STUDY_PERIOD
from panelworks.sources.tables import (
    METER_LINES,
    POP_FILES,
    POP_ROWS,
    read_table,
    read_traffic_sheet,
)

logger = logging.getLogger(__name__)

HORIZON = HOURLY.shape.horizon
MIN_HISTORY = HOURLY.shape.min_history
RECENT_DAYS = 14
QUICK_RETRAINING_CONFIG = replace(HOURLY, window_fraction=0.5)
LOW_LEARNING_RATE_CONFIG = replace(HOURLY, learning_rate=0.5)
METER_SEARCH_RANGES = DEFAULT_RANGES | {"learning_rate": LogRange(0.001, 0.1)}
SHORT_TRIAL_CONFIG = replace(HOURLY, max_rounds=16)


def _load_meter_panel(spark: SparkSession, tables: str) -> tuple[DataFrame, int, int]:
    """Return the materialized meter panel, the table's first hour, and the last hour of any series."""
    hourly = meter_hours(read_table(spark, tables, METER_LINES))
    return materialize(hourly.panel(), "panel"), hourly.span.first, hourly.last_live


def _load_or_train_meter_model(
    panel: DataFrame, last_step: int, work_dir: str | None, saved: str | None
) -> QuantileForecaster:
    """Load the model at path ``saved``. If no path is given, train one up to ``last_step``, save it and reload it."""
    spark = panel.sparkSession
    if saved is not None:
        return QuantileForecaster.load(spark, saved)
    return select_best_model(
        panel,
        METERS,
        f"{resolve_run_folder(spark, work_dir, 'forecast')}/model",
        HOURLY,
        last_step,
    )


def _format_hourly_forecasts(
    forecasts: DataFrame, ids: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    timestamped = forecasts.withColumn("time", step_time("step"))
    return timestamped.selectExpr(
        *ids, "time", "horizon", "actual", *extra_cols, *QUANTILES
    )


def population_forecast(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Train a global model on all eligible blocks and forecast the held-out last 24 hours at seven quantiles."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step, _ = eligible_block_panel(read_table(spark, tables, POP_ROWS))
    return _format_hourly_forecasts(
        forecast_holdout(panel, BLOCKS, last_step, folder), BLOCKS.series
    )


def population_forecast_recent(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain on half the windows of the last two weeks. Blocks with gaps are skipped and reported in ``left_out``."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    n_hours = RECENT_DAYS * HOURS_PER_DAY
    rows = read_table(spark, tables, POP_ROWS)
    latest_dates = materialize(
        filter_valid_rows(rows).groupBy("census_id").agg(expr("max(dt) AS dt")),
        "blocks",
    )
    last_day = latest_dates.agg(F.max("dt")).first()[0] or EPOCH.date()
    first_day = dt.date.fromordinal(max(last_day.toordinal() - RECENT_DAYS + 1, 1))
    _, last_step = day_steps(first_day, last_day)
    recent = materialize(
        block_panel(extract_valid_totals(filter_date_range(rows, first_day, last_day))),
        "recent",
    )
    blocks = latest_dates.join(series_mean(recent, BLOCKS), BLOCKS.ids, "left")
    gaps = blocks.selectExpr(
        "census_id", f"{n_hours} - coalesce(steps, 0) AS missing_hours"
    ).filter("missing_hours > 0")
    panel = recent.join(
        write_report(gaps, f"{folder}/left_out"), BLOCKS.ids, "left_anti"
    )
    return _format_hourly_forecasts(
        forecast_holdout(panel, BLOCKS, last_step, folder, QUICK_RETRAINING_CONFIG),
        BLOCKS.series,
    )


def population_forecast_unseen(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    fraction: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on a small sample of blocks and forecast all blocks, including those unseen in training."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, ids, last_step, _ = eligible_block_panel(read_table(spark, tables, POP_ROWS))
    train_ids = materialize(sample_series(ids, fraction, seed, at_least=1), "sample")
    forecasts = forecast_holdout(panel, BLOCKS, last_step, folder, sample=train_ids)
    return _format_hourly_forecasts(forecasts, BLOCKS.series, "seen")


def unseen_sample_mae(
    spark: SparkSession,
    tables: str,
    train_fraction: float = 0.05,
    test_fraction: float = 0.25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure generalization: train on a few blocks and return model and baseline MAE per block of an unseen sample."""
    panel, ids, last_step, _ = eligible_block_panel(read_table(spark, tables, POP_ROWS))
    train_ids = materialize(
        sample_series(ids, train_fraction, seed, at_least=1), "sample"
    )
    model = fit_quantile_forecaster(
        keep_series(panel, train_ids), BLOCKS, HOURLY, last_step - HORIZON
    )
    test_panel = keep_series(
        panel, sample_unseen_series(ids, train_ids, test_fraction, seed)
    )
    forecasts = forecast_unseen_series(model, test_panel, last_step - HORIZON)
    return compare_with_baseline(
        forecasts.join(
            last_values(test_panel, BLOCKS, last_step - HORIZON), BLOCKS.ids
        ),
        BLOCKS.series,
    )


def population_forecast_plot(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Return plot data for the holdout forecast: a week of history, prediction intervals and loss per block."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step, _ = eligible_block_panel(read_table(spark, tables, POP_ROWS))
    time_cols = {
        "time": step_time("step"),
        "origin_time": step_time(lit(last_step - HORIZON)),
    }
    forecasts = forecast_holdout(panel, BLOCKS, last_step, folder).withColumns(
        time_cols
    )
    actuals = panel.withColumns(time_cols).selectExpr(
        "census_id", "time", "xpop AS actual"
    )
    return forecast_vs_actual(
        forecasts.drop("step"), actuals, BLOCKS.series, [], HOURLY.shape.history
    )


def measure_forecast(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Forecast the total population and two age bands of every eligible block with one shared model."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step, _ = filter_eligible_blocks(
        block_measure_panel(read_table(spark, tables, POP_ROWS))
    )
    forecasts = forecast_holdout(
        panel, BLOCK_MEASURES, last_step, folder, report_by=["xpop_id"]
    )
    return _format_hourly_forecasts(forecasts, BLOCK_MEASURES.series)


def daily_store_forecast(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    store: str | None = None,
    first_day: dt.date = dt.date(2024, 2, 1),
    last_day: dt.date = dt.date(2024, 2, 29),
    measure: str = "xpop_m_10to19",
) -> DataFrame:
    """Ingest CSV files and typed rows into a daily ``store``; forecast ``measure`` for the period's last 24 hours."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    root = store or f"{folder}/daily"
    ingest_daily(read_table(spark, tables, POP_FILES), root, reload=False)
    write_daily_parquet(read_table(spark, tables, POP_ROWS), root, POP_ROWS.name)
    return _format_hourly_forecasts(
        forecast_from_store(spark, root, first_day, last_day, folder, measure),
        BLOCKS.series,
    )


def saved_model_daily_forecasts(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    model: str | None = None,
    days: int = 8,
) -> DataFrame:
    """Generate and store a forecast from each of the last ``days`` days with one saved model, including unseen blocks.

    If no ``model`` path is given, a model is first trained on data through the earliest origin. Otherwise, ``work_dir``
    may point to an earlier run, whose forecasts from other origins are preserved.
    """
    folder = (
        work_dir
        if model and work_dir
        else resolve_run_folder(spark, work_dir, "forecast")
    )
    panel = materialize(
        block_panel(extract_valid_totals(read_table(spark, tables, POP_ROWS))), "panel"
    )
    last_step = time_bounds(panel, BLOCKS).last
    origins = [last_step - days_ago * HOURS_PER_DAY for days_ago in range(days)]
    if model is None:
        model = f"{folder}/model"
        fit_quantile_forecaster(panel, BLOCKS, LONG_LIVED, min(origins)).save(model)
    forecasts = issue_forecasts(model, panel, origins, f"{folder}/forecasts")
    forecasts = with_known_actuals(
        forecasts,
        filter_time_range(panel, "step", *time_bounds(forecasts, BLOCKS)),
        BLOCKS,
    )
    timestamped = forecasts.withColumns(
        {"origin_time": step_time("origin"), "time": step_time("step")}
    )
    return timestamped.selectExpr(
        "census_id", "origin_time", "horizon", "time", "actual", "code", *QUANTILES
    )


def saved_model_scoring(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Return the per-block holdout MAE of the baseline, a newly fitted model, and that model after save and reload."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step, _ = eligible_block_panel(read_table(spark, tables, POP_ROWS))
    origin = last_step - HORIZON
    path = f"{folder}/model"
    model = fit_quantile_forecaster(panel, BLOCKS, HOURLY, origin)
    model.save(path)
    loaded_scores = score_saved_model(path, panel, origin).selectExpr(
        "census_id", "model_mae AS loaded_mae"
    )
    scores = score_model(model, panel, origin).join(loaded_scores, "census_id")
    return scores.selectExpr(
        "census_id",
        "int(scored) AS hours",
        "baseline_mae",
        "model_mae AS fitted_mae",
        "loaded_mae",
    )


def population_model_backtest(
    spark: SparkSession,
    tables: str,
    model: str | None = None,
    days: int = 5,
    every_hours: int = 6,
) -> DataFrame:
    """Run a rolling-origin backtest over the last ``days`` days and report errors and interval coverage by horizon.

    ``bands`` identifies the intervals: uncalibrated, calibrated in training, or recalibrated on the week before the
    first origin. If no ``model`` path is given, a model is first trained on data up to that origin.
    """
    panel, _, last_step, _ = eligible_block_panel(read_table(spark, tables, POP_ROWS))
    first_origin = last_step - days * HOURS_PER_DAY
    forecaster = (
        QuantileForecaster.load(spark, model)
        if model
        else fit_quantile_forecaster(panel, BLOCKS, HOURLY, first_origin)
    )
    origins = range(first_origin, last_step - HORIZON + 1, every_hours)
    calibration_origins = range(
        first_origin - HOURLY.shape.history, first_origin - HORIZON + 1, every_hours
    )
    models = {
        "trained": forecaster.uncalibrated(),
        "calibrated": forecaster,
        "recalibrated": recalibrate(forecaster, panel, calibration_origins),
    }
    forecasts = (
        forecast_from(models[name], panel, *origins).withColumn("bands", lit(name))
        for name in models
    )
    return backtest_scores(
        with_actuals(union_all(*forecasts), forecaster, panel, origins),
        ["bands", "horizon"],
    )


def block_seasonal_effects(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Return each block's mean absolute and largest seasonal effect, in people, from a new or saved ``model``.

    ``day_of_week`` and ``hour`` locate the largest effect. Blocks without effects get zeros and nulls.
    """
    panel, _, last_step, _ = eligible_block_panel(read_table(spark, tables, POP_ROWS))
    forecaster = (
        QuantileForecaster.load(spark, model)
        if model
        else fit_quantile_forecaster(panel, BLOCKS, HOURLY, last_step)
    )
    summary = (
        series_effects(forecaster)
        .groupBy("code")
        .agg(
            expr("avg(abs(effect)) AS mean_effect"),
            expr("max(struct(abs(effect), slot, effect)) AS largest"),
        )
    )
    blocks = forecaster.scales.join(summary, "code", "left").withColumn(
        "time", step_time(col("largest.slot"))
    )
    block_effects = blocks.select(
        "*", col("largest.effect").alias("largest_effect"), *calendar_features("time")
    )
    effect_cols = ["mean_effect", "largest_effect"]
    return block_effects.select(
        "census_id", "code", *effect_cols, "day_of_week", "hour"
    ).fillna(0, effect_cols)


def meter_boosted_forecast(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Forecast as in ``meter_forecast``, adding boosted trees. Write validation error by tree count to ``trees``."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step = _load_meter_panel(spark, tables)
    origin = last_step - HORIZON
    path = f"{folder}/model"
    fit_boosted_forecaster(
        truncate_meter_panel(panel, origin), METERS, HOURLY, last_step=origin
    ).save(path)
    model = BoostedForecaster.load(spark, path)
    errors = list(enumerate(model.errors or [None]))
    write_report(
        create_small_table(spark, errors, {"trees": "int", "val_error": "double"}),
        f"{folder}/trees",
    )
    baseline = last_values(panel, METERS, origin).filter(
        f"earlier_steps >= {MIN_HISTORY}"
    )
    forecasts = with_actuals(
        model.predict_quantiles(panel, origin), model.linear, panel, [origin]
    )
    forecasts = write_table(forecasts.join(baseline, METERS.ids), f"{folder}/forecasts")
    report_errors(forecasts, METERS, folder)
    return _format_hourly_forecasts(forecasts, METERS.series)


def meter_forecast(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Train a global model on all meters and forecast the held-out last 24 hours at seven quantiles."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step = _load_meter_panel(spark, tables)
    train_panel = truncate_meter_panel(panel, last_step - HORIZON)
    forecasts = forecast_holdout(
        panel,
        METERS,
        last_step,
        folder,
        training=train_panel,
        min_earlier_steps=MIN_HISTORY,
    )
    return _format_hourly_forecasts(forecasts, METERS.series)


def meter_study_forecast(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    first_day: dt.date = STUDY_PERIOD[0],
    last_day: dt.date = STUDY_PERIOD[1],
) -> DataFrame:
    """Train and save a model on the study period, then forecast its last day and the day after the data ends."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step = _load_meter_panel(spark, tables)
    study_panel = filter_time_range(panel, "step", *day_steps(first_day, last_day))
    origin = time_bounds(study_panel, METERS).last - HORIZON
    path = f"{folder}/model"
    fit_quantile_forecaster(study_panel, METERS, LONG_LIVED, origin).save(path)
    combined = union_all(
        forecast_with_saved_model(path, study_panel, [origin]).withColumn(
            "kind", lit("holdout")
        ),
        forecast_with_saved_model(path, panel, [last_step]).withColumn(
            "kind", lit("future")
        ),
    )
    forecasts = write_table(
        with_known_actuals(combined, panel.filter(f"step > {origin}"), METERS),
        f"{folder}/forecasts",
    )
    report_errors(
        forecasts.filter("kind = 'holdout' AND actual IS NOT NULL"), METERS, folder
    )
    timestamped = forecasts.withColumn("time", step_time("step"))
    return timestamped.selectExpr(
        "consumer_id", "kind", "horizon", "time", "actual", *QUANTILES
    )


def meter_forecast_future(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Forecast the 24 hours after the data ends for every active meter. Pass a saved ``model`` to skip training."""
    panel, first_step, last_step = _load_meter_panel(spark, tables)
    forecasts = forecast_future(
        _load_or_train_meter_model(panel, last_step, work_dir, model), panel, last_step
    )
    forecasts = forecasts.withColumn("time", step_time("step"))
    return forecasts.selectExpr(
        "consumer_id",
        "horizon",
        "time",
        f"step - {first_step} AS hours_from_start",
        "last_value",
        *QUANTILES,
    )


def meter_forecast_at_origin(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    first_predicted: int = FIRST_PREDICTED_INDEX,
    model: str | None = None,
) -> DataFrame:
    """Forecast from a historical origin with a new or saved ``model``, for meters with a full window at that origin."""
    panel, first_step, last_step = _load_meter_panel(spark, tables)
    origin = first_step + first_predicted - 1
    all_forecasts = forecast_at_origin(
        _load_or_train_meter_model(panel, last_step - HORIZON, work_dir, model),
        panel,
        origin,
    )
    active_ids = lookback_slice(panel, METERS, 1, origin + HORIZON).select(
        "consumer_id"
    )
    forecasts = keep_series(
        all_forecasts.filter(f"history_steps >= {MIN_HISTORY}"), active_ids
    )
    return forecasts.selectExpr(
        "consumer_id",
        "horizon",
        f"step - {first_step} AS hours_from_start",
        "actual",
        *QUANTILES,
    )


def early_stopping_training(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Train the meter model with early stopping, save the best model, and return the validation loss per round."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step = _load_meter_panel(spark, tables)
    path = f"{folder}/model"
    model = select_best_model(
        panel, METERS, path, LOW_LEARNING_RATE_CONFIG, last_step - HORIZON
    )
    best = best_round(model.log)
    val_forecasts = forecast_at_origin(
        model.uncalibrated(), panel, model.encoder.last_step
    )
    val_forecasts = val_forecasts.filter(f"history_steps >= {MIN_HISTORY}")
    loss = (
        quantile_loss(val_forecasts)
        .selectExpr("coalesce(avg(loss), 0)")
        .collect()[0][0]
    )
    if not math.isclose(loss, best.val_loss, rel_tol=1e-3, abs_tol=1e-6):
        raise RuntimeError(
            f"The model in {path} has a validation loss of {loss}, but had {best.val_loss} in training"
        )
    rows = [
        (score.round, score.val_loss, score.stale_rounds, score is best)
        for score in model.log
    ]
    schema = {
        "round": "int",
        "val_loss": "double",
        "stale_rounds": "int",
        "is_best": "boolean",
    }
    return write_table(
        create_small_table(spark, rows, schema), f"{folder}/training_log"
    )


def hyperparameter_search(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Run a grid search for the meter model on a single time-based split and flag the best trial."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    panel, _, last_step = _load_meter_panel(spark, tables)
    path = f"{folder}/trials"
    trials = run_grid_search(panel, METERS, path, last_step - HORIZON)
    logger.info("The best settings in %s: %s", path, load_best_settings(spark, path))
    return trials


def meter_tuning_study(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    ranges: Ranges = METER_SEARCH_RANGES,
    trials: Sequence[int] = (3, 6),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the meter model over ``ranges`` in the study saved in ``work_dir``, and score the best model on the holdout.

    Each entry in ``trials`` is a run that extends the study to that total. Completed trials are never retrained.
    """
    folder = work_dir or scratch_path(spark, "study")
    panel, _, last_step = _load_meter_panel(spark, tables)
    for n_trials in trials:
        tune_forecaster(
            panel,
            METERS,
            folder,
            last_step - HORIZON,
            n_trials,
            ranges,
            seed,
            SHORT_TRIAL_CONFIG,
        )
    study = Study(spark, folder)
    best_model = study.best_model()
    logger.info("The best settings in %s: %s", folder, best_model.encoder.settings)
    holdout = compare_with_baseline(
        forecast_with_baseline(best_model, panel, last_step - HORIZON, MIN_HISTORY)
    ).first()
    params = from_json("params", "learning_rate double, history int, scaling string")
    return study.trials().select(
        "trial",
        "run",
        params["learning_rate"].alias("learning_rate"),
        params["history"].alias("history_hours"),
        params["scaling"].alias("scaling"),
        "val_rows",
        "val_loss",
        "is_best",
        when(col("is_best"), lit(holdout.model_mae).cast("double")).alias(
            "holdout_mae"
        ),
        lit(holdout.baseline_mae).cast("double").alias("baseline_mae"),
    )


def _validated_meter_model(
    spark: SparkSession, tables: str, saved: str | None
) -> tuple[QuantileForecaster, DataFrame, int]:
    """Return the ``saved`` model (or a new one validated on the last 24 hours), the panel and the validation origin."""
    panel, _, last_step = _load_meter_panel(spark, tables)
    return (
        _load_or_train_meter_model(panel, last_step, None, saved),
        panel,
        last_step - HORIZON,
    )


def forecast_input_importance(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Rank the features of a new or saved meter ``model`` by the forecast change, in kW, when each is ablated."""
    return feature_importance(*_validated_meter_model(spark, tables, model))


def history_step_importance(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Return a new or saved meter ``model``'s forecast change, in kW, when each of the 168 hourly lags is ablated."""
    return history_importance(*_validated_meter_model(spark, tables, model))


def meter_bias_by_variable(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Compare a new or saved meter ``model``'s mean forecast with the last day's mean actual, by feature value."""
    forecaster, panel, origin = _validated_meter_model(spark, tables, model)
    forecasts = predict_point(forecaster, panel, origin).join(
        panel.withColumnRenamed("power_usage", "actual"), METERS.keys
    )
    features = with_time_features(
        materialize(forecasts, "scored"), METERS, forecaster.encoder.first_step
    )
    categorical_cols = ["consumer_id", "horizon", "hour", "day", "day_of_week", "month"]
    return actual_vs_predicted_by_variable(
        features, [], categorical_cols, ["hours_from_start"], prediction="prediction"
    )


def traffic_forecast(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Train a global model on all complete road stations and forecast the held-out last year at seven quantiles."""
    folder = resolve_run_folder(spark, work_dir, "forecast")
    span = month_span(TRAFFIC_YEARS)
    exported = export_station_panel(
        read_traffic_sheet(spark, tables), f"{folder}/panel"
    )
    panel = materialize(
        exported.selectExpr(
            "station_id", f"time_idx + {span.first - 1} AS step", "volume"
        ),
        "panel",
    )
    forecasts = forecast_holdout(panel, STATIONS, span.last, folder, MONTHLY)
    dated_forecasts = forecasts.withColumn(
        "date", step_time("step", "month").cast("date")
    )
    return dated_forecasts.selectExpr(
        "station_id", "date", "horizon", "actual", *QUANTILES
    )
