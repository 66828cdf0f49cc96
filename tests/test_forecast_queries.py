"""Tests that forecast queries return the expected rows and beat the baseline on the holdout without data leakage."""

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

import pytest

from panelworks.functions.quantiles import QUANTILES
from panelworks.plans import forecasts, quality
from panelworks.plans.population_sql import MEASURE_PANEL
from panelworks.plans.shared_sql import METERS_CTES, POPULATION_CTES
from panelworks.plans.traffic_sql import TRAFFIC_PANEL_BUILD
from tests.builders import daily_cycle_value, hour, pop_row, write_tables
from tests.compare import (
    assert_same_rows,
    parametrize_queries,
    run_sql,
    read_table_rows,
)

# Each reference statement returns the leading columns of a query's result, followed by the baseline forecast.
HELD_OUT_BLOCKS = f"""{POPULATION_CTES}, split AS (
    SELECT *, date_diff('hour', (SELECT last_hour FROM bounds), time) + 24 AS horizon FROM panel
)
SELECT census_id, time, horizon, xpop, arg_max(xpop, time) FILTER (horizon < 1) OVER (PARTITION BY census_id)
FROM split SEMI JOIN eligible USING (census_id) QUALIFY horizon >= 1
"""
HELD_OUT_RECENT_BLOCKS = f"""{POPULATION_CTES}, split AS (
    SELECT *, date_diff('hour', (SELECT last_day FROM bounds), time) + 1 AS horizon FROM panel WHERE horizon > -312
)
SELECT census_id, time, horizon, xpop, max(xpop) FILTER (horizon = 0) OVER block
FROM split WINDOW block AS (PARTITION BY census_id) QUALIFY horizon >= 1 AND count(*) OVER block = 336
"""
HELD_OUT_MEASURES = f"""{POPULATION_CTES}, split AS (
    SELECT *, date_diff('hour', (SELECT last_hour FROM bounds), date) + 24 AS horizon FROM ({MEASURE_PANEL})
)
SELECT census_id, xpop_id, date, horizon, xpop,
       arg_max(xpop, date) FILTER (horizon < 1) OVER (PARTITION BY census_id, xpop_id)
FROM split SEMI JOIN eligible USING (census_id) QUALIFY horizon >= 1
"""
HELD_OUT_METERS = f"""{METERS_CTES}, split AS (SELECT *, date_diff('hour', latest, date) + 24 AS horizon FROM series)
SELECT consumer_id, date, horizon, power_usage, max(power_usage) FILTER (horizon = 0) OVER meter
FROM split WINDOW meter AS (PARTITION BY consumer_id)
QUALIFY horizon >= 1 AND count(*) FILTER (horizon < 1) OVER meter >= 84
"""
REPLAYED_METERS = f"""{METERS_CTES}
SELECT consumer_id, idx - 207, idx, power_usage, max(power_usage) FILTER (idx = 207) OVER meter
FROM series WINDOW meter AS (PARTITION BY consumer_id)
QUALIFY idx BETWEEN 208 AND 231 AND min(idx) OVER meter <= 124 AND max(idx) OVER meter >= 231
"""
HELD_OUT_STATIONS = f"""
SELECT station_id, date, month(date), volume, max(volume) FILTER (time_idx = 120) OVER (PARTITION BY station_id)
FROM ({TRAFFIC_PANEL_BUILD}) QUALIFY time_idx > 120
"""
FUTURE_METERS = f"""{METERS_CTES}, ahead AS (
    SELECT *, unnest(range(1, 25)) AS horizon FROM series
    WHERE date = latest AND date_diff('hour', first_active, date) >= 83
)
SELECT ahead.consumer_id, horizon, ahead.date + to_hours(horizon), ahead.idx + horizon,
       ahead.power_usage, past.power_usage
FROM ahead LEFT JOIN series AS past ON past.consumer_id = ahead.consumer_id AND past.idx = ahead.idx + horizon - 168
"""
VALIDATED_METERS = f"""{METERS_CTES}, split AS (SELECT *, date_diff('hour', latest, date) + 48 AS horizon FROM series)
SELECT count(*), avg(error) FROM (
    SELECT abs(power_usage - max(power_usage) FILTER (horizon = 0) OVER meter) AS error
    FROM split WINDOW meter AS (PARTITION BY consumer_id)
    QUALIFY horizon BETWEEN 1 AND 24 AND count(*) FILTER (horizon < 1) OVER meter >= 84
)
"""


def validate_forecast_rows(rows, tables_dir, sql):
    """Assert that rows match the reference SQL and have valid quantiles; pair each with the SQL's last column."""
    expected = run_sql(tables_dir, sql)[1]
    num_cols = len(expected[0]) - 1 if expected else 0
    assert_same_rows(
        [row[:num_cols] for row in rows], [row[:num_cols] for row in expected]
    )
    for row in rows:
        quantiles = [row[name] for name in QUANTILES]
        assert all(map(math.isfinite, quantiles)) and quantiles == sorted(quantiles)
        assert quantiles[0] >= 0 or "station_id" in row
    baseline_by_key = {row[: num_cols - 1]: row[-1] for row in expected}
    return [(row, baseline_by_key[row[: num_cols - 1]]) for row in rows]


def relative_mae(pairs):
    return fmean(abs(row.actual - row.q50) for row, _ in pairs) / fmean(
        abs(row.actual - baseline) for row, baseline in pairs
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (forecasts.population_forecast, HELD_OUT_BLOCKS),
        (forecasts.population_forecast_recent, HELD_OUT_RECENT_BLOCKS),
        (forecasts.measure_forecast, HELD_OUT_MEASURES),
        (forecasts.meter_forecast, HELD_OUT_METERS),
        (forecasts.meter_boosted_forecast, HELD_OUT_METERS),
        (forecasts.meter_forecast_at_origin, REPLAYED_METERS),
        (forecasts.traffic_forecast, HELD_OUT_STATIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_forecast_beats_baseline_and_is_calibrated(result, any_tables, tables, sql):
    pairs = validate_forecast_rows(result, any_tables, sql)
    if any_tables == tables:
        assert relative_mae(pairs) < 0.5
        assert 0.65 < fmean(row.q10 <= row.actual <= row.q90 for row, _ in pairs) < 0.93


def test_model_trained_on_sample_generalizes_to_unseen_blocks(
    spark, any_tables, tables, tmp_path
):
    rows = forecasts.population_forecast_unseen(
        spark, any_tables, str(tmp_path)
    ).collect()
    pairs = validate_forecast_rows(rows, any_tables, HELD_OUT_BLOCKS)
    train_ids = {
        row.census_id
        for row in spark.read.parquet(f"{tmp_path}/model/series").collect()
    }
    ((eligible_count,),) = run_sql(
        any_tables, f"{POPULATION_CTES} SELECT count(*) FROM eligible"
    )[1]
    assert len(train_ids) == max(1, round(eligible_count / 20))
    assert all(row.seen == (row.census_id in train_ids) for row, _ in pairs)
    unseen_pairs = [pair for pair in pairs if not pair[0].seen]
    (report,) = spark.read.parquet(f"{tmp_path}/errors").filter("NOT seen").collect()
    assert report.mae_ratio == pytest.approx(relative_mae(unseen_pairs))
    if any_tables == tables:
        assert report.mae_ratio < 0.8


@parametrize_queries(forecasts.meter_forecast_future)
def test_future_forecast_is_close_to_previous_week(result, any_tables):
    pairs = validate_forecast_rows(result, any_tables, FUTURE_METERS)
    matched_pairs = [(row, lagged) for row, lagged in pairs if lagged is not None]
    baseline_distance = fmean(
        abs(row.last_value - lagged) for row, lagged in matched_pairs
    )
    assert (
        fmean(abs(row.q50 - lagged) for row, lagged in matched_pairs)
        < baseline_distance / 2
    )
    assert fmean(row.q90 > row.q10 for row, _ in pairs) > 0.9


def test_saved_model_scores_match_fitted_model(spark, tables):
    errors_by_block = {}
    for block, _, _, actual, baseline in run_sql(tables, HELD_OUT_BLOCKS)[1]:
        errors_by_block.setdefault(block, []).append(abs(actual - baseline))
    rows = forecasts.saved_model_scoring(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (block, len(errors), fmean(errors))
            for block, errors in errors_by_block.items()
        ],
    )
    assert [row.loaded_mae for row in rows] == pytest.approx(
        [row.fitted_mae for row in rows], rel=1e-9
    )
    assert (
        fmean(row.loaded_mae for row in rows)
        < fmean(row.baseline_mae for row in rows) / 2
    )


@parametrize_queries(forecasts.early_stopping_training)
def test_training_stops_early_when_validation_loss_plateaus(result):
    training_log = sorted(result)
    assert [row.round for row in training_log] == list(range(1, len(training_log) + 1))
    best_loss, stale_rounds = math.inf, 0
    for row in training_log:
        assert stale_rounds < 5
        best_loss, stale_rounds = (
            (row.val_loss, 0)
            if best_loss - row.val_loss > 1e-4
            else (best_loss, stale_rounds + 1)
        )
        assert row.stale_rounds == stale_rounds
    assert stale_rounds == 5 or len(training_log) == 45
    assert [row for row in training_log if row.is_best] == [
        min(training_log, key=lambda row: row.val_loss)
    ]
    assert not training_log[0].is_best


@parametrize_queries(forecasts.hyperparameter_search)
def test_hyperparameter_search_runs_distinct_trials_and_flags_best(result, any_tables):
    trials = sorted(result)
    assert (
        len({json.dumps(json.loads(trial.params)) for trial in trials})
        == len(trials)
        >= 4
    )
    expected = run_sql(any_tables, VALIDATED_METERS)[1] * len(trials)
    assert_same_rows(
        [(trial.val_rows, trial.baseline_mae) for trial in trials], expected
    )
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert (
        best_trial.val_mae
        == min(trial.val_mae for trial in trials)
        < best_trial.baseline_mae
    )


def test_two_run_study_varies_hyperparameters_and_best_trial_beats_baseline(
    spark, tables
):
    trials = sorted(forecasts.meter_tuning_study(spark, tables).collect())
    ((val_rows, _),) = run_sql(tables, VALIDATED_METERS)[1]
    baseline_mae = fmean(
        abs(actual - baseline)
        for *_, actual, baseline in run_sql(tables, HELD_OUT_METERS)[1]
    )
    expected = [
        (trial, 1 + (trial > 3), val_rows, baseline_mae) for trial in range(1, 7)
    ]
    assert_same_rows(
        [(row.trial, row.run, row.val_rows, row.baseline_mae) for row in trials],
        expected,
    )
    assert (
        len({row.learning_rate for row in trials if 0.001 <= row.learning_rate <= 0.1})
        == 6
    )
    assert (
        len({row.history_hours for row in trials if 84 <= row.history_hours <= 168})
        == 6
    )
    assert {row.scaling for row in trials} == {"plain", "softplus"}
    (best_trial,) = (
        row for row in trials if row.is_best or row.holdout_mae is not None
    )
    assert (
        best_trial.val_loss == min(row.val_loss for row in trials)
        and best_trial.holdout_mae < baseline_mae / 2
    )


def test_backtest_scores_every_origin_and_calibration_changes_only_intervals(
    spark, tables
):
    sql = f"""{POPULATION_CTES}, origins AS (
        SELECT *, date_diff('hour', time, (SELECT last_hour FROM bounds)) AS back
        FROM panel SEMI JOIN eligible USING (census_id)
        QUALIFY count(*) OVER (PARTITION BY census_id ORDER BY idx RANGE 167 PRECEDING) >= 84
            AND back % 6 = 0 AND back BETWEEN 24 AND 120
    )
    SELECT panel.idx - origins.idx AS horizon, count(*), avg(abs(panel.xpop - origins.xpop))
    FROM origins JOIN panel USING (census_id) WHERE horizon BETWEEN 1 AND 24 GROUP BY ALL
    """
    rows = forecasts.population_model_backtest(spark, tables).collect()
    assert_same_rows(
        [(row.horizon, row.scored, row.baseline_mae) for row in rows],
        run_sql(tables, sql)[1] * 3,
    )
    assert len({(row.horizon, round(row.model_mae, 6)) for row in rows}) == 24
    assert (
        fmean(row.model_mae for row in rows)
        < fmean(row.baseline_mae for row in rows) / 2
    )
    assert fmean(
        row.coverage for row in rows if row.bands != "trained"
    ) == pytest.approx(0.8, abs=0.07)


def test_weekly_spike_is_largest_seasonal_effect_for_block(spark, tmp_path):
    def simulate_population(block, offset):
        is_spike = block == "b0" and (hour(offset).weekday(), hour(offset).hour) == (
            5,
            10,
        )
        return daily_cycle_value(offset) + rng.gauss(0, 3) + 25 * is_spike

    rng = random.Random(0)
    blocks = [f"b{i}" for i in range(8)]
    rows = [
        pop_row(block, offset, simulate_population(block, offset))
        for block in blocks
        for offset in range(7 * 168)
    ]
    spike_row, *other_rows = sorted(
        forecasts.block_seasonal_effects(
            spark, write_tables(tmp_path, pop_rows=rows)
        ).collect()
    )
    assert (spike_row.code, spike_row.day_of_week, spike_row.hour) == (
        1,
        5,
        10,
    ) and spike_row.largest_effect > 10
    assert [row[2:] for row in other_rows] == [(0, 0, None, None)] * 7


@parametrize_queries(forecasts.forecast_input_importance)
def test_past_usage_has_highest_feature_importance(result):
    rows = sorted(result)
    calendar_features = {"hour", "day", "day_of_week", "month"}
    assert {row.input for row in rows} == {
        "power_usage",
        "consumer_id",
        "hours_from_start",
    } | calendar_features
    assert [(row.input, row.kind) for row in rows if row["rank"] == 1] == [
        ("power_usage", "past")
    ]
    assert sum(row.share for row in rows) == pytest.approx(1)


def test_weekly_lags_are_more_important_than_mid_history_lags(spark, tables):
    importances = {
        row.relative_time_idx: row.share
        for row in forecasts.history_step_importance(spark, tables).collect()
    }
    assert sorted(importances) == list(range(-168, 0))
    assert sum(importances.values()) == pytest.approx(1)
    assert fmean(importances[step] for step in range(-168, -144)) > fmean(
        importances[step] for step in range(-120, -48)
    )


def test_unseen_sample_has_expected_size_and_model_beats_baseline(spark, tables):
    ((eligible_count,),) = run_sql(
        tables, f"{POPULATION_CTES} SELECT count(*) FROM eligible"
    )[1]
    sampled_blocks = (
        quality.block_sample_split(spark, tables, test_fraction=0.25)
        .filter("role = 'test'")
        .collect()
    )
    assert len(sampled_blocks) == round(eligible_count / 4)
    rows = forecasts.unseen_sample_mae(spark, tables).collect()
    holdout_ids = {row[0] for row in run_sql(tables, HELD_OUT_BLOCKS)[1]}
    assert {row.census_id for row in rows} == {
        row.census_id for row in sampled_blocks
    } & holdout_ids
    assert fmean(row.model_mae for row in rows) < fmean(
        row.baseline_mae for row in rows
    )


def test_plot_data_includes_week_of_actuals_and_quantile_loss(spark, awkward_tables):
    sql = f"""{POPULATION_CTES}
    SELECT census_id, date_diff('hour', (SELECT last_hour FROM bounds), time) + 24 AS step, time, xpop
    FROM panel SEMI JOIN eligible USING (census_id) WHERE step > -168
    QUALIFY max(step) OVER (PARTITION BY census_id) > 0
    """
    rows = forecasts.population_forecast_plot(spark, awkward_tables).collect()
    assert_same_rows(
        [(row.census_id, row.step, row.time, row.actual) for row in rows],
        run_sql(awkward_tables, sql)[1],
    )
    forecast_rows = [
        row for row in rows if row.census_id == "007" and row.q50 is not None
    ]
    errors = [
        (level, row.actual - row[name])
        for row in forecast_rows
        for name, level in QUANTILES.items()
    ]
    assert [row.run_loss for row in forecast_rows] == pytest.approx(
        [fmean(max(q * e, (q - 1) * e) for q, e in errors)] * 24
    )


def test_meter_model_has_low_bias_at_every_hour(spark, tables):
    rows = forecasts.meter_bias_by_variable(spark, tables).collect()
    scored_totals = {
        sum(row.scored for row in rows if row.variable == name)
        for name in {row.variable for row in rows}
    }
    assert len(scored_totals) == 1
    hourly_ratios = [
        row.mean_predicted / row.mean_actual for row in rows if row.variable == "hour"
    ]
    assert hourly_ratios == pytest.approx([1] * 24, abs=0.15)


def copy_with_modified_holdout(source_dir, target_dir):
    """Copy the tables with different holdout values (last day or year). This also reactivates inactive meters."""
    pop_rows, meter_lines, traffic_rows = (
        read_table_rows(source_dir, name)
        for name in ("pop_rows", "meter_lines", "traffic_wide")
    )
    ((last_day,),) = run_sql(
        source_dir, f"{POPULATION_CTES} SELECT strftime(last_day, '%Y%m%d') FROM bounds"
    )[1]
    ((holdout_start,),) = run_sql(
        source_dir,
        f"{METERS_CTES} SELECT (max(latest) - INTERVAL 23 HOUR)::TEXT FROM series",
    )[1]
    for row in pop_rows:
        row |= {
            name: 12345.0
            for name in row
            if name.startswith("xpop") and row["ymd"] == last_day
        }
    for line in meter_lines:
        timestamp, *cells = line["line_text"].split(";")
        if line["line_no"] > 1 and timestamp.strip('"') >= holdout_start:
            line["line_text"] = ";".join([timestamp, *["77,5"] * len(cells)])
    for station in traffic_rows:
        station |= {
            name: 1.0
            for name, volume in station.items()
            if name.startswith("m2023") and volume is not None
        }
    return write_tables(
        target_dir,
        pop_rows=pop_rows[::-1],
        meter_lines=meter_lines,
        traffic_wide=traffic_rows[::-1],
    )


@pytest.mark.parametrize(
    "query",
    [
        forecasts.population_forecast,
        forecasts.population_forecast_recent,
        forecasts.population_forecast_unseen,
        forecasts.measure_forecast,
        forecasts.meter_forecast,
        forecasts.traffic_forecast,
    ],
)
def test_holdout_values_do_not_leak_into_forecasts(
    spark, small_tables, tmp_path, query
):
    def collect_forecasts_by_key(tables_dir):
        return {
            row[: row.__fields__.index("horizon")]: row
            for row in query(spark, tables_dir).collect()
        }

    with ThreadPoolExecutor(2) as pool:
        original, modified = pool.map(
            collect_forecasts_by_key,
            [small_tables, copy_with_modified_holdout(small_tables, tmp_path)],
        )
    assert original
    for key, row in original.items():
        assert modified[key].actual != row.actual
        assert modified[key][-len(QUANTILES) :] == pytest.approx(
            row[-len(QUANTILES) :], rel=1e-9, abs=1e-9
        )
