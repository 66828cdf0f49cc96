"""Tests for forecasting from the daily store or from a previously saved model."""

import datetime as dt
import re
from statistics import fmean

import pytest

from panelworks.forecasting import training
from panelworks.forecasting.model import QuantileForecaster
from panelworks.functions.quantiles import QUANTILES
from panelworks.functions.times import step_of, step_time
from panelworks.jobs.ingest import write_daily_parquet
from panelworks.jobs.panels import filter_eligible_blocks
from panelworks.jobs.store_forecast import read_stored_panel
from panelworks.plans import forecasts, population
from panelworks.plans.shared_sql import METERS_CTES, POPULATION_CTES
from panelworks.sources.tables import POP_ROWS, read_table
from tests import brute_force as brute
from tests.builders import (
    csv_bytes,
    csv_line,
    daily_cycle_value,
    hour,
    pop_row,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql, read_table_rows
from tests.test_forecast_queries import validate_forecast_rows, relative_mae
from tests.test_scale import get_query_plan

SOFTPLUS_SCALES = """
SELECT id, row_number() OVER (ORDER BY id), avg(g), IF(min(g) = max(g), 1, stddev_samp(g))
FROM (SELECT id, IF(y > 20, y, ln(exp(least(greatest(y, 1e-6), 20)) - 1)) AS g FROM training) GROUP BY id
"""
ISSUED = f"""{POPULATION_CTES}, origins AS (
    SELECT *, count(*) OVER (PARTITION BY census_id ORDER BY time RANGE INTERVAL 167 HOUR PRECEDING) AS hours,
           date_diff('hour', time, (SELECT last_hour FROM bounds)) AS back
    FROM panel QUALIFY hours >= 84 AND back % 24 = 0 AND back < 192
)
SELECT origins.census_id, origins.time, horizon::INT, origins.time + to_hours(horizon), panel.xpop, origins.xpop
FROM origins CROSS JOIN range(1, 25) AS t(horizon)
LEFT JOIN panel ON panel.census_id = origins.census_id AND panel.time = origins.time + to_hours(horizon)
"""
STUDY = f"{METERS_CTES}, study AS (FROM series WHERE date >= '2023-01-01' AND date < '2023-09-08')"
STUDY_FORECASTS = f"""{STUDY}, origins AS (
    SELECT 'holdout' AS kind, consumer_id, date, power_usage FROM study
    QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY date) >= 84
        AND date = max(date) OVER () - INTERVAL 1 DAY
    UNION ALL
    SELECT 'future', consumer_id, date, power_usage FROM series
    QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY date) >= 84 AND date = latest
)
SELECT origins.consumer_id, kind, horizon::INT, origins.date + to_hours(horizon),
       series.power_usage, origins.power_usage
FROM origins CROSS JOIN range(1, 25) AS t(horizon)
LEFT JOIN series ON series.consumer_id = origins.consumer_id AND series.date = origins.date + to_hours(horizon)
"""


def assert_accurate(pairs):
    scored = [pair for pair in pairs if pair[0].actual is not None]
    assert relative_mae(scored) < 0.6
    assert 0.6 < fmean(row.q10 <= row.actual <= row.q90 for row, _ in scored) < 0.95


def saved_scales(spark, run_dir):
    model = QuantileForecaster.load(spark, f"{run_dir}/model")
    return model.scales.select(*model.spec.series, "code", "center", "scale")


def forbid_training(monkeypatch):
    monkeypatch.setattr(
        training,
        "fit_variants",
        lambda *_: pytest.fail("a saved model was trained again"),
    )


def test_stored_panel_matches_raw_panel_and_prunes_partitions(
    spark, awkward_tables, tmp_path
):
    write_daily_parquet(
        read_table(spark, awkward_tables, POP_ROWS), str(tmp_path), "rows"
    )
    panel = filter_eligible_blocks(
        read_stored_panel(
            spark, str(tmp_path), dt.date(2000, 1, 1), dt.date(2100, 1, 1)
        )
    ).panel
    expected_df = population.population_panel_build(spark, awkward_tables).select(
        "census_id", "date", "xpop"
    )
    assert_same_rows(panel.select("census_id", step_time("step"), "xpop"), expected_df)
    plan = get_query_plan(
        read_stored_panel(
            spark,
            str(tmp_path),
            dt.date(2024, 3, 1),
            dt.date(2024, 3, 2),
            "xpop_f_0to9",
        )
    )
    assert (
        re.search(r"PartitionFilters: \[.*2024-03-01.*2024-03-02", plan)
        and "xpop_total" not in plan
    )
    with pytest.raises(ValueError, match="not 'people'"):
        read_stored_panel(
            spark, str(tmp_path), dt.date(2024, 3, 1), dt.date(2024, 3, 2), "people"
        )


def test_forecast_from_csv_files_uses_latest_corrections(spark, tmp_path):
    def make_daily_delivery(day):
        offsets = range(24 * day, 24 * day + 24)
        lines = [
            csv_line(
                f"{hour(offset):%Y%m%d}",
                str(offset % 24),
                total=str(daily_cycle_value(offset) * (1 + (day > 1))),
            )
            for offset in offsets
        ]
        return (
            day,
            f"m/{day}.csv",
            hour(24 * day + 40),
            csv_bytes([*lines, csv_line("20240220", block="part")]),
        )

    rows = [pop_row("007", 47, 5.0, late=9), pop_row("007", 24, 6.0, late=-9)]
    tables = write_tables(
        tmp_path / "in",
        pop_files=[make_daily_delivery(day) for day in range(-10, 4)],
        pop_rows=rows,
    )
    forecast_df = forecasts.daily_store_forecast(
        spark, tables, str(tmp_path / "run"), measure="xpop_total"
    )
    expected = [
        (
            hour(offset),
            5.0 if offset == 47 else daily_cycle_value(offset),
            daily_cycle_value(offset),
        )
        for offset in range(24, 48)
    ]
    assert_same_rows(
        forecast_df.select("time", "actual", "q50"), expected, tolerance=1e-3
    )
    missing_days_df = spark.read.parquet(f"{tmp_path}/run/absent_days")
    assert_same_rows(
        missing_days_df, [(dt.date(2024, 2, day),) for day in range(1, 18)]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/run/left_out").select("census_id"), [("part",)]
    )


def test_february_forecast_combines_file_and_row_deliveries(spark, tables):
    sql = f"{POPULATION_CTES} SELECT census_id, time, received_at, xpop_m_10to14, xpop_m_15to19 FROM valid"
    source_rows = run_sql(tables, sql)[1]
    for file in brute.get_latest_files(tables):
        for row in brute.parse_typed_rows(file["file_bytes"]) or []:
            if time := brute.row_time(row):
                source_rows.append((row[3], time, file["received_at"], *row[6:8]))
    measure_rows = sorted(
        (*row[:3], sum(2 if count is None else count for count in row[3:]))
        for row in source_rows
    )
    series = {}
    for block, time, _, value in measure_rows:
        if time.month == 2:
            series.setdefault(block, {})[time] = float(value)
    last_time = max(max(values) for values in series.values())
    origin, expected = last_time - dt.timedelta(hours=24), {}
    for block, values in series.items():
        days = {time.day for time in values}
        if 1 in days and len(values) == 24 * len(days):
            baseline = values[max(time for time in values if time <= origin)]
            expected |= {
                (block, time): (value, baseline)
                for time, value in values.items()
                if time > origin
            }
    rows = forecasts.daily_store_forecast(spark, tables).collect()
    assert_same_rows(
        [(*row[:2], row.actual) for row in rows],
        [(*key, values[0]) for key, values in expected.items()],
    )
    assert_accurate([(row, expected[row[:2]][1]) for row in rows])


def test_study_model_has_no_leakage_from_outside_training_period(
    spark, tables, tmp_path
):
    run_dir = str(tmp_path / "run")
    rows = forecasts.meter_study_forecast(spark, tables, run_dir).collect()
    assert {row.kind for row in rows} == {"holdout", "future"}
    pairs = validate_forecast_rows(rows, tables, STUDY_FORECASTS)
    assert relative_mae([pair for pair in pairs if pair[0].actual is not None]) < 0.6
    training_sql = "SELECT consumer_id AS id, power_usage AS y FROM study QUALIFY date <= max(date) OVER () - INTERVAL 1 DAY"
    expected_scales = run_sql(
        tables, f"{STUDY}, training AS ({training_sql}) {SOFTPLUS_SCALES}"
    )[1]
    assert_same_rows(saved_scales(spark, run_dir), expected_scales, tolerance=1e-6)

    lines = read_table_rows(tables, "meter_lines")
    holdout_start = str(min(row.time for row in rows))
    for line in lines:
        time, separator, cells = line["line_text"].partition(";")
        if line["line_no"] > 1 and not "2023" <= time.strip('"') < holdout_start:
            line["line_text"] = time + separator + re.sub("[1-8]", "9", cells)
    perturbed_df = forecasts.meter_study_forecast(
        spark, write_tables(tmp_path / "in", meter_lines=lines)
    )
    holdout = [
        (row.consumer_id, row.horizon, *row[-len(QUANTILES) :])
        for row in rows
        if row.kind == "holdout"
    ]
    assert_same_rows(
        perturbed_df.filter("kind = 'holdout'").select(
            "consumer_id", "horizon", *QUANTILES
        ),
        holdout,
        1e-6,
    )


def test_queries_skip_training_when_given_saved_model(
    spark, small_tables, tmp_path, monkeypatch
):
    expected = forecasts.meter_forecast_future(
        spark, small_tables, str(tmp_path)
    ).collect()
    model_path = f"{tmp_path}/model"
    forbid_training(monkeypatch)
    assert_same_rows(
        forecasts.meter_forecast_future(spark, small_tables, model=model_path), expected
    )
    for query in (
        forecasts.meter_forecast_at_origin,
        forecasts.forecast_input_importance,
        forecasts.history_step_importance,
        forecasts.meter_bias_by_variable,
    ):
        assert query(spark, small_tables, model=model_path).collect()
