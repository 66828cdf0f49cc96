"""Tests that time segmentation parallelizes long series without changing gap fill, backtest or replay results."""

import datetime as dt
import random
from collections import Counter
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, spark_partition_id

from panelworks import PanelSpec, WindowShape
from panelworks.operators import gaps, joins
from panelworks.operators.baseline import backtest_naive_forecast
from panelworks.operators.joins import value_as_of
from panelworks.operators.series import StepRange
from panelworks.operators.windows import around_origins
from panelworks.plans import population
from tests.builders import START, hour, pop_row, write_tables
from tests.compare import assert_same_rows
from tests.test_scale import get_query_plan

SPEC = PanelSpec(("id",), "y")
SCHEMA = "id string, step bigint, y double"
MISTYPED_START = START.replace(year=1024)
HOURS_SINCE_MISTYPED = (START - MISTYPED_START) // dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def series():
    rng = random.Random(0)
    counts = {"dense": 90, "sparse": 6, None: 20, "single": 1}
    steps_by_series = {
        name: sorted(rng.sample(range(-50, 50), count))
        for name, count in counts.items()
    }
    return {
        name: {step: rng.random() for step in steps}
        for name, steps in steps_by_series.items()
    }


def make_panel(spark, series):
    return spark.createDataFrame(
        [(name, *point) for name in series for point in series[name].items()], SCHEMA
    )


@pytest.mark.parametrize("length", [1, 7])
def test_gap_filling_is_independent_of_segment_length(
    spark, monkeypatch, series, length
):
    monkeypatch.setattr(gaps, "SEGMENT_STEPS", length)
    panel = make_panel(spark, series)
    forward_filled = []
    grid = []
    missing = []
    for name, values in series.items():
        for step in range(min(values), max(values) + 1):
            forward_filled.append(
                (
                    name,
                    step,
                    values[max(t for t in values if t <= step)],
                    step not in values,
                )
            )
        grid += [(name, step, values.get(step)) for step in range(-60, 61)]
        missing += [
            (name, a + 1, b - 1, b - a - 1) for a, b in pairwise(values) if b - a > 1
        ]
    assert_same_rows(gaps.handle_missing_steps(panel, SPEC), forward_filled)
    assert_same_rows(gaps.complete_grid(panel, SPEC, StepRange(-60, 60)), grid)
    assert_same_rows(gaps.missing_steps(panel, SPEC), missing)


@pytest.mark.parametrize("length", [2, 16])
def test_backtest_evaluates_each_origin_once(spark, series, length):
    shape = WindowShape(history=9, horizon=3, min_history=5)
    expected = []
    contiguous = {
        name: dict(enumerate(values.values(), -11)) for name, values in series.items()
    }
    for name, values in contiguous.items():
        origins = [step for step in values if step - 4 in values and step + 3 in values]
        errors = (
            [abs(values[step + horizon] - values[step]) for step in origins]
            for horizon in (1, 2, 3)
            if origins
        )
        expected += [
            (name, horizon, len(origins), fmean(abs_errors))
            for horizon, abs_errors in enumerate(errors, 1)
        ]
    assert_same_rows(
        backtest_naive_forecast(make_panel(spark, contiguous), SPEC, shape, length),
        expected,
    )


def test_as_of_join_finds_latest_value_across_empty_months(spark, series):
    history = {
        name: {hour(100 * step): y for step, y in values.items()}
        for name, values in series.items()
        if name
    }
    probes = [
        (name, hour(100 * step))
        for name in (*history, "other")
        for step in range(-55, 80, 3)
    ]
    rows = [
        (name, *point) for name, values in history.items() for point in values.items()
    ]
    values = spark.createDataFrame(rows, "id string, time timestamp_ntz, y double")
    actual = value_as_of(
        spark.createDataFrame(probes * 2, "id string, time timestamp_ntz"),
        values,
        ["id"],
        "time",
        "y",
    )
    prior = (
        [None, *(y for time, y in history.get(name, {}).items() if time <= as_of)]
        for name, as_of in probes
    )
    assert_same_rows(
        actual, [(*probe, candidates[-1]) for probe, candidates in zip(probes, prior)]
    )


@pytest.mark.parametrize("length", [1, 7, 1000])
def test_full_series_aggregates_are_joined_to_every_row(
    spark, monkeypatch, settings, series, length
):
    monkeypatch.setattr(joins, "STRETCH_STEPS", length)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1" if length == 7 else "10m")
    data = series | {"undated": {None: 1.0, 4: 2.0}}
    panel = make_panel(spark, data).withColumn("mean", lit("replaced"))
    actual = joins.with_series_totals(
        panel.union(panel), SPEC, {"mean": avg("y"), "size": F.count("*")}
    )
    totals = {
        name: (fmean(values.values()), 2 * len(values)) for name, values in data.items()
    }
    assert_same_rows(
        actual,
        [(name, *point, *totals[name]) for name in data for point in data[name].items()]
        * 2,
    )


def test_year_of_daily_origins_replicates_rows_at_most_eight_times(spark):
    origins = range(-2400, 265 * 24, 24)
    panel = spark.range(-3000, 7000).selectExpr("'a' AS id", "id AS step")
    windows = around_origins(panel, SPEC, [*origins, origins[0]], 168, 24)
    actual = windows.select("step", "origin").collect()
    assert sorted(actual) == sorted(
        (origin + offset, origin) for origin in origins for offset in range(-167, 25)
    )
    assert (
        len(origins) == 365 and max(Counter(step for step, _ in actual).values()) == 8
    )
    assert "NestedLoop" not in get_query_plan(
        windows
    ) and "explode(filter(_near" in get_query_plan(windows)


@pytest.fixture(scope="module")
def mistyped_tables(tmp_path_factory):
    """Write tables for a census block and a meter whose first rows are dated 1,000 years too early."""
    rows = [
        pop_row("a", 0, 1.0, ymd=f"{MISTYPED_START:%Y%m%d}"),
        *(pop_row("a", offset, 3.0) for offset in range(48)),
    ]
    lines = [
        ("f", line_no, text)
        for line_no, text in enumerate(
            [";m", f"{MISTYPED_START};1,5", f"{START};2,5"], 1
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("mistyped"), pop_rows=rows, meter_lines=lines
    )


def test_thousand_year_series_spreads_training_windows_across_partitions(
    spark, mistyped_tables, many_partitions
):
    windows = population.population_training_windows(spark, mistyped_tables)
    sizes = [
        row["count"] for row in windows.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(sizes) == HOURS_SINCE_MISTYPED + 24 - 84 + 107
        and max(sizes) < sum(sizes) / 4
    )


def test_backtest_handles_thousand_year_series(spark, mistyped_tables):
    num_origins = HOURS_SINCE_MISTYPED + 48 - 83 - 24
    expected = [
        ("a", horizon, num_origins, 2 * horizon / num_origins)
        for horizon in range(1, 25)
    ]
    assert_same_rows(
        population.baseline_backtest_by_horizon(spark, mistyped_tables),
        expected,
        tolerance=1e-12,
    )
