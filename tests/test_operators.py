"""Unit tests for operators, using small hand-written datasets."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql.functions import col

from panelworks import HOURLY_WINDOWS, PanelSpec, WindowShape
from panelworks.functions.bands import RAW_COUNT_COLUMNS, ROLLUP
from panelworks.functions.quantiles import QUANTILES
from panelworks.functions.times import hour_step
from panelworks.operators import (
    baseline,
    cleaning,
    completeness,
    gaps,
    metrics,
    numbering,
    reshape,
    scaling,
    series,
    windows,
)
from panelworks.operators.partitions import MAX_SEQUENCE_LENGTH, explode_range
from panelworks.sources.population_csv import CSV_COLUMNS
from tests.builders import HEADER, csv_line
from tests.compare import assert_same_rows

SPEC = PanelSpec(("id",), "y", index="t")


@pytest.fixture
def panel_of(spark):
    """Return a factory that builds a panel from a list of values or a step-to-value mapping per series."""

    def build(**values):
        steps = {
            name: points.items() if isinstance(points, dict) else enumerate(points)
            for name, points in values.items()
        }
        rows = [
            (name, step, None if y is None else float(y))
            for name, points in steps.items()
            for step, y in points
        ]
        return spark.createDataFrame(rows, "id string, t bigint, y double")

    return build


def test_korean_csv_rows_are_cast_and_rolled_up_into_age_bands(spark):
    line = csv_line(
        total="*", bands=["0", "5.1234", "6.0001", "*", "6.5", "*", "", *["7.9"] * 21]
    )
    typed = cleaning.cast_by_name(
        cleaning.normalize_headers(
            spark.createDataFrame([line], ['?"기준일ID"', *HEADER[1:]])
        )
    )
    assert dict(typed.dtypes) == CSV_COLUMNS
    assert cleaning.clean_counts(typed).first()[:9] == (
        "20240130",
        7,
        "d1",
        "007",
        2.0,
        0.0,
        11.1235,
        8.5,
        4.0,
    )
    assert cleaning.zero_fill_truncate(typed).first()[4:13] == (
        0,
        0,
        5,
        6,
        0,
        6,
        0,
        0,
        7,
    )


def test_pair_adjacent_bands_matches_rollup_and_rejects_missing_columns():
    assert cleaning.pair_adjacent_bands(list(CSV_COLUMNS)) == ROLLUP
    with pytest.raises(ValueError, match="xpop_m_15to19"):
        cleaning.pair_adjacent_bands(
            [name for name in RAW_COUNT_COLUMNS if name != "xpop_m_15to19"]
        )


def test_unpivot_preserves_nulls(spark):
    wide = spark.createDataFrame([(1, 2.0, None)], "t int, `a.1` double, b double")
    assert_same_rows(
        reshape.unpivot_series(wide, "t", "id", "y"), [(1, "a.1", 2.0), (1, "b", None)]
    )
    wide_periods = spark.createDataFrame(
        [("x", None, 5, 9)], "id string, `1970-10` int, `1970-2` int, `1970-13` int"
    )
    assert_same_rows(
        reshape.unpivot_periods(wide_periods, ["id"], "y"),
        [("x", 1, 5.0), ("x", 9, None)],
    )


def test_series_filters_bounds_and_union(panel_of):
    panel = panel_of(a=[0, 1, 2, 3], b=[9])
    assert series.filter_series(panel, SPEC, "b").count() == 1
    assert series.distinct_series(panel, SPEC).count() == 2
    assert series.time_bounds(panel, SPEC) == (0, 3)
    for closed, expected in {
        "both": [1, 2, 3],
        "left": [1, 2],
        "right": [2, 3],
        "neither": [2],
    }.items():
        assert [
            row.t
            for row in series.filter_time_range(panel, "t", 1, 3, closed).collect()
        ] == expected
    assert (
        series.union_all(panel, panel.select("y", "id")).filter("t IS NULL").count()
        == 5
    )


def test_fully_missing_day_fails_only_strict_eligibility(panel_of):
    hours = {"a": range(48), "b": range(47), "c": range(24), "d": range(24, 48)}
    days = completeness.series_days(
        panel_of(**{name: dict.fromkeys(steps, 1) for name, steps in hours.items()}),
        SPEC,
    )
    eligibility = completeness.series_eligibility(
        days, SPEC, completeness.covered_steps(days)
    )
    assert_same_rows(completeness.eligible_series(eligibility, SPEC), [("a",), ("c",)])
    assert_same_rows(
        completeness.eligible_series(eligibility, SPEC, strict=True), [("a",)]
    )
    second_day = panel_of(a=[1], b=[1], d=[1, 1])
    assert_same_rows(
        completeness.eligible_series(eligibility, SPEC, anchor_rows=second_day),
        [("a",), ("d",)],
    )


def test_series_are_trimmed_to_active_range(panel_of):
    trimmed = gaps.trim_and_fill(
        gaps.zero_to_null(panel_of(a=[0, 0, 3, 0, None, 5, 0], dead=[0, 0]), "y"), SPEC
    )
    assert_same_rows(
        trimmed, [("a", 2, 3.0), ("a", 3, 0.0), ("a", 4, 0.0), ("a", 5, 5.0)]
    )


def test_gap_filling_is_idempotent_and_raises_when_disallowed(panel_of):
    panel = panel_of(a={-2: 1, 1: 4}, b={7: 9})
    filled = gaps.handle_missing_steps(panel, SPEC)
    expected = [
        ("a", -2, 1.0, False),
        ("a", -1, 1.0, True),
        ("a", 0, 1.0, True),
        ("a", 1, 4.0, False),
        ("b", 7, 9.0, False),
    ]
    assert_same_rows(filled, expected)
    assert_same_rows(gaps.handle_missing_steps(filled, SPEC, allow=False), expected)
    with pytest.raises(gaps.MissingStepsError):
        gaps.handle_missing_steps(panel, SPEC, allow=False)


def test_gap_filling_is_limited_to_last_steps(panel_of):
    # The gap after the first row is so large that filling all of it would hang the test.
    panel = panel_of(a={-(10**15): 7, 2: 1, 4: 3}, b=range(9), c=[5])
    other_rows = [*(("b", step, float(step)) for step in range(4, 9)), ("c", 0, 5.0)]
    forward_filled = gaps.handle_missing_steps(panel, SPEC, last_steps=5).drop(
        "is_filled"
    )
    assert_same_rows(
        forward_filled,
        [*(("a", *pair) for pair in enumerate([7.0, 7.0, 1.0, 1.0, 3.0])), *other_rows],
    )
    zero_filled = gaps.trim_and_fill(panel, SPEC, last_steps=5)
    assert_same_rows(
        zero_filled,
        [*(("a", *pair) for pair in enumerate([0.0, 0.0, 1.0, 0.0, 3.0])), *other_rows],
    )


def test_outlier_affects_only_means_of_windows_containing_it(panel_of):
    samples = windows.training_windows(
        panel_of(a=[1e18] + [1.2345] * 230), SPEC, HOURLY_WINDOWS
    ).collect()
    assert [row.target_mean for row in samples] == pytest.approx(
        [1.2345] * len(samples), rel=1e-12
    )
    expected = [
        1.2345 if row.start_idx else 1e18 / row.encoder_length for row in samples
    ]
    assert [row.history_mean for row in samples] == pytest.approx(expected, rel=1e-12)


def test_explode_range_handles_ranges_over_max_sequence_length(spark):
    last = 2 * MAX_SEQUENCE_LENGTH + 1
    ranges = spark.createDataFrame([(-1, last), (5, 4), (None, 1)], "a int, b int")
    summary = explode_range(ranges, "a", "b", "n", rebalance=True).selectExpr(
        "min(n)", "max(n)", "count(DISTINCT n)", "count(*)"
    )
    assert summary.first() == (-1, last, last + 2, last + 2)


@pytest.mark.parametrize(
    "shape",
    [WindowShape(2, 3), WindowShape(2, 2, 1, 1), WindowShape(7, 3, 4, 2)],
    ids=str,
)
@pytest.mark.parametrize("segment_steps", [3, 2048])
def test_training_windows_match_brute_force_enumeration(panel_of, shape, segment_steps):
    values = {
        f"s{length}": {step - 4: float(step * step) for step in range(length)}
        for length in range(1, 25)
    }
    expected = []
    for name, points in values.items():
        offset = shape.longest - 1
        spans = {(t, min(t + offset, max(points))) for t in points} | {
            (max(t - offset, min(points)), t) for t in points
        }
        for start, end in (
            span for span in spans if span[1] - span[0] + 1 >= shape.shortest
        ):
            split = end + 1 - min(shape.horizon, end - start + 1 - shape.min_history)
            parts = [points[t] for t in range(start, split)], [
                points[t] for t in range(split, end + 1)
            ]
            expected.append(
                (
                    name,
                    start,
                    end,
                    split,
                    *map(len, parts),
                    *parts,
                    *map(statistics.fmean, parts),
                )
            )
    assert_same_rows(
        windows.training_windows(panel_of(**values), SPEC, shape, segment_steps),
        expected,
    )


def test_window_operators_anchor_on_global_last_step(panel_of):
    panel = panel_of(a=[1, 2, 3], ended=[7, 8])
    assert_same_rows(
        windows.future_frame(panel, SPEC, 2), [("a", 3, 3.0), ("a", 4, 3.0)]
    )
    assert_same_rows(
        windows.lookback_slice(panel, SPEC, 2),
        [("a", 1, 2.0), ("a", 2, 3.0), ("ended", 1, 8.0)],
    )
    assert_same_rows(
        windows.holdout_split(panel, SPEC, 1).filter("split = 'holdout'"),
        [("a", 2, 3.0, 1, "holdout")],
    )
    assert_same_rows(
        windows.reanchor_index(panel_of(a={50: 5, 52: 6}), panel, SPEC),
        [("a", 3, 5.0), ("a", 5, 6.0)],
    )


def test_windows_are_filtered_by_origin_and_series(panel_of):
    samples = windows.training_windows(
        panel_of(a=range(6), b=range(6)), SPEC, WindowShape(2, 3)
    )
    (window,) = windows.filter_windows(samples, 3, col("id") == "b").collect()
    assert (window.id, window.history, window.target) == ("b", [1, 2], [3, 4, 5])


def test_naive_forecast_repeats_last_history_value(panel_of):
    forecasts = baseline.naive_forecast(
        panel_of(a=range(6), b=range(20, 25), short=range(4)), SPEC, WindowShape(2, 3)
    )
    assert_same_rows(
        forecasts.select("id", "prediction").distinct(), [("a", 2.0), ("b", 21.0)]
    )
    assert metrics.forecast_mae(forecasts, prediction="prediction").first().mae == 2


def test_operators_chain_on_generic_events_table(spark, small_tables):
    spec = PanelSpec(("event_type",), "value")
    errors = (
        spark.read.parquet(f"{small_tables}/events.parquet")
        .withColumn("step", hour_step("ts"))
        .transform(gaps.resample_mean, spec)
        .transform(gaps.zero_to_null, "value")
        .transform(gaps.trim_and_fill, spec)
        .transform(baseline.naive_forecast, spec, HOURLY_WINDOWS)
        .transform(metrics.forecast_mae_by_series, spec.series, "prediction")
    )
    expected = {
        "click": 20.091875,
        "error": 6.94,
        "purchase": 132.4175,
        "signup": 18.039792,
        "view": 19.385833,
    }
    assert {row.event_type: row.mae for row in errors.collect()} == pytest.approx(
        expected, abs=1e-6
    )


def test_pinball_losses(spark):
    df = spark.createDataFrame(
        [(10.0, 4.0, 6.0, 8.0, 9.0, 11.0, 13.0, 16.0)], ["actual", *QUANTILES]
    )
    losses = [score.loss for score in sorted(metrics.quantile_loss(df).collect())]
    assert losses == pytest.approx([0.12, 0.4, 0.5, 0.5, 0.25, 0.3, 0.12])


def test_scaling(panel_of):
    panel = panel_of(a=[1, 2, 3, 99], flat=[0.3, 0.1 + 0.2, 0.3, 5], late={3: 1})
    scores = scaling.zscore_by_series(panel.filter("t < 3"), SPEC).select("id", "z")
    assert_same_rows(
        scores, [("a", -1.0), ("a", 0.0), ("a", 1.0), *[("flat", None)] * 3]
    )
    scaled = (
        scaling.group_normalize(panel, SPEC, cutoff=2)
        .withColumn("back", scaling.denormalize())
        .filter("t = 3")
    )
    assert_same_rows(
        scaled,
        [("a", 3, 99.0, 2.0, 1.0, 97.0, 99.0), ("flat", 3, 5.0, 0.3, 1.0, 4.7, 5.0)],
    )


def test_categories_are_encoded_in_sorted_order(spark):
    categories_df, df = (
        spark.createDataFrame([(name,) for name in names], "id string")
        for names in (["b", "B", "b", None], ["b", "B", "c", None])
    )
    assert_same_rows(
        scaling.encode_categories(df, categories_df, ["id"]),
        [("B", 1), ("b", 2), ("c", 0), (None, 0)],
    )


def test_row_numbering_handles_many_buckets_and_duplicates(spark, many_partitions):
    values = [random.Random(seed).randrange(200) for seed in range(600)] + [77] * 300
    numbered = numbering.number_rows(
        spark.createDataFrame([(value,) for value in values], "v int"), ["v"]
    )
    assert_same_rows(numbered.select("pos", "v"), enumerate(sorted(values), 1))


def test_medians_are_exact(spark, many_partitions):
    rows = [
        (random.Random(i).random(), None if i == 0 else float(i // 90), None)
        for i in range(400)
    ]
    medians = numbering.exact_medians(
        spark.createDataFrame(rows, "z double, b double, c double"), ["z", "b", "c"]
    )
    assert medians == {
        "z": statistics.median(row[0] for row in rows),
        "b": 2.0,
        "c": None,
    }
