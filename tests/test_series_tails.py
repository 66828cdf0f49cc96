"""Tests that prediction windows for series truncated to their latest steps are built in one pass without a join."""

import re

import pytest
from pyspark.sql.functions import avg, lit

from panelworks import PanelSpec, WindowShape
from panelworks.operators.joins import STRETCH_STEPS, with_series_totals
from panelworks.operators.windows import prediction_windows
from panelworks.plans import population
from tests.compare import assert_same_rows
from tests.test_scale import get_query_plan

SPEC = PanelSpec(("id",), "y")
SCHEMA = "id string, step bigint, y double"
SHAPE = WindowShape(history=3, horizon=2, min_history=2)


def test_prediction_windows_use_one_scan_two_shuffles_and_no_join(spark, small_tables):
    nodes = re.findall(
        r"\d\) (\w+)",
        get_query_plan(population.population_prediction_windows(spark, small_tables)),
    )
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, 2)
    assert not any("Join" in node for node in nodes)


def test_window_group_limit_is_applied_before_shuffle(spark, small_tables):
    plan = get_query_plan(population.population_prediction_windows(spark, small_tables))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


@pytest.mark.parametrize("most_steps", [None, 8])
def test_prediction_windows_handle_null_ids_null_steps_duplicates_and_gaps(
    spark, most_steps
):
    series = {
        None: range(8),
        "partly undated": [None, 1, 2, 3, 4],
        "undated": [None] * 6,
        "repeated": [0, 1, 2, 3, 4, 5, 5, 5],
        "gap": [0, 1, 2, 3, 5, 6],
        "short": range(3),
    }
    rows = [
        (name, step, None if step in (None, 6) else float(step))
        for name, steps in series.items()
        for step in steps
    ]
    expected = [
        (None, 6, 3, [3.0, 4.0, 5.0], [None, 7.0]),
        ("partly undated", 3, 2, [1.0, 2.0], [3.0, 4.0]),
        ("repeated", 4, 5, [1.0, 2.0, 3.0, 4.0, 5.0], [5.0, 5.0]),
        ("gap", 5, 2, [2.0, 3.0], [5.0, None]),
    ]
    assert_same_rows(
        prediction_windows(
            spark.createDataFrame(rows, SCHEMA), SPEC, SHAPE, most_steps
        ),
        expected,
    )
    assert_same_rows(
        prediction_windows(spark.createDataFrame([], SCHEMA), SPEC, SHAPE, most_steps),
        [],
    )


@pytest.mark.parametrize(
    ("most_steps", "joined"), [(STRETCH_STEPS, False), (STRETCH_STEPS + 1, True)]
)
def test_series_totals_use_window_for_short_series_and_join_otherwise(
    spark, most_steps, joined
):
    rows = [
        ("a", 1, 1.0),
        ("a", 1, 1.0),
        ("a", None, 4.0),
        (None, 2, 5.0),
        (None, 3, None),
    ]
    panel = spark.createDataFrame(rows, SCHEMA).select(
        lit("replaced").alias("mean"), "*"
    )
    result_df = with_series_totals(panel, SPEC, {"mean": avg("y")}, most_steps)
    assert ("Join" in get_query_plan(result_df)) == joined
    assert_same_rows(result_df, [(*row, 2.0 if row[0] else 5.0) for row in rows])
