"""Tests that gap filling computes and shuffles its panel once, even though two plan branches consume it."""

import re

import pytest

from panelworks import PanelSpec
from panelworks.operators.gaps import handle_missing_steps
from panelworks.operators.windows import SEGMENT_STEPS
from panelworks.plans import population
from tests.compare import assert_same_rows


@pytest.fixture
def final_plan(settings):
    """Return a function that gets the physical plan. AQE is disabled as it only shows exchange reuse at runtime."""
    settings("spark.sql.adaptive.enabled", "false")
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


def test_backtest_scans_input_once(spark, small_tables, final_plan):
    plan = final_plan(population.baseline_backtest_by_horizon(spark, small_tables))
    assert len(re.findall("FileScan", plan)) == 1


def test_aliased_panel_with_nulls_and_duplicates_is_shuffled_once(spark, final_plan):
    observed = {-2: 1.0, 1: None, 3: 2.0, SEGMENT_STEPS + 2: 4.0}
    rows = [(name, *point) for name in ("a", "a", None) for point in observed.items()]
    panel = spark.createDataFrame(rows, "id string, step bigint, y double").selectExpr(
        "id AS id", "step", "y AS y"
    )
    filled_df = handle_missing_steps(panel, PanelSpec(("id",), "y"))
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(id#\d+, _segment", final_plan(filled_df)
            )
        )
        == 1
    )
    expected = [
        (
            name,
            step,
            observed[max(prev_step for prev_step in observed if prev_step <= step)],
            step not in observed,
        )
        for name in ("a", None)
        for step in range(min(observed), max(observed) + 1)
    ]
    assert_same_rows(filled_df, expected)
    assert_same_rows(
        handle_missing_steps(panel.filter("id = 'none'"), PanelSpec(("id",), "y")), []
    )
