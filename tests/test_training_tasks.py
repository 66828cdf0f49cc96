"""Tests for partitioning a panel across training tasks."""

import pytest

from panelworks.forecasting.segments import MIN_ROWS_PER_TASK, ROWS_PER_TASK, task_count


@pytest.mark.parametrize(("loads", "turns"), [(0.5, 1), (1, 1), (1.01, 2), (2.3, 3)])
def test_task_count_rounds_up_to_multiple_of_core_count(spark, loads, turns):
    cores = spark.sparkContext.defaultParallelism
    assert (
        task_count(spark.range(1), int(loads * cores * ROWS_PER_TASK)) == turns * cores
    )


def test_small_panel_uses_single_task(spark):
    assert [
        task_count(spark.range(1), row_count) for row_count in (0, MIN_ROWS_PER_TASK)
    ] == [1, 1]
