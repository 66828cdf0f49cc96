"""Tests that latest_values deduplicates many value columns in one shuffle and spreads hot keys across tasks."""

import re

import pytest

from panelworks.operators import joins
from panelworks.operators.series import latest_values
from panelworks.plans import population
from tests.compare import assert_same_rows
from tests.test_scale import get_query_plan

VALUES = ["v", "w", "x", "y", "z"]
SCHEMA = "id string, step bigint, received_at int, " + ", ".join(
    f"{name} double" for name in VALUES
)

# Maps each step to its input records, as (received_at, *values), and the expected deduplicated values.
CASES = {
    1: (
        [(1, 9.0, 9.0, 9.0, 9.0, 9.0), (2, 1.0, 2.0, 3.0, 4.0, None)],
        (1.0, 2.0, 3.0, 4.0, None),
    ),
    2: (
        [(2, 1.0, 5.0, None, 0.0, None), (2, 4.0, 2.0, -3.0, 0.0, None)],
        (4.0, 5.0, -3.0, 0.0, None),
    ),
    3: (
        [(None, 9.0, 9.0, 9.0, 9.0, 9.0), (1, 1.0, 1.0, 1.0, 1.0, 1.0)],
        (1.0, 1.0, 1.0, 1.0, 1.0),
    ),
    None: (
        [(None, 1.0, 2.0, 1.0, 2.0, 1.0), (None, 2.0, 1.0, 2.0, 1.0, 2.0)],
        (2.0, 2.0, 2.0, 2.0, 2.0),
    ),
}


def test_block_measure_means_shuffles_hourly_rows_once(spark, small_tables):
    plan = get_query_plan(population.block_measure_means(spark, small_tables))
    assert len(re.findall(r"hashpartitioning\(census_id#\d+, step#", plan)) == 1


@pytest.mark.parametrize(
    "least_piece", [10_000, 20], ids=["no hot series", "two hot series"]
)
def test_ties_duplicates_and_nulls_resolve_identically_regardless_of_skew(
    spark, monkeypatch, least_piece
):
    monkeypatch.setattr(joins, "LEAST_PIECE_ROWS", least_piece)
    copies = {"single": 1, "twice": 2, "often": 9, None: 9}
    rows = [
        (name, step, *record)
        for name, count in copies.items()
        for step, (records, _) in CASES.items()
        for record in records * count
    ]
    latest = latest_values(spark.createDataFrame(rows, SCHEMA), ["id", "step"], VALUES)
    assert latest.columns == ["id", "step", *VALUES]
    assert_same_rows(
        latest,
        [
            (name, step, *values)
            for name in copies
            for step, (_, values) in CASES.items()
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        latest_values(
            spark.createDataFrame([], SCHEMA), ["id", "step"], VALUES
        ).collect()
        == []
    )


@pytest.mark.parametrize("hot_id", ["0", "NULL"])
def test_hot_keys_are_isolated_and_partially_aggregated(spark, hot_id):
    columns = f"IF(id % 5 = 0, {hot_id}, id) AS series", "0 AS step", "0 AS received_at"
    df = spark.range(0, 60_000, 1, 4).selectExpr(
        *columns, *(f"id AS {name}" for name in VALUES)
    )
    regular_df, hot_df = joins.split_hot_keys(df, ["series"])
    assert (regular_df.count(), hot_df.count()) == (48_000, 12_000)
    latest = latest_values(df, ["series", "step"], VALUES)
    assert "partial_max" in get_query_plan(latest)
    assert [row.v for row in latest.filter(f"series <=> {hot_id}").collect()] == [
        59_995
    ]
