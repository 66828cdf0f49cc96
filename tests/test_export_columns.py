"""Tests that columnar parsing and hourly resampling of meter exports match the cell-by-cell results."""

import pytest

from panelworks import PanelSpec
from panelworks.jobs import panels
from panelworks.jobs.panels import METERS
from panelworks.operators.gaps import resample_mean, step_totals, zero_to_null
from panelworks.operators.windows import SEGMENT_STEPS
from panelworks.sources.meter_exports import parse_export_cells, parse_export_columns

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Synthetic field values, most of them deliberately malformed.
FIELDS = [
    "1,5",
    '"-2"',
    "0",
    "",
    "1.5",
    "1,",
    ",5",
    "+1",
    " 1",
    "1\n",
    "1e3",
    "NaN",
    "٣",
    "1,2,3",
    "007",
    "9" * 400,
]


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def lines(spark):
    """Build synthetic exports with duplicate, unnamed and missing meters, ragged lines and invalid timestamps."""
    rows = [
        ("a", 1, '"";"x";"";"전기";"x"'),
        ("twice", 1, ";x;z"),
        ("twice", 1, ";x;z"),
        ("blank", 1, None),
    ]
    rows += [
        ("a", 2 + hour, f'"2023-01-01 {hour:02}:15:00";{field};4;{field}')
        for hour, field in enumerate(FIELDS)
    ]
    rows += [
        ("a", 30, "2023-01-01 00:30:00;1;2;3;4;5;6"),
        ("a", 31, "1024-01-01 00:00:00"),
        ("a", 32, None),
    ]
    rows += [("a", 33, ""), ("a", 34, "2023-02-30 00:00:00;1"), ("a", 35, "7;1")]
    rows += [
        (name, 2, "2023-01-01 01:45:00;1;2")
        for name in ("twice", "blank", "headless", None)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("batch_rows", ["2", "10000"])
def test_columnar_parser_matches_cell_parser_for_timestamped_lines(
    lines, settings, batch_rows
):
    settings(BATCH_ROWS_SETTING, batch_rows)
    cells_df = parse_export_columns(lines).selectExpr(
        "consumer_id", "inline(arrays_zip(step, power_usage))"
    )
    assert collect_sorted(cells_df) == collect_sorted(
        parse_export_cells(lines).filter("time IS NOT NULL").select(*METERS.columns)
    )


def test_hourly_means_shuffle_by_segment_instead_of_by_hour(lines, monkeypatch, capsys):
    original_materialize = panels.materialize
    monkeypatch.setattr(
        panels,
        "materialize",
        lambda df, label: df.explain() or original_materialize(df, label),
    )
    hourly_df = panels.meter_hours(lines).hourly
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning(consumer_id" in line
    ]
    assert len(shuffles) == 1 and str(SEGMENT_STEPS) in shuffles[0]
    expected_df = zero_to_null(
        resample_mean(parse_export_cells(lines), METERS), METERS.target
    )
    assert collect_sorted(hourly_df) == collect_sorted(
        expected_df.dropna(subset=METERS.keys)
    )


@pytest.mark.parametrize("batch_rows", ["1", "3", "10000"])
def test_step_totals_match_for_array_and_exploded_readings(spark, settings, batch_rows):
    settings(BATCH_ROWS_SETTING, batch_rows)
    spec = PanelSpec(("shop id", "kind"), "y")
    steps = [SEGMENT_STEPS, -1, 0, 0, 5, SEGMENT_STEPS - 1]
    values = [1.0, -2.0, 0.5, -4.0, None, 8.0]
    rows = [
        (shop, kind, steps, values)
        for shop in ("a", None, "b", "a")
        for kind in (2, None, 1)
    ]
    rows += [("a", 2, [0], [3.0]), ("empty", 1, [], []), ("absent", 1, None, None)]
    array_df = spark.createDataFrame(
        rows, "`shop id` string, kind int, step array<bigint>, y array<double>"
    )
    exploded_df = array_df.selectExpr(
        "`shop id`", "kind", "inline(arrays_zip(step, y))"
    )
    assert step_totals(array_df, spec).dtypes == step_totals(exploded_df, spec).dtypes
    assert collect_sorted(step_totals(array_df, spec)) == collect_sorted(
        step_totals(exploded_df, spec)
    )
