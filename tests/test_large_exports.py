"""Tests that large meter exports are parsed in their input partitions, without shuffling raw lines."""

import re

from panelworks.jobs.panels import METERS
from panelworks.operators import partitions
from panelworks.operators.gaps import resample_mean
from panelworks.sources.meter_exports import parse_meter_readings
from tests.compare import assert_same_rows


def test_export_large_enough_for_all_cores_shuffles_only_hourly_totals(
    spark, small_tables, monkeypatch, capsys
):
    def plan_hourly_means():
        means_df = resample_mean(
            parse_meter_readings(
                spark.read.parquet(f"{small_tables}/meter_lines.parquet")
            ),
            METERS,
        )
        means_df.explain("formatted")
        return means_df, re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )

    repartitioned_df, shuffle_inputs = plan_hourly_means()
    assert any("line_text" in columns for columns in shuffle_inputs)
    monkeypatch.setattr(partitions, "SPLIT_BYTES", 64)
    map_side_df, shuffle_inputs = plan_hourly_means()
    assert shuffle_inputs and not any(
        "line_text" in columns for columns in shuffle_inputs
    )
    assert_same_rows(map_side_df, repartitioned_df.collect())
