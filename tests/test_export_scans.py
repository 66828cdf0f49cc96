"""Tests that meter export processing avoids redundant scans and sorts."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelworks.jobs.panels import METERS
from panelworks.operators import listed_readings
from panelworks.sources.meter_exports import parse_export_columns


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_header_join_does_not_rescan_lines(spark, settings, tmp_path, threshold):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    lines = [";x", "1970-01-01 03:00:00;1", ";y", "1970-01-01 04:00:00;2"]
    path = str(tmp_path / "lines.parquet")
    pq.write_table(
        pa.table(
            {"file_name": list("aabb"), "line_no": [1, 2, 1, 2], "line_text": lines}
        ),
        path,
    )
    parsed_df = parse_export_columns(spark.read.parquet(path))
    scans = parsed_df._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
    assert scans.count("line_text") == 1
    assert sorted(map(tuple, parsed_df.dropna().collect())) == [
        ("x", [3], [1.0]),
        ("y", [4], [2.0]),
    ]


@pytest.mark.parametrize(
    ("steps", "sorts", "totals"), [([1, 1, 2], 0, [3, 4]), ([1, 2, 1], 1, [5, 2])]
)
def test_sorts_readings_only_when_out_of_order(monkeypatch, steps, sorts, totals):
    sort_calls, original_lexsort = [], np.lexsort
    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_calls.append(keys) or original_lexsort(keys)
    )
    batch = pa.record_batch({"consumer_id": ["b", "a"], "step": [steps, [0]]})
    aggregated = listed_readings._sum_by_step(
        batch, METERS, [np.array([1.0, 2, 4, 8])] * 3
    )
    assert aggregated["step"].to_pylist() == [[1, 2], [0]] and aggregated[
        "total"
    ].to_pylist() == [totals, [8]]
    assert len(sort_calls) == sorts
