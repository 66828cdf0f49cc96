"""Tests that only potentially long gaps are split into chunks before filling."""

from panelworks import PanelSpec
from panelworks.operators import gaps
from panelworks.operators.windows import SEGMENT_STEPS


def test_gaps_within_segment_are_forward_filled_without_chunking(spark, monkeypatch):
    calls, original = [], gaps.explode_range
    monkeypatch.setattr(
        gaps,
        "explode_range",
        lambda *args, **kwargs: calls.append(kwargs) or original(*args, **kwargs),
    )
    observed = {0: 1.0, 1: 2.0, 4: 3.0, SEGMENT_STEPS + 2: 4.0}
    panel = spark.createDataFrame(
        [("a", *row) for row in [*observed.items(), (1, 2.0)]],
        "id string, step int, y double",
    )
    filled_df = gaps.handle_missing_steps(panel, PanelSpec(("id",), "y"))
    assert calls == [{"rebalance": True}]
    assert sorted(map(tuple, filled_df.collect())) == [
        (
            "a",
            step,
            observed[max(prev_step for prev_step in observed if prev_step <= step)],
            step not in observed,
        )
        for step in range(max(observed) + 1)
    ]
