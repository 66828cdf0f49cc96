"""Tests for repartitioning rows before expensive parsing."""

import pytest

from panelworks.operators import partitions


@pytest.mark.parametrize(
    ("loads", "extra", "turns"), [(0, 0, 1), (0, 1, 2), (1, 0, 2), (1, 1, 3)]
)
def test_partition_count_is_multiple_of_core_count(
    spark, monkeypatch, loads, extra, turns
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(partitions, "input_splits", lambda *_: loads * cores + extra)
    assert (
        partitions.spread(spark.range(100), "id").rdd.getNumPartitions()
        == turns * cores
    )
