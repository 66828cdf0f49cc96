"""Tests that Arrow batches of whole files stay small regardless of how many files a task reads."""

import pytest

from panelworks.jobs.ingest import type_deliveries
from panelworks.operators.partitions import flat_map
from panelworks.sources import population_csv
from panelworks.sources.population_csv import audit_deliveries, header_mapping

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("job", [audit_deliveries, header_mapping, type_deliveries])
def test_limits_files_per_arrow_batch(spark, monkeypatch, tmp_path, job):
    files_seen = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)

    def track_batch_sizes(batches):
        for batch in batches:
            files_seen.add(len(batch))
            oversized_batches.add(int(len(batch) > 5))
            yield batch

    def instrumented_flat_map(df, *args, **kwargs):
        return flat_map(df.mapInArrow(track_batch_sizes, df.schema), *args, **kwargs)

    monkeypatch.setattr(population_csv, "flat_map", instrumented_flat_map)
    # Synthetic files of 1 MiB each.
    deliveries_df = spark.range(0, 20, 1, 1).selectExpr(
        "id AS delivery_id",
        "id || '.csv' AS file_path",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS received_at",
        r"binary(repeat(id % 10 || ',b\n', 262144)) AS file_bytes",
    )
    original_limit = spark.conf.get(BATCH_SETTING)
    (
        job(deliveries_df, str(tmp_path))
        if job is type_deliveries
        else job(deliveries_df)
    ).collect()
    assert files_seen.value >= 20 and oversized_batches.value == 0
    assert spark.conf.get(BATCH_SETTING) == original_limit
