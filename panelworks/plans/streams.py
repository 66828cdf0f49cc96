"""Run the streaming jobs over all available input. A rerun with the same ``work_dir`` resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.folders import materialize, scratch_path
from panelworks.jobs.ingest import read_days
from panelworks.jobs.star import ARRAYS, StarSchema
from panelworks.sources.meter_exports import parse_meter_headers
from panelworks.sources.tables import (
    ISSUED_FORECASTS,
    METER_LINES,
    POP_FILES,
    POP_INFO,
    POP_ROWS,
    read_table,
    stream_table,
)
from panelworks.streaming.loads import start_daily_ingest, start_star_load
from panelworks.streaming.monitors import (
    DAY_STATUS,
    METER_HOURS,
    get_forecast_run_scores,
    start_day_completeness,
    start_forecast_scoring,
    start_meter_hourly,
)


def stream_daily_ingest(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest CSV files into the clean daily store. A redelivered file replaces its earlier rows."""
    root = work_dir or scratch_path(spark, "daily")
    start_daily_ingest(
        stream_table(spark, tables, POP_FILES, files_per_batch), root
    ).awaitTermination()
    return (
        read_days(spark, root)
        .withColumnRenamed("source", "file_path")
        .drop("received_at")
    )


def stream_star_load(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    accept_late: bool = False,
) -> DataFrame:
    """Stream rows into the star schema, adding each new block to the dimension from its first received row."""
    root = work_dir or scratch_path(spark, "star")
    rows = stream_table(spark, tables, POP_ROWS, files_per_batch)
    backlog = stream_table(spark, tables, POP_ROWS)
    seed_dimension = read_table(spark, tables, POP_INFO)
    start_star_load(
        rows, seed_dimension, root, ARRAYS, backlog=backlog, accept_late=accept_late
    ).awaitTermination()
    return StarSchema(spark, root, ARRAYS).block_facts()


def stream_day_completeness(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the hour count per block and day, and when each day became complete."""
    root = work_dir or scratch_path(spark, "day-status")
    start_day_completeness(
        stream_table(spark, tables, POP_ROWS, files_per_batch), root
    ).awaitTermination()
    return DAY_STATUS.read(spark, root)


def stream_meter_hourly(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each meter's hourly mean usage, handling late and out-of-order export lines."""
    root = work_dir or scratch_path(spark, "meter-hours")
    headers = materialize(
        parse_meter_headers(read_table(spark, tables, METER_LINES)), "headers"
    )
    start_meter_hourly(
        stream_table(spark, tables, METER_LINES, files_per_batch), headers, root
    ).awaitTermination()
    return METER_HOURS.read(spark, root)


def stream_forecast_scoring(
    spark: SparkSession,
    tables: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score issued forecast runs as actuals arrive, updating a run's error when an actual is corrected."""
    root = work_dir or scratch_path(spark, "run-scores")
    rows = stream_table(spark, tables, POP_ROWS, files_per_batch)
    start_forecast_scoring(
        rows, read_table(spark, tables, ISSUED_FORECASTS), root
    ).awaitTermination()
    return get_forecast_run_scores(spark, root)
