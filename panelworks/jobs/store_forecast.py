"""Build panels and forecasts for any measure over a date range of the daily store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelworks.folders import write_report
from panelworks.forecasting.settings import HOURLY, ForecastSettings
from panelworks.functions.bands import ROLLUP_COUNT_COLUMNS, TOTAL
from panelworks.functions.times import hour_step
from panelworks.jobs.holdout import forecast_holdout
from panelworks.jobs.ingest import read_days
from panelworks.jobs.panels import BLOCKS, filter_eligible_blocks
from panelworks.operators.series import filter_time_range, latest_values, select_target


def read_stored_panel(
    spark: SparkSession,
    root: str,
    start_date: dt.date,
    end_date: dt.date,
    measure: str = TOTAL,
) -> DataFrame:
    """Read the most recently received ``measure`` per block and hour as ``xpop``, over an inclusive date range.

    Partitions outside the range and other measure columns are pruned.
    """
    if measure not in ROLLUP_COUNT_COLUMNS:
        raise ValueError(
            f"the daily store holds {', '.join(ROLLUP_COUNT_COLUMNS)}, not {measure!r}"
        )
    if start_date > end_date:
        raise ValueError(
            f"the period begins on {start_date}, after its end on {end_date}"
        )
    rows = filter_time_range(
        read_days(spark, root), "dt", start_date, end_date
    ).withColumn("step", hour_step("time"))
    return select_target(
        latest_values(rows, BLOCKS.keys, [measure]), BLOCKS.keys, measure, BLOCKS.target
    )


def forecast_from_store(
    spark: SparkSession,
    root: str,
    start_date: dt.date,
    end_date: dt.date,
    output_dir: str,
    measure: str = TOTAL,
    settings: ForecastSettings = HOURLY,
) -> DataFrame:
    """Train on the date range's eligible blocks and forecast its last 24 stored hours using ``forecast_holdout``.

    Missing days are reported in ``absent_days`` and ineligible blocks in ``left_out``, both under ``output_dir``.
    """
    blocks = filter_eligible_blocks(
        read_stored_panel(spark, root, start_date, end_date, measure)
    )
    calendar = spark.sql(
        "SELECT explode(sequence(:first, :last)) AS dt",
        {"first": start_date, "last": end_date},
    )
    stored_days = (
        filter_time_range(read_days(spark, root), "dt", start_date, end_date)
        .select("dt")
        .distinct()
    )
    write_report(
        calendar.join(stored_days, "dt", "left_anti"), f"{output_dir}/absent_days"
    )
    write_report(blocks.left_out, f"{output_dir}/left_out")
    return forecast_holdout(
        blocks.panel, BLOCKS, blocks.last_step, output_dir, settings
    )
