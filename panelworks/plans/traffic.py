"""Build a monthly panel and model inputs from the station-by-month traffic sheet. Index 1 is January 2013."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelworks.folders import resolve_run_folder, write_report
from panelworks.functions.times import epoch_seconds, step_time
from panelworks.jobs.panels import (
    STATIONS,
    TRAFFIC_YEARS,
    export_station_panel,
    month_span,
    station_coverage,
    station_panel,
)
from panelworks.operators.completeness import completeness_by_start_year
from panelworks.operators.reshape import unpivot_periods
from panelworks.operators.scaling import group_normalize
from panelworks.operators.windows import (
    rebase_window_indexes,
    prediction_windows,
    training_windows,
)
from panelworks.panel import MONTHLY_WINDOWS
from panelworks.sources.tables import read_traffic_sheet

STATION_ATTRIBUTES = ("station_id", "route_name", "section_name", "lanes", "address")

_MONTH_INDEX_OFFSET = month_span(TRAFFIC_YEARS).first - 1
_CUTOFF = month_span(TRAFFIC_YEARS).last - MONTHLY_WINDOWS.horizon


def traffic_long(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the sheet's month columns into dated rows, preserving the station attributes."""
    unpivoted = unpivot_periods(
        read_traffic_sheet(spark, tables), STATION_ATTRIBUTES, "volume"
    )
    with_date = unpivoted.withColumn("date", step_time("step", "month").cast("date"))
    return with_date.select(
        *STATION_ATTRIBUTES,
        "date",
        epoch_seconds("date").alias("epoch_seconds"),
        "volume",
    )


def traffic_station_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each station has exactly one volume per month of the study period, with diagnostics."""
    coverage = station_coverage(read_traffic_sheet(spark, tables))
    with_date = coverage.withColumn(
        "first_missing", step_time("first_missing", "month").cast("date")
    )
    return with_date.withColumnRenamed("steps_covered", "months_covered")


def traffic_completeness_by_start_year(spark: SparkSession, tables: str) -> DataFrame:
    """For each candidate start year, count the sheet rows with no missing months from that year onward."""
    return completeness_by_start_year(read_traffic_sheet(spark, tables))


def traffic_panel_build(
    spark: SparkSession, tables: str, work_dir: str | None = None
) -> DataFrame:
    """Write a standardized long-format panel of the complete stations to ``panel`` as CSV and read it back.

    Also write the total and complete station counts to the ``station_counts`` report.
    """
    sheet = read_traffic_sheet(spark, tables)
    run_folder = resolve_run_folder(spark, work_dir, "traffic")
    counts = station_coverage(sheet).selectExpr(
        "count(*) AS stations", "count_if(complete) AS complete"
    )
    write_report(counts, f"{run_folder}/station_counts")
    return export_station_panel(sheet, f"{run_folder}/panel")


def traffic_training_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return training windows of 24 history months and 12 target months, excluding the holdout year."""
    training = station_panel(read_traffic_sheet(spark, tables)).filter(
        f"step <= {_CUTOFF}"
    )
    samples = rebase_window_indexes(
        training_windows(training, STATIONS, MONTHLY_WINDOWS), _MONTH_INDEX_OFFSET
    )
    return samples.selectExpr("station_id", "first_prediction_idx", "history", "target")


def traffic_prediction_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return one validation window per complete station: the holdout year and the preceding 24 months."""
    samples = prediction_windows(
        station_panel(read_traffic_sheet(spark, tables)), STATIONS, MONTHLY_WINDOWS
    )
    return rebase_window_indexes(samples, _MONTH_INDEX_OFFSET).drop("encoder_length")


def traffic_training_scaling(spark: SparkSession, tables: str) -> DataFrame:
    """Standardize each station's volumes using only training-period statistics to avoid holdout leakage."""
    scaled = group_normalize(
        station_panel(read_traffic_sheet(spark, tables)), STATIONS, _CUTOFF
    )
    step_exprs = (
        f"step - {_MONTH_INDEX_OFFSET} AS time_idx",
        f"step <= {_CUTOFF} AS is_training",
    )
    return scaled.selectExpr(
        "station_id", *step_exprs, "volume", "center", "scale", "z"
    )
