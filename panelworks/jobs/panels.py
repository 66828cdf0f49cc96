"""Build panels from raw population rows, meter exports and the traffic sheet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelworks.folders import materialize
from panelworks.functions.bands import MEASURE_CODES, ROLLUP, TOTAL
from panelworks.functions.sql import finite_or_default
from panelworks.functions.times import month_index, step_of, step_time
from panelworks.operators.cleaning import (
    impute_suppressed,
    rollup_age_bands,
    filter_valid_rows,
)
from panelworks.operators.completeness import (
    complete_series_by_count,
    covered_steps,
    eligible_series,
    series_coverage,
    series_days,
    series_eligibility,
)
from panelworks.operators.gaps import resample_mean, trim_and_fill, zero_to_null
from panelworks.operators.partitions import repartition_for_explode
from panelworks.operators.reshape import (
    pack_periods,
    unpack_periods,
    unpivot_measures,
    unpivot_periods,
)
from panelworks.operators.scaling import zscore_by_series
from panelworks.operators.series import (
    StepRange,
    keep_series,
    latest_values,
    select_target,
)
from panelworks.panel import PanelSpec
from panelworks.session import ARROW_BATCH_SETTINGS, temporary_settings
from panelworks.sources.meter_exports import parse_export_columns, parse_meter_readings
from panelworks.sources.panel_csv import read_panel_csv, write_panel_csv

BLOCKS = PanelSpec(("census_id",), "xpop")
BLOCK_MEASURES = PanelSpec(("census_id", "xpop_id"), "xpop")
METERS = PanelSpec(("consumer_id",), "power_usage")
STATIONS = PanelSpec(("station_id",), "volume", unit="month")

TRAFFIC_YEARS = range(2013, 2024)
TRAFFIC_PANEL_SCHEMA = (
    "station_id string, date date, time_idx bigint, volume double, volume_z double"
)

_ROW_KEYS = ["ymd", "hour_of_day", "adm_id", "census_id", "received_at"]


def extract_valid_totals(rows: DataFrame) -> DataFrame:
    """Return valid population rows without age bands, imputing suppressed totals. Keeps duplicates and corrections."""
    return filter_valid_rows(impute_suppressed(rows.selectExpr(*_ROW_KEYS, TOTAL)))


def block_panel(totals: DataFrame) -> DataFrame:
    """Return the most recently received total per block and hour from the output of ``extract_valid_totals``."""
    return select_target(
        latest_values(totals, BLOCKS.keys, [TOTAL]), BLOCKS.keys, TOTAL, BLOCKS.target
    )


def block_measures(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the most recently received values per block and hour, one column per requested ten-year band measure."""
    bands = {name: ROLLUP[name] for name in measures}
    projected = rows.selectExpr(
        *_ROW_KEYS, *(raw_col for raw_cols in bands.values() for raw_col in raw_cols)
    )
    return latest_values(
        filter_valid_rows(rollup_age_bands(impute_suppressed(projected), bands)),
        BLOCKS.keys,
        measures,
    )


def block_measure_panel(rows: DataFrame) -> DataFrame:
    """Unpivot the coded measures into one series per block and measure."""
    measures = list(MEASURE_CODES)
    return unpivot_measures(block_measures(rows, measures), measures).selectExpr(
        *BLOCK_MEASURES.columns
    )


class BlockEligibility(NamedTuple):
    """Eligibility per block, and the step range from midnight on the first day to the last hour."""

    eligibility: DataFrame
    span: StepRange


def check_block_eligibility(totals: DataFrame) -> BlockEligibility:
    """Check each block's eligibility by counting its hours per day in a single pass."""
    block_days = materialize(series_days(totals, BLOCKS), "block-days")
    span = covered_steps(block_days)
    return BlockEligibility(series_eligibility(block_days, BLOCKS, span), span)


class EligibleBlocks(NamedTuple):
    """The panel and IDs of eligible blocks, the last hour of the full table, and the excluded blocks with reasons."""

    panel: DataFrame
    ids: DataFrame
    last_step: int
    left_out: DataFrame


def filter_eligible_blocks(panel: DataFrame) -> EligibleBlocks:
    """Select and materialize the eligible blocks. The panel is materialized first so its input is read only once."""
    materialized = materialize(panel, "panel")
    eligibility, span = check_block_eligibility(materialized)
    eligible_ids = eligible_series(eligibility, BLOCKS)
    eligible_panel = materialize(keep_series(materialized, eligible_ids), "eligible")
    return EligibleBlocks(
        eligible_panel, eligible_ids, span.last, eligibility.filter("NOT eligible")
    )


def eligible_block_panel(rows: DataFrame) -> EligibleBlocks:
    """Build the panel of totals for eligible blocks from raw rows."""
    return filter_eligible_blocks(block_panel(extract_valid_totals(rows)))


def filter_date_range(rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Filter raw rows to an inclusive date range. Dates are compared as strings to allow predicate pushdown."""
    return rows.filter(
        col("ymd").between(*(day.isoformat().replace("-", "") for day in (first, last)))
    )


class MeterHours(NamedTuple):
    """Hourly means with zeros as null, the table's first and last hour, and the last hour with any nonzero usage."""

    hourly: DataFrame
    span: StepRange
    last_live: int
    has_lines: bool

    def panel(self) -> DataFrame:
        """Trim each meter's series to its first and last nonzero hour, filling gaps with 0."""
        return trim_and_fill(self.hourly, METERS)


def truncate_meter_panel(panel: DataFrame, cutoff_step: int) -> DataFrame:
    """Truncate a stored meter panel at ``cutoff_step`` and trim each meter's trailing zeros."""
    truncated = panel.filter(f"step <= {cutoff_step}")
    last_active = (
        truncated.filter("power_usage != 0")
        .groupBy(*METERS.series)
        .agg(expr("max(step) AS last_live"))
    )
    return (
        truncated.join(last_active, METERS.ids)
        .filter("step <= last_live")
        .drop("last_live")
    )


def meter_hours(lines: DataFrame) -> MeterHours:
    """Parse the exports once and materialize hourly means, for jobs that need the table's bounds or multiple passes."""
    means = zero_to_null(
        resample_mean(parse_export_columns(lines), METERS), METERS.target
    )
    with temporary_settings(lines.sparkSession, ARROW_BATCH_SETTINGS):
        means = materialize(means, "meter-hours")
    bounds = means.selectExpr(
        "min(step)", "max(step)", "max(step) FILTER (WHERE power_usage IS NOT NULL)"
    )
    first, last, last_active = bounds.collect()[0]
    hourly = means.filter("consumer_id IS NOT NULL AND step IS NOT NULL")
    return MeterHours(
        hourly,
        StepRange(first or 0, last or 0),
        last_active or 0,
        has_lines=first is not None,
    )


def meter_panel(lines: DataFrame, last_steps: int | None = None) -> DataFrame:
    """Build ``meter_hours(lines).panel()`` as a lazy single-pass plan, optionally limited to ``last_steps`` per meter."""
    hourly = zero_to_null(
        resample_mean(parse_meter_readings(lines), METERS), METERS.target
    )
    return trim_and_fill(hourly, METERS, last_steps=last_steps)


def month_span(years: range) -> StepRange:
    """Return the monthly step range from the first January to the last December of ``years``."""
    return StepRange(
        step_of(dt.datetime(years[0], 1, 1), "month"),
        step_of(dt.datetime(years[-1], 12, 1), "month"),
    )


def station_coverage(sheet: DataFrame, years: range = TRAFFIC_YEARS) -> DataFrame:
    """Compute each station's coverage of ``years`` across all of its rows."""
    months = unpivot_periods(
        sheet.filter("station_id IS NOT NULL"), STATIONS.series, STATIONS.target, years
    )
    return series_coverage(months, STATIONS, month_span(years))


def station_panel(sheet: DataFrame, years: range = TRAFFIC_YEARS) -> DataFrame:
    """Return monthly volumes for stations with exactly one value in every month of ``years``.

    Rows are shuffled in wide format. A station's rows with the same first populated month overlap, so they are
    collapsed into one for the shuffle; two copies are enough to fail the count check. This limits the shuffle to one
    row per station and month.
    """
    packed, steps = pack_periods(
        sheet.filter("station_id IS NOT NULL"), STATIONS.series, years
    )
    first_month_expr = f"array_position(transform(cells, cell -> {finite_or_default('cell')} IS NOT NULL), true) AS opening"
    rows = packed.selectExpr("*", first_month_expr).groupBy("station_id", "opening")
    rows = rows.agg(expr("array_repeat(max(cells), int(least(count(*), 2))) AS copies"))
    rows = repartition_for_explode(rows, "station_id").selectExpr(
        "station_id", "explode(copies) AS cells"
    )
    return complete_series_by_count(
        unpack_periods(rows, steps, STATIONS.target), STATIONS, 12 * len(years)
    )


def export_station_panel(
    sheet: DataFrame, path: str, years: range = TRAFFIC_YEARS
) -> DataFrame:
    """Write raw and standardized volumes for complete stations to CSV, then read back and return the result."""
    panel = zscore_by_series(station_panel(sheet, years), STATIONS, "volume_z")
    with_date = panel.withColumn("date", step_time("step", "month").cast("date"))
    time_idx = month_index("date", years[0]).alias("time_idx")
    write_panel_csv(
        with_date.select("station_id", "date", time_idx, "volume", "volume_z"), path
    )
    return read_panel_csv(sheet.sparkSession, path, TRAFFIC_PANEL_SCHEMA)
