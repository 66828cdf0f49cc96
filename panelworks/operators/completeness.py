"""Completeness checks for series, days and columns.

Sets of hours and months are stored as bitmasks, so duplicates are merged before the shuffle without a distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, last_day

from panelworks.functions.sql import array_of, finite_or_default, literal, quoted
from panelworks.functions.times import HOURS_PER_DAY, calendar_days
from panelworks.operators.reshape import period_columns
from panelworks.operators.series import StepRange, distinct_series, keep_series
from panelworks.panel import PanelSpec

_MASK_BITS = 62


def hours_per_day(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Aggregate by series and day (``dt``) into ``row_count``, ``hour_mask``, ``last_step`` and ``hour_count``.

    ``hour_mask`` has one bit set for each distinct hour.
    """
    index = quoted(spec.index)
    id_cols = list(map(quoted, spec.series))
    hour = f"int(pmod({index}, {HOURS_PER_DAY}))"
    day = f"date_from_unix_date(int(({index} - {hour}) DIV {HOURS_PER_DAY}))"
    hour_bits_df = df.selectExpr(
        *id_cols, f"{day} AS dt", f"shiftleft(1, {hour}) AS _bit", f"{index} AS _step"
    )
    daily_df = hour_bits_df.groupBy(*spec.series, "dt").agg(
        expr("count(*) AS row_count"),
        expr("bit_or(_bit) AS hour_mask"),
        expr("max(_step) AS last_step"),
    )
    return daily_df.selectExpr("*", "bit_count(hour_mask) AS hour_count")


def incomplete_series_days(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the partially covered days of each series, with their ``missing_hours``."""
    missing_expr = f"filter(sequence(0, {HOURS_PER_DAY - 1}), hour -> bit_get(hour_mask, hour) = 0) AS missing_hours"
    incomplete_df = hours_per_day(df, spec).filter(f"hour_count < {HOURS_PER_DAY}")
    return incomplete_df.selectExpr(
        *map(quoted, spec.series), "dt", "hour_count", missing_expr
    )


def series_days(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count each series' ``days`` and ``incomplete_days``, and find its ``first_midnight`` step and ``last_step``."""
    return (
        hours_per_day(df, spec)
        .groupBy(*spec.series)
        .agg(
            expr("count(*) AS days"),
            expr(f"count_if(hour_count < {HOURS_PER_DAY}) AS incomplete_days"),
            expr(f"unix_date(min(dt)) * {HOURS_PER_DAY}L AS first_midnight"),
            expr("max(last_step) AS last_step"),
        )
    )


def covered_steps(series_days_df: DataFrame) -> StepRange:
    """Return the step range of ``series_days`` output, from the start of the first day to the last observed hour."""
    return StepRange(
        *series_days_df.selectExpr(
            "coalesce(min(first_midnight), 0)", "coalesce(max(last_step), 0)"
        ).collect()[0]
    )


def series_eligibility(
    series_days_df: DataFrame, spec: PanelSpec, span: StepRange
) -> DataFrame:
    """Flag the series in ``series_days`` output that meet the completeness criteria.

    A series is ``eligible`` if it appears on the first day of ``span`` and has no incomplete days. Days with no rows
    at all only count against ``eligible_strict``.
    """
    day_count = (span.last - span.first) // HOURS_PER_DAY + 1
    stats_df = series_days_df.selectExpr(
        *map(quoted, spec.series),
        f"first_midnight = {span.first} AS on_first_day",
        "incomplete_days",
        f"{day_count} - days AS absent_days",
    )
    is_eligible = "on_first_day AND incomplete_days = 0"
    return stats_df.selectExpr(
        "*",
        f"{is_eligible} AS eligible",
        f"{is_eligible} AND absent_days = 0 AS eligible_strict",
    )


def eligible_series(
    eligibility_df: DataFrame,
    spec: PanelSpec,
    strict: bool = False,
    anchor_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the ids of the eligible series in ``series_eligibility`` output.

    If ``anchor_rows`` is given (e.g. another day's rows), a series must appear there instead of on the first day.
    """
    if anchor_rows is None:
        return eligibility_df.filter(
            "eligible_strict" if strict else "eligible"
        ).select(*spec.series)
    complete_df = eligibility_df.filter(
        "incomplete_days = 0 AND absent_days = 0" if strict else "incomplete_days = 0"
    )
    return keep_series(
        complete_df.select(*spec.series), distinct_series(anchor_rows, spec)
    )


def day_coverage(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return ``row_count`` and distinct ``series`` and ``hours`` counts for every day of each month that has data."""
    counts = "struct(sum(row_count) AS row_count, count(*) AS series, bit_count(bit_or(hour_mask)) AS hours) AS counts"
    daily_df = hours_per_day(df, spec).groupBy("dt").agg(expr(counts))
    counts_by_day = expr("map_from_entries(collect_list(struct(dt, counts))) AS by_day")
    monthly_df = daily_df.groupBy(last_day("dt").alias("month")).agg(counts_by_day)
    calendar_df = monthly_df.select(
        explode(calendar_days("month")).alias("dt"), "by_day"
    )
    return calendar_df.selectExpr(
        "dt",
        *(
            f"coalesce(by_day[dt].{name}, 0) AS {name}"
            for name in ("row_count", "series", "hours")
        ),
    )


def series_coverage(df: DataFrame, spec: PanelSpec, span: StepRange) -> DataFrame:
    """Measure each series' coverage of a short ``span``, such as a few years of monthly steps.

    Returns ``value_count``, ``steps_covered``, the ``first_missing`` step and ``complete`` (one value for every step).
    """
    num_steps = span.last - span.first + 1
    offset = (
        f"IF({quoted(spec.target)} IS NULL, NULL, {quoted(spec.index)} - {span.first})"
    )
    offsets_df = df.selectExpr(
        *map(quoted, spec.series),
        f"IF({offset} BETWEEN 0 AND {num_steps - 1}, {offset}, NULL) AS _place",
    )
    masks = array_of(
        f"bit_or(IF(_place DIV {_MASK_BITS} = {mask_idx}, shiftleft(1L, int(_place % {_MASK_BITS})), 0))"
        for mask_idx in range((num_steps - 1) // _MASK_BITS + 1)
    )
    coverage_df = offsets_df.groupBy(*spec.series).agg(
        expr("count(_place) AS value_count"), expr(f"{masks} AS _masks")
    )
    is_gap = f"bit_get(_masks[int(place DIV {_MASK_BITS})], place % {_MASK_BITS}) = 0"
    return coverage_df.selectExpr(
        "*", f"filter(sequence(0, {num_steps - 1}), place -> {is_gap}) AS _gaps"
    ).selectExpr(
        *map(quoted, spec.series),
        "value_count",
        f"{num_steps} - size(_gaps) AS steps_covered",
        f"{span.first}L + get(_gaps, 0) AS first_missing",
        f"value_count = {num_steps} AND size(_gaps) = 0 AS complete",
    )


def complete_series_by_count(df: DataFrame, spec: PanelSpec, n: int) -> DataFrame:
    """Return the panel of series that have exactly ``n`` non-null values, each at a distinct step."""
    non_null_df = df.filter(col(spec.target).isNotNull())
    steps_df = non_null_df.groupBy(*spec.keys).agg(
        count("*").alias("_values"), F.max(spec.target).alias(spec.target)
    )
    series_window = Window.partitionBy(*spec.series)
    is_complete = (count("*").over(series_window) == n) & (
        F.sum("_values").over(series_window) == n
    )
    return (
        steps_df.withColumn("_complete", is_complete)
        .filter("_complete")
        .select(*spec.columns)
    )


def completeness_by_start_year(wide_df: DataFrame) -> DataFrame:
    """For each ``start_year``, count the rows with no missing months from then on. Expects one column per month."""
    month_cols = period_columns(wide_df.columns)
    years = sorted({start.year for start in month_cols.values()})
    year_array = array_of(start.year for start in month_cols.values())
    value_array = array_of(map(quoted, month_cols))
    gap_years = f"transform({value_array}, (cell, i) -> IF({finite_or_default('cell')} IS NULL, {year_array}[i], 0))"
    counts = array_of(
        f"struct({year} AS start_year, '{year}~{years[-1]}' AS year_range, "
        f"count_if(last_gap < {year}) AS complete_rows)"
        for year in years
    )
    return wide_df.selectExpr(f"array_max({gap_years}) AS last_gap").selectExpr(
        f"inline({counts})"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and missing and present counts. NaN and infinity count as missing."""
    profile_exprs = []
    for name, dtype in df.dtypes:
        present_count = f"count({finite_or_default(quoted(name)) if dtype in ('double', 'float') else quoted(name)})"
        profile_exprs.append(
            f"struct({literal(name)} AS column_name, {literal(dtype.removesuffix('_ntz'))} AS data_type, "
            f"count(*) - {present_count} AS missing_count, {present_count} AS present_count)"
        )
    return df.selectExpr(f"inline({array_of(profile_exprs)})")
