"""Selecting, summarizing and ordering the series of a panel."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, row_number

from panelworks.functions.sql import quoted
from panelworks.functions.times import (
    HOURS_PER_DAY,
    calendar_features,
    elapsed_features,
    step_time,
)
from panelworks.operators.joins import split_hot_keys
from panelworks.panel import PanelSpec

# Pairing each value with its arrival time enables map-side aggregation but makes rows four times as wide. Above this
# many value columns, shuffling the raw rows is cheaper.
_MAX_PAIRED_VALUES = 4


class StepRange(NamedTuple):
    """The first and last step of a table. Both are 0 if the table is empty."""

    first: int
    last: int


def _latest_by_sorting(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], arrival_col: str
) -> DataFrame:
    """Compute ``latest_values`` in one shuffle.

    The window frame of each key's first row contains only the rows tied for the latest arrival time.
    """
    key_cols = list(map(quoted, keys))
    window = (
        f"OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {quoted(arrival_col)} DESC)"
    )
    aggs = (f"max({name}) {window} AS {name}" for name in map(quoted, columns))
    return (
        df.selectExpr(*key_cols, *aggs, f"row_number() {window} AS _recency")
        .filter("_recency = 1")
        .drop("_recency")
    )


def _latest_by_aggregation(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], arrival_col: str
) -> DataFrame:
    """Compute ``latest_values`` in two shuffles. Rows are reduced map-side before each, so hot keys are safe."""
    deduped = df.groupBy(*keys, arrival_col).agg(
        *(expr(f"max({name}) AS {name}") for name in map(quoted, columns))
    )
    recency_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(arrival_col))
    )
    return (
        deduped.withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .drop("_recency", arrival_col)
    )


def latest_values(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    arrival_col: str = "received_at",
) -> DataFrame:
    """Deduplicate by ``keys``, keeping each column's latest value by arrival time and breaking ties by maximum value.

    Wide rows are shuffled once without pre-aggregation. To avoid skew, rows are first counted per series (all ``keys``
    but the last), and hot series use map-side aggregation instead.
    """
    if len(columns) <= _MAX_PAIRED_VALUES:
        latest = (
            f"max(struct({quoted(arrival_col)}, {name} AS value)).value AS {name}"
            for name in map(quoted, columns)
        )
        return df.groupBy(*keys).agg(*map(expr, latest))
    regular_df, hot_df = split_hot_keys(df, keys[:-1] or keys)
    latest = _latest_by_sorting(regular_df, keys, columns, arrival_col)
    return (
        latest
        if hot_df is None
        else latest.union(_latest_by_aggregation(hot_df, keys, columns, arrival_col))
    )


def select_target(
    df: DataFrame, id_cols: Sequence[str], target_col: str, alias: str
) -> DataFrame:
    """Select ``id_cols`` and ``target_col``, renaming the target to ``alias``."""
    return df.selectExpr(
        *map(quoted, id_cols), f"{quoted(target_col)} AS {quoted(alias)}"
    )


def filter_series(df: DataFrame, spec: PanelSpec, *series_id: object) -> DataFrame:
    """Filter to a single series, identified by one value per ID column."""
    for column, value in zip(spec.series, series_id, strict=True):
        df = df.filter(col(column) == lit(value))
    return df


def filter_time_range(
    df: DataFrame, time_col: str, start: object, end: object, closed: str = "both"
) -> DataFrame:
    """Filter to rows from ``start`` to ``end``; None means unbounded. ``closed`` is both, left, right or neither."""
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"closed must be both, left, right or neither, not {closed!r}")
    value = col(time_col)
    if start is not None:
        df = df.filter(value >= start if closed in ("both", "left") else value > start)
    if end is not None:
        df = df.filter(value <= end if closed in ("both", "right") else value < end)
    return df


def distinct_series(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the distinct series IDs."""
    return df.select(*spec.series).distinct()


def keep_series(panel: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Filter ``panel`` with a semi join on all columns of ``series_ids``."""
    return panel.join(series_ids, series_ids.columns, "left_semi")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def time_bounds(df: DataFrame, spec: PanelSpec) -> StepRange:
    """Collect the global first and last step. Using them as literals enables predicate pushdown in later filters."""
    index = quoted(spec.index)
    return StepRange(
        *df.selectExpr(
            f"coalesce(min({index}), 0)", f"coalesce(max({index}), 0)"
        ).collect()[0]
    )


def from_midnight(step_range: StepRange) -> StepRange:
    """Round the start of an hourly step range down to midnight."""
    return StepRange(
        step_range.first - step_range.first % HOURS_PER_DAY, step_range.last
    )


def series_mean(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the number of ``steps``, target ``mean``, ``first_step`` and ``last_step`` per series."""
    return panel.groupBy(*spec.series).agg(
        count("*").alias("steps"),
        avg(spec.target).alias("mean"),
        F.min(spec.index).alias("first_step"),
        F.max(spec.index).alias("last_step"),
    )


def series_measure_mean(
    df: DataFrame, spec: PanelSpec, measures: Sequence[str]
) -> DataFrame:
    """Compute the number of ``steps`` and the mean of each measure per series, keeping the measure column names."""
    means = (expr(f"avg({name}) AS {name}") for name in map(quoted, measures))
    return df.groupBy(*spec.series).agg(count("*").alias("steps"), *means)


def with_time_features(
    panel: DataFrame, spec: PanelSpec, origin_step: int
) -> DataFrame:
    """Replace an hourly panel's step with ``date``, the time elapsed since ``origin_step`` and calendar features."""
    value_cols = [name for name in panel.columns if name not in spec.keys]
    with_date = panel.withColumn("date", step_time(spec.index))
    return with_date.select(
        *spec.series,
        "date",
        *value_cols,
        *elapsed_features("date", origin_step),
        *calendar_features("date"),
    )


def sort_by_time(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Repartition by series and sort each series by time. There is no global ordering across series."""
    return panel.repartition(*spec.series).sortWithinPartitions(*spec.keys)


def head_rows(panel: DataFrame, spec: PanelSpec, n: int) -> DataFrame:
    """Return the first ``n`` rows by series and step, numbered from 1 in ``pos``. Each task emits at most ``n``."""
    columns = ", ".join(map(quoted, dict.fromkeys([*spec.keys, *panel.columns])))
    top_n = (
        panel.orderBy(*spec.keys)
        .limit(n)
        .selectExpr(f"sort_array(collect_list(struct({columns}))) AS first")
    )
    return top_n.selectExpr("posexplode(first)").selectExpr("pos + 1 AS pos", "col.*")
