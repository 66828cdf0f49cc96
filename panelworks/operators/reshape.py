"""Reshaping tables from wide to long format."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelworks.functions.bands import MEASURE_CODES
from panelworks.functions.sql import array_of, finite_or_default, literal, quoted
from panelworks.functions.times import step_of

_MONTH_COLUMN = re.compile(r"m?(?P<year>[0-9]{4})[-_](?P<month>0?[1-9]|1[0-2])")


def unpivot_series(
    df: DataFrame, time_col: str, series_col: str, value_col: str
) -> DataFrame:
    """Unpivot one column per series into one row per time and series, preserving nulls."""
    return df.unpivot(
        time_col,
        [quoted(name) for name in df.columns if name != time_col],
        series_col,
        value_col,
    )


def unpivot_measures(
    df: DataFrame,
    measures: Sequence[str],
    value_col: str = "xpop",
    codes: Mapping[str, int] = MEASURE_CODES,
) -> DataFrame:
    """Unpivot measure columns into ``value_col``, with their names in ``measure`` and codes, if any, in ``xpop_id``."""
    keep_cols = [quoted(name) for name in df.columns if name not in measures]
    structs = (
        f"struct({literal(name)} AS measure, int({codes.get(name, 'NULL')}) AS xpop_id, "
        f"{quoted(name)} AS {quoted(value_col)})"
        for name in measures
    )
    return df.selectExpr(*keep_cols, f"inline({array_of(structs)})")


def period_columns(columns: Sequence[str]) -> dict[str, dt.datetime]:
    """Map month columns, such as ``m2007_1`` or ``2007-1``, to their start dates, in chronological order."""
    matches = filter(None, map(_MONTH_COLUMN.fullmatch, columns))
    months = {
        match.string: dt.datetime(int(match["year"]), int(match["month"]), 1)
        for match in matches
    }
    if not months:
        raise ValueError("no column is named for a month")
    return dict(sorted(months.items(), key=lambda item: item[1]))


def pack_periods(
    sheet: DataFrame, id_cols: Sequence[str], years: range | None = None
) -> tuple[DataFrame, list[int]]:
    """Pack a sheet's month columns into a ``cells`` array and return the result with each element's step.

    If ``years`` is given, columns for other years are pruned.
    """
    months = {
        name: start
        for name, start in period_columns(sheet.columns).items()
        if not years or start.year in years
    }
    cells_expr = f"CAST({array_of(map(quoted, months))} AS array<double>) AS cells"
    return sheet.selectExpr(*map(quoted, id_cols), cells_expr), [
        step_of(start, "month") for start in months.values()
    ]


def unpack_periods(
    packed: DataFrame, steps: Sequence[int], value_col: str
) -> DataFrame:
    """Explode ``pack_periods`` output into one row per cell and monthly ``step``, keeping missing cells as null."""
    keep_cols = [quoted(name) for name in packed.columns if name != "cells"]
    step_expr = f"CAST({array_of(steps)} AS array<bigint>)[_place] AS step"
    exploded = packed.selectExpr(*keep_cols, "posexplode(cells) AS (_place, _cell)")
    return exploded.selectExpr(
        *keep_cols, step_expr, f"{finite_or_default('_cell')} AS {quoted(value_col)}"
    )


def unpivot_periods(
    sheet: DataFrame, id_cols: Sequence[str], value_col: str, years: range | None = None
) -> DataFrame:
    """Unpivot one column per month into rows with a monthly ``step``."""
    return unpack_periods(*pack_periods(sheet, id_cols, years), value_col)
