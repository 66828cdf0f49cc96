"""Clean raw population data: normalize headers, cast, validate, impute suppressed counts and roll up age bands."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks.functions.bands import COUNT_PLACES, ROLLUP, SUPPRESSED_COUNT_FILL
from panelworks.functions.sql import (
    evaluate_once,
    finite_or_default,
    literal,
    parse_number,
    quoted,
    round_half_even,
    with_expressions,
)
from panelworks.functions.text import HEADER_RULES
from panelworks.functions.times import HOURS_PER_DAY, compose_time, parse_ymd

COUNT_COLUMN_MARKER = "xpop"
# Maps column name substrings to types. The first match applies; unmatched columns remain strings.
TYPE_RULES = {COUNT_COLUMN_MARKER: "double", "hour": "int"}


def normalize_headers(
    df: DataFrame, rules: Sequence[tuple[str, str]] = HEADER_RULES
) -> DataFrame:
    """Rename all columns by applying the literal replacements in ``rules`` in order."""
    return df.toDF(
        *(
            reduce(lambda name, rule: name.replace(*rule), rules, raw_name)
            for raw_name in df.columns
        )
    )


def _cast_field_sql(name: str, expr: str) -> str:
    """Build SQL that casts a CSV field to the type implied by its column name. Invalid values become null."""
    dtype = next(
        (dtype for substring, dtype in TYPE_RULES.items() if substring in name),
        "string",
    )
    if dtype == "double":
        return parse_number(expr)
    if dtype == "int":
        return f"IF({expr} RLIKE r'\\A[0-9]{{1,2}}\\z', int({expr}), NULL)"
    return f"IF({expr} IN ('', '*'), NULL, {expr})"


def cast_by_name(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Cast string columns (all by default) by name: counts to double and the hour to int. Ids remain strings."""
    return with_expressions(
        df,
        {name: _cast_field_sql(name, quoted(name)) for name in columns or df.columns},
    )


def _with_time(df: DataFrame, date_col: str, hour_col: str) -> DataFrame:
    step = F.expr(f"unix_date(dt) * {HOURS_PER_DAY}L + {quoted(hour_col)}")
    dated_df = df.withColumn("dt", evaluate_once(parse_ymd(date_col)))
    return dated_df.withColumns({"time": compose_time("dt", hour_col), "step": step})


def _validation_rules(hour_col: str) -> dict[str, str]:
    return {
        "bad_date": "dt IS NOT NULL",
        "bad_hour": f"{quoted(hour_col)} BETWEEN 0 AND {HOURS_PER_DAY - 1}",
        "no_adm_id": "adm_id NOT IN ('', '*')",
        "no_census_id": "census_id NOT IN ('', '*')",
    }


def validate_rows(
    df: DataFrame, date_col: str = "ymd", hour_col: str = "hour_of_day"
) -> DataFrame:
    """Add ``dt``, ``time``, ``step`` and ``reason`` (the first failed validation rule, or null for a valid row)."""
    branches = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN {literal(reason)}"
        for reason, rule in _validation_rules(hour_col).items()
    )
    return _with_time(df, date_col, hour_col).selectExpr(
        "*", f"CASE {branches} END AS reason"
    )


def filter_valid_rows(
    df: DataFrame, date_col: str = "ymd", hour_col: str = "hour_of_day"
) -> DataFrame:
    """Keep rows with a valid date, an hour from 0 to 23 and both ids, and add ``dt``, ``time`` and ``step``."""
    return _with_time(df, date_col, hour_col).filter(
        " AND ".join(_validation_rules(hour_col).values())
    )


def _get_count_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if COUNT_COLUMN_MARKER in name and dtype == "double"
    ]


def impute_suppressed(df: DataFrame, value: float = SUPPRESSED_COUNT_FILL) -> DataFrame:
    """Fill every missing count, including the total, with ``value``."""
    return with_expressions(
        df,
        {
            name: finite_or_default(quoted(name), f"double({value})")
            for name in _get_count_columns(df)
        },
    )


def zero_fill_truncate(df: DataFrame) -> DataFrame:
    """Cast counts to integers, truncating toward zero and filling missing values with 0."""
    return with_expressions(
        df,
        {
            name: f"coalesce(try_cast({quoted(name)} AS bigint), 0)"
            for name in _get_count_columns(df)
        },
    )


def rollup_age_bands(
    df: DataFrame, bands: Mapping[str, Sequence[str]] = ROLLUP
) -> DataFrame:
    """Replace the source count columns with the rounded sums defined by ``bands``. The total is never recomputed."""
    sum_exprs = {
        name: round_half_even(" + ".join(map(quoted, cols)), COUNT_PLACES)
        for name, cols in bands.items()
    }
    return with_expressions(
        df, sum_exprs, drop=[col for cols in bands.values() for col in cols]
    )


def clean_counts(df: DataFrame) -> DataFrame:
    """Impute suppressed counts before rolling up age bands, so that two suppressed bands sum to 4."""
    return rollup_age_bands(impute_suppressed(df))


def pair_adjacent_bands(columns: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Derive the ``bands`` mapping for ``rollup_age_bands`` from a schema's column order.

    A count column for the first half of a decade is paired with the next one, which must cover the second half.
    """
    count_cols = iter(name for name in columns if COUNT_COLUMN_MARKER in name)
    bands = {}
    for name in count_cols:
        if "0to" not in name or "9" in name:
            bands[name] = (name,)
            continue
        decade = name[:-1] + "9"
        expected = decade.replace("0to", "5to")
        actual = next(count_cols, None)
        if actual != expected:
            raise ValueError(f"{name} must be followed by {expected}, not {actual}")
        bands[decade] = (name, actual)
    return bands
