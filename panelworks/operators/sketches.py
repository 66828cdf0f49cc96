"""Approximate aggregations using fixed-size sketches, which merge across tasks regardless of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelworks.functions.quantiles import QUANTILES
from panelworks.functions.sql import array_of, quoted

# The theta sketch keeps the 2**13 smallest hashes: exact up to that cardinality, with about 1.1% standard error beyond.
DISTINCT_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def approx_distinct(
    df: DataFrame, group_cols: Sequence[str], column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute each group's exact ``row_count`` and an approximate distinct count per entry in ``column_sets``."""
    estimates = (
        f"theta_sketch_estimate(theta_sketch_agg(xxhash64({', '.join(map(quoted, columns))}), {DISTINCT_SKETCH_BITS}))"
        f" AS {quoted(name)}"
        for name, columns in column_sets.items()
    )
    return df.groupBy(*group_cols).agg(
        expr("count(*) AS row_count"), *map(expr, estimates)
    )


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, count: str = "row_count"
) -> DataFrame:
    """Compute each group's exact non-null count and an approximate, uninterpolated quantile per forecast level."""
    levels = array_of(f"{level}D" for level in QUANTILES.values())
    percentiles = expr(
        f"percentile_approx({quoted(value_col)}, {levels}, {QUANTILE_ACCURACY}) AS _levels"
    )
    aggregated = df.groupBy(*group_cols).agg(
        F.count(value_col).alias(count), percentiles
    )
    return aggregated.selectExpr(
        *map(quoted, [*group_cols, count]),
        *(f"_levels[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
    )
