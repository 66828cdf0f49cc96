"""Global row numbering without a single-partition sort.

Rows are range-partitioned and only the partition sizes are collected. A row's global position is the number of rows in
earlier partitions plus its position within its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from panelworks.folders import materialize
from panelworks.functions.sql import array_of, quoted
from panelworks.operators.joins import lookup_join
from panelworks.operators.partitions import explode_range


class NumberedRows(NamedTuple):
    """Rows with their global positions, and the last position."""

    rows: DataFrame
    count: int


def running_total(
    df: DataFrame, order_by: Sequence[str], weight: str, output_col: str
) -> NumberedRows:
    """Add the cumulative sum of the SQL expression ``weight`` as ``output_col``. ``order_by`` must have no ties."""
    bucketed = materialize(
        df.repartitionByRange(*order_by).withColumn("_bucket", spark_partition_id()),
        "ordered",
    )
    totals = dict(bucketed.groupBy("_bucket").agg(expr(f"sum({weight})")).collect())
    offsets = [
        0,
        *accumulate(
            totals.get(bucket, 0) for bucket in range(max(totals, default=0) + 1)
        ),
    ]
    order_clause = ", ".join(map(quoted, order_by))
    local_sum = f"sum({weight}) OVER (PARTITION BY _bucket ORDER BY {order_clause} ROWS UNBOUNDED PRECEDING)"
    global_sum = (
        f"{array_of(f'{offset}L' for offset in offsets)}[_bucket] + {local_sum}"
    )
    return NumberedRows(
        bucketed.selectExpr("*", f"{global_sum} AS {quoted(output_col)}").drop(
            "_bucket"
        ),
        offsets[-1],
    )


def number_distinct_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "pos"
) -> NumberedRows:
    """Number rows from 1, sorted ascending on ``order_by``, which must uniquely identify each row."""
    return running_total(df, order_by, "1", output_col)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "pos"
) -> DataFrame:
    """Number rows from 1, sorted ascending on ``order_by``.

    Exact duplicates are collapsed into one row for the shuffle, then expanded with consecutive numbers.
    """
    order_by = list(dict.fromkeys([*order_by, *df.columns]))
    row_counts = df.groupBy(*order_by).agg(F.count("*").alias("_copies"))
    ranked = running_total(row_counts, order_by, "_copies", "_end").rows
    return explode_range(
        ranked, "_end - _copies + 1", "_end", output_col, rebalance=True
    ).select(*df.columns, output_col)


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, or None if it has no values. Even counts average the two middle values."""
    values = df.unpivot([], list(columns), "name", "value").filter("value IS NOT NULL")
    value_counts = values.groupBy("name", "value").agg(F.count("*").alias("copies"))
    ranked = running_total(value_counts, ["name", "value"], "copies", "last").rows
    counts = df.agg(*(F.count(name) for name in sorted(columns))).collect()[0]
    median_exprs, offset = [], 0
    for count in counts:
        middle_ranks = (offset + (count + 1) // 2, offset + count // 2 + 1)
        low, high = (
            f"max(IF({rank} BETWEEN last - copies + 1 AND last, value, NULL))"
            for rank in middle_ranks
        )
        median_exprs.append(f"IF({count} > 0, ({low} + {high}) / 2, NULL)")
        offset += count
    return dict(zip(sorted(columns), ranked.selectExpr(*median_exprs).collect()[0]))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    count: str = "count",
) -> DataFrame:
    """Compute the value ``count`` and one exact quantile column per entry in ``levels``, skipping null group keys.

    Each quantile is linearly interpolated at rank level * (count - 1) of the ascending values. Sorting a large group
    is distributed across all tasks.
    """
    value_sql = quoted(value_col)
    count_sql = quoted(count)
    value_counts = (
        df.filter(f"{value_sql} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    ranked = running_total(value_counts, [*keys, value_col], "_copies", "_end").rows
    groups = ranked.groupBy(*keys).agg(
        F.sum("_copies").alias(count), expr("min(_end - _copies) AS _start")
    )

    def value_at_rank(rank: str) -> str:
        return f"max(IF(_start + {rank} BETWEEN _end - _copies AND _end - 1, {value_sql}, NULL))"

    def interpolate(rank: str) -> str:
        low = value_at_rank(f"floor({rank})")
        high = value_at_rank(f"ceil({rank})")
        return f"least({low} + ({rank} - floor({rank})) * ({high} - {low}), {high})"

    aggs = (
        expr(interpolate(f"{level}D * ({count_sql} - 1)")).alias(name)
        for name, level in levels.items()
    )
    return (
        lookup_join(ranked, materialize(groups, "groups"), keys, split_by=[value_col])
        .groupBy(*keys, count)
        .agg(*aggs)
    )
