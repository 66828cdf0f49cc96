"""Scalable cumulative sums within groups of any size.

A window over a whole group would run in a single task. Instead, each group is split into ordered buckets: one window
runs within each bucket, and a second window over the bucket totals supplies each bucket's starting offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(
    spark: SparkSession, hash_col: Column, per_partition: int = 1
) -> Column:
    """Map a 64-bit hash to equal-width, order-preserving buckets, at least ``per_partition`` per shuffle partition."""
    return shiftright(
        hash_col, 64 - (per_partition * get_shuffle_partitions(spark)).bit_length()
    )


def running_totals(
    df: DataFrame,
    group: str,
    bucket: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``values``.

    Rows are ordered by ``bucket`` and then by ``order_by``. Group and bucket must not be null. ``df`` is scanned twice,
    once for only these columns, so it must be deterministic.
    """
    offset_window = (
        Window.partitionBy(group)
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy(group, bucket)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_totals = df.groupBy(group, bucket).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = [
        coalesce(F.sum(col(name)).over(offset_window), lit(0)).alias(name)
        for name in values
    ]
    joined = df.join(bucket_totals.select(group, bucket, *offsets), [group, bucket])
    return joined.withColumns(
        {
            name: col(name) + F.sum(value).over(row_window)
            for name, value in values.items()
        }
    )
