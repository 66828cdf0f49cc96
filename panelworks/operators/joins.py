"""Joins that handle data skew, where one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    last,
    lead,
    lit,
    struct,
    trunc,
)

from panelworks.functions.sql import quoted
from panelworks.operators.partitions import estimated_bytes
from panelworks.panel import PanelSpec
from panelworks.session import get_setting_bytes

# A key is hot if its row count exceeds both 1 / SPLITS_PER_TASK of an average task and the minimum split size.
SPLITS_PER_TASK = 4
LEAST_PIECE_ROWS = 10_000
STREAM_SALTS = 16
# Maximum number of steps per time bucket when a series is joined to its aggregates.
STRETCH_STEPS = 65_536


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits within the session's broadcast threshold.

    Spark's file-based size estimate is enough for small inputs. It ignores the effect of filters and aggregations,
    so larger inputs are scanned to measure their size.
    """
    threshold = get_setting_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if threshold < 0:
        return False
    if estimated_bytes(rows) <= threshold:
        return True
    row_bytes = f"octet_length(string(struct(*))) + {8 * len(rows.columns)}"
    return (
        rows.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0] <= threshold
    )


def _find_hot_keys(
    rows: DataFrame, keys: Sequence[str], least_piece: int
) -> DataFrame | None:
    """Return the hot keys with their salt counts in ``_salts``, or None. Hot keys cannot outnumber the splits."""
    num_splits = SPLITS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = rows.select(struct(*keys).alias("key")).rollup("key").count()
    top_counts = dict(counts.orderBy(desc("count")).limit(num_splits + 1).collect())
    split_size = max(top_counts.pop(None, 0) / num_splits, least_piece)
    hot = [
        (key, math.ceil(count / split_size))
        for key, count in top_counts.items()
        if count > split_size
    ]
    return (
        rows.sparkSession.createDataFrame(hot, counts.schema).selectExpr(
            "key.*", "count AS _salts"
        )
        if hot
        else None
    )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed rows and hot-key rows (None if there are none). Triggers a count by ``keys``."""
    hot_keys = _find_hot_keys(rows, keys, LEAST_PIECE_ROWS)
    if hot_keys is None:
        return rows, None
    broadcast_keys = broadcast(hot_keys.select(struct(*keys).alias("_hot")))
    is_hot = struct(*keys) == col("_hot")
    return rows.join(broadcast_keys, is_hot, "left_anti"), rows.join(
        broadcast_keys, is_hot, "left_semi"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    split_by: Sequence[str] = (),
    least_piece: int = LEAST_PIECE_ROWS,
) -> DataFrame:
    """Join a large table to a lookup table with few rows per key, avoiding a shuffle where possible.

    The lookup is broadcast if it fits. Otherwise both sides are shuffled, and each hot key of ``rows`` is salted across
    as many tasks as it needs, based on the input partition and the ``split_by`` columns. Both inputs may be scanned
    more than once, so they should be file-backed. Hot keys cannot be detected in a stream, so all its keys are salted.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with {how!r}")
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    hot_keys = None if rows.isStreaming else _find_hot_keys(rows, keys, least_piece)
    if hot_keys is None and not rows.isStreaming:
        return rows.join(lookup.hint("merge"), keys, how)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if rows.isStreaming:
            with_salt_counts = df.withColumn("_salts", lit(STREAM_SALTS))
        else:
            with_salt_counts = df.join(broadcast(hot_keys), keys, "left")
        return with_salt_counts.selectExpr("*", f"{salt_expr} AS _salt").drop("_salts")

    # Unlike a random salt, the input partition ID distributes duplicate rows deterministically across task retries.
    hash_expr = f"bigint(hash({', '.join(map(quoted, split_by))}))" if split_by else "0"
    salted_rows = add_salt(
        rows, f"pmod(spark_partition_id() + {hash_expr}, coalesce(_salts, 1))"
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def with_series_totals(
    panel: DataFrame,
    spec: PanelSpec,
    aggs: Mapping[str, Column],
    most_steps: int | None = None,
) -> DataFrame:
    """Add per-series aggregates to each row, like a window function, without sending a long series to a single task.

    Aggregates are combined map-side, then replicated to each non-empty time bucket of the series. A null ID or step is
    treated as a distinct value, and existing columns named in ``aggs`` are replaced. ``panel`` is scanned twice, unless
    the maximum series length ``most_steps`` fits in one bucket, in which case a plain window is used.
    """
    if most_steps is not None and most_steps <= STRETCH_STEPS:
        columns = (quoted(name) for name in panel.columns if name not in aggs)
        window = Window.partitionBy(*spec.series)
        return panel.select(
            *columns, *(agg.over(window).alias(name) for name, agg in aggs.items())
        )
    bucket = floor(col(spec.index) / STRETCH_STEPS).alias("_number")
    bucketed = panel.withColumn("_stretch", struct(*spec.series, bucket))
    agg_exprs = (agg.alias(name) for name, agg in aggs.items())
    series_aggs = bucketed.groupBy(*spec.series).agg(
        collect_set("_stretch").alias("_stretches"), *agg_exprs
    )
    replicated_aggs = series_aggs.select(explode("_stretches").alias("_stretch"), *aggs)
    return bucketed.drop(*aggs).join(replicated_aggs, "_stretch").drop("_stretch")


def value_as_of(
    probes: DataFrame, values: DataFrame, ids: Sequence[str], time: str, value: str
) -> DataFrame:
    """As-of join each distinct ID and time in ``probes`` to the latest ``value`` at or before that time, or null.

    ``values`` must have one row per ID and time. Both sides are unioned, sorted and forward-filled to avoid a range
    join. The fill is partitioned by month, carrying each month's last value forward, so no task sorts a whole series.
    """
    probe_rows = probes.select(*ids, time).distinct().withColumn("_is_probe", lit(True))
    value_rows = values.select(*ids, time, value, lit(False).alias("_is_probe"))
    merged = value_rows.unionByName(probe_rows, allowMissingColumns=True).withColumn(
        "_month", trunc(time, "month")
    )
    month_window = Window.partitionBy(*ids, "_month").orderBy(time, "_is_probe")
    last_value = last(value, ignorenulls=True).over(
        month_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = merged.withColumns(
        {
            value: last_value,
            "_ends_month": lead("_is_probe").over(month_window).isNull(),
        }
    )
    prior_months_window = (
        Window.partitionBy(*ids)
        .orderBy("_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_value = (
        last(value, ignorenulls=True).over(prior_months_window).alias("_before")
    )
    opening_values = filled.filter("_ends_month").select(*ids, "_month", prior_value)
    joined = filled.filter("_is_probe").join(opening_values, [*ids, "_month"], "left")
    return joined.select(*ids, time, coalesce(value, "_before").alias(value))
