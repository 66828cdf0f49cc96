"""Spark data preparation for the forecaster: split series into bounded segments and aggregate over their windows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from panelworks.forecasting.inputs import Encoder, Windows
from panelworks.forecasting.settings import ForecastSettings
from panelworks.functions.sql import array_of, quoted, with_expressions
from panelworks.functions.transforms import inverse_softplus
from panelworks.operators.windows import SEGMENT_STEPS, with_segments
from panelworks.panel import PanelSpec

# Maximum and minimum panel rows per training task. Smaller tasks are not worth the overhead.
ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 20_000
# Maximum number of upstream tasks whose partial sums go to a single task or to the final collect.
FAN_IN = 64

Sums = Iterable[tuple[str, np.ndarray]]
_SUMS_SCHEMA = "name string, total binary"


def task_count(panel: DataFrame, num_rows: int) -> int:
    """Return the number of training tasks, balanced across cores because each pass waits for its slowest task."""
    cores = panel.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(
            cores * math.ceil(num_rows / (cores * ROWS_PER_TASK)),
            num_rows // MIN_ROWS_PER_TASK,
        ),
    )


def transform_target(
    panel: DataFrame, spec: PanelSpec, settings: ForecastSettings
) -> DataFrame:
    """Apply inverse softplus to the target, if enabled, ahead of standardization."""
    target = col(quoted(spec.target))
    return (
        panel.withColumn(spec.target, inverse_softplus(target))
        if settings.softplus
        else panel
    )


def collect_points_sql(spec: PanelSpec) -> str:
    """Build the SQL aggregate that collects a group's steps and values for ``Encoder.windows``."""
    point = f"struct(bigint({quoted(spec.index)}) AS step, double({quoted(spec.target)}) AS value)"
    return f"collect_list({point}) AS points"


def training_segments(
    panel: DataFrame,
    spec: PanelSpec,
    settings: ForecastSettings,
    cutoff: int,
    num_tasks: int,
    length: int = SEGMENT_STEPS,
) -> DataFrame:
    """Split a panel with ``center`` and ``scale`` columns into segments, each with the ``origins`` of its windows.

    ``cutoff`` is the last training step and the origin of each series' validation window. The segments of a long
    series are distributed across partitions, and sorting within each partition makes training deterministic. Any
    extra columns are preserved and must be constant within a series.
    """
    index, shape = quoted(spec.index), settings.shape
    is_origin = f"{index} < {cutoff} AND floor({index} / {length}) = segment"
    if settings.window_fraction < 1:
        sample_hash = f"xxhash64({settings.seed}L, {', '.join(map(quoted, spec.keys))})"
        is_origin += f" AND pmod({sample_hash}, 1000000) < {round(settings.window_fraction * 1_000_000)}"
    training_origins = (
        f"sort_array(collect_list(IF({is_origin}, bigint({index}), NULL)))"
    )
    validation_origins = f"IF(segment = {cutoff // length}, array({cutoff}L), array())"
    return (
        with_segments(panel, spec, shape.history - 1, shape.horizon, length)
        .repartition(num_tasks, *spec.series, "segment")
        .groupBy(
            *spec.series,
            "segment",
            *(name for name in panel.columns if name not in spec.columns),
        )
        .agg(
            expr(collect_points_sql(spec)),
            expr(f"concat({training_origins}, {validation_origins}) AS origins"),
        )
        .filter("size(origins) > 0")
        .sortWithinPartitions(*spec.series, "segment")
    )


def select_window_columns(segments: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns that ``Encoder.windows`` reads, plus ``extra_cols``."""
    selected_cols = {"center", "scale", "effects", "points", "origins", *extra_cols}
    return segments.selectExpr(
        *(quoted(name) for name in segments.columns if name in selected_cols)
    )


def filter_by_origins(segments: DataFrame, origins: Iterable[int]) -> DataFrame:
    """Restrict each segment to the given origins, dropping segments with no match."""
    matching_origins = (
        f"array_intersect(origins, {array_of(f'{origin}L' for origin in origins)})"
    )
    return with_expressions(segments, {"origins": matching_origins}).filter(
        "size(origins) > 0"
    )


def _sum_by_name(sums: Sums) -> dict[str, np.ndarray]:
    totals: dict[str, np.ndarray] = {}
    for name, values in sums:
        if name in totals:
            totals[name] += values
        else:
            totals[name] = np.array(values, np.float64)
    return totals


def _as_batches(sums: Sums) -> Iterator[pa.RecordBatch]:
    if totals := _sum_by_name(sums):
        yield pa.record_batch(
            {
                "name": list(totals),
                "total": [values.tobytes() for values in totals.values()],
            }
        )


def _merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _as_batches(
        (row["name"], np.frombuffer(row["total"]))
        for batch in batches
        for row in batch.to_pylist()
    )


def sum_over_windows(
    segments: DataFrame,
    num_tasks: int,
    encoder: Encoder,
    stats_fn: Callable[[Windows], Sums],
    fan_in: int = FAN_IN,
) -> dict[str, np.ndarray]:
    """Sum the arrays that ``stats_fn`` yields for every block of windows, returning flattened totals by name.

    ``segments`` must have at most ``num_tasks`` partitions. Partial sums are merged by tree aggregation.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _as_batches(
            item
            for batch in batches
            for windows in encoder.windows(batch)
            for item in stats_fn(windows)
        )

    partial_sums = select_window_columns(segments).mapInArrow(
        aggregate_partition, _SUMS_SCHEMA
    )
    while num_tasks > fan_in:
        num_tasks = math.ceil(num_tasks / fan_in)
        repartitioned = partial_sums.withColumn(
            "sender", spark_partition_id()
        ).repartition(num_tasks, "sender")
        partial_sums = repartitioned.mapInArrow(_merge_sums, _SUMS_SCHEMA)
    return _sum_by_name(
        (name, np.frombuffer(total)) for name, total in partial_sums.collect()
    )
