"""Per-step aggregation of readings stored as parallel arrays of steps and values.

Partial aggregates stay in arrays until the final merge, so Spark shuffles one row per series and segment, not per step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelworks.functions.sql import quoted, with_expressions
from panelworks.operators.windows import SEGMENT_STEPS
from panelworks.panel import PanelSpec

_TOTAL_COLUMNS = ("readings", "total", "magnitude")


def _sum_by_step(
    batch: pa.RecordBatch, spec: PanelSpec, measures: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Return one row per series and segment, with its distinct steps and the per-step sums of ``measures``.

    Each measure has one value per element of the flattened step arrays. Series stay in order of first appearance.
    """
    codes = [
        batch[name].dictionary_encode("encode").indices.to_numpy()
        for name in spec.series
    ]
    _, first_indices, inverse = np.unique(
        codes, return_index=True, return_inverse=True, axis=1
    )
    series = first_indices[inverse.ravel()].repeat(
        batch[spec.index].value_lengths().to_numpy()
    )
    steps = batch[spec.index].flatten().to_numpy()
    # Readings usually arrive in time order, in which case the sort is skipped.
    is_sorted = (
        (series[1:] > series[:-1])
        | ((series[1:] == series[:-1]) & (steps[1:] >= steps[:-1]))
    ).all()
    order = slice(None) if is_sorted else np.lexsort((steps, series))
    series, steps = series[order], steps[order]
    is_group_start = np.r_[True, (np.diff(series) != 0) | (np.diff(steps) != 0)]
    series, steps, group_ids = (
        series[is_group_start],
        steps[is_group_start],
        is_group_start.cumsum() - 1,
    )
    starts = np.flatnonzero(
        np.r_[True, (np.diff(series) != 0) | (np.diff(steps // SEGMENT_STEPS) != 0)]
    )
    offsets = pa.array(np.r_[starts, len(steps)], pa.int32())
    sums = (np.bincount(group_ids, values[order]) for values in measures)
    arrays = [pa.ListArray.from_arrays(offsets, values) for values in (steps, *sums)]
    return pa.record_batch(
        batch.select(spec.ids).take(series[starts]).columns + arrays,
        names=[*spec.keys, *_TOTAL_COLUMNS],
    )


def listed_step_totals(readings: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute ``step_totals`` for rows whose step and target are equal-length arrays. Steps must not contain nulls."""

    def aggregate_partials(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            targets = batch[spec.target].flatten()
            is_valid = targets.is_valid().to_numpy(zero_copy_only=False)
            values = targets.fill_null(0).to_numpy()
            yield _sum_by_step(batch, spec, (is_valid, values, np.abs(values)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer each batch's last segment, since it may continue in the next batch.
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            (combined,) = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
            merged = _sum_by_step(
                combined,
                spec,
                [combined[name].flatten().to_numpy() for name in _TOTAL_COLUMNS],
            )
            pending = [
                pa.record_batch(
                    merged.take([len(merged) - 1]).columns, schema=batch.schema
                )
            ]
            yield merged.slice(0, len(merged) - 1)
        yield from (
            pa.record_batch(last.columns, schema=merged.schema) for last in pending
        )

    ids = list(map(quoted, spec.series))
    index = quoted(spec.index)
    df = readings.selectExpr(*map(quoted, spec.columns)).filter(f"size({index}) > 0")
    schema = df.selectExpr(
        *ids, index, *(f"array(0D) AS {name}" for name in _TOTAL_COLUMNS)
    ).schema.toNullable()
    segment_keys = [*ids, expr(f"floor({index}[0] / {SEGMENT_STEPS})")]
    partials = (
        df.mapInArrow(aggregate_partials, schema)
        .repartition(*segment_keys)
        .sortWithinPartitions(*segment_keys)
    )
    totals = partials.mapInArrow(merge, schema).selectExpr(
        *ids, f"inline(arrays_zip({index}, {', '.join(_TOTAL_COLUMNS)}))"
    )
    sum_exprs = {
        name: f"IF(readings > 0, {name}, NULL)" for name in ("total", "magnitude")
    }
    return with_expressions(totals, {"readings": "bigint(readings)"} | sum_exprs)
