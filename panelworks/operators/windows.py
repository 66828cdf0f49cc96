"""Time-based splits and sliding windows (history and horizon) for training and prediction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from panelworks.functions.sql import array_of, quoted, with_expressions
from panelworks.operators.joins import lookup_join
from panelworks.operators.joins import with_series_totals
from panelworks.operators.partitions import repartition_for_explode
from panelworks.operators.series import time_bounds
from panelworks.panel import PanelSpec, WindowShape

SEGMENT_STEPS = 2_048

_INDEXES = ("start_idx", "end_idx", "first_prediction_idx")


def _resolve_last_step(panel: DataFrame, spec: PanelSpec, last_step: int | None) -> int:
    return time_bounds(panel, spec).last if last_step is None else last_step


def holdout_split(
    panel: DataFrame, spec: PanelSpec, horizon: int, last_step: int | None = None
) -> DataFrame:
    """Add a global ``cutoff``, ``horizon`` steps before the last step, and a ``split`` label (train or holdout)."""
    cutoff = _resolve_last_step(panel, spec, last_step) - horizon
    return panel.selectExpr(
        "*",
        f"{cutoff}L AS cutoff",
        f"IF({quoted(spec.index)} <= {cutoff}, 'train', 'holdout') AS split",
    )


def lookback_slice(
    panel: DataFrame, spec: PanelSpec, length: int, last_step: int | None = None
) -> DataFrame:
    """Filter to the ``length`` steps ending at ``last_step``, which defaults to the panel's last step."""
    end_step = _resolve_last_step(panel, spec, last_step)
    return panel.filter(
        f"{quoted(spec.index)} BETWEEN {end_step - length + 1} AND {end_step}"
    )


def latest_rows(
    panel: DataFrame, spec: PanelSpec, last_step: int | None = None
) -> DataFrame:
    """Return the rows at the panel's last step. Series that ended earlier are excluded."""
    return lookback_slice(panel, spec, 1, last_step)


def future_frame(
    panel: DataFrame, spec: PanelSpec, horizon: int, last_step: int | None = None
) -> DataFrame:
    """Generate rows for the next ``horizon`` steps, using the last step's values as placeholders."""
    latest = latest_rows(panel, spec, last_step)
    return reanchor_index(
        with_expressions(latest, {spec.index: f"explode(sequence(1, {horizon}))"}),
        latest,
        spec,
    )


def reanchor_index(future: DataFrame, history: DataFrame, spec: PanelSpec) -> DataFrame:
    """Shift the time index of ``future`` by a constant offset so that it starts right after ``history`` ends."""
    offset = time_bounds(history, spec).last + 1 - time_bounds(future, spec).first
    return with_expressions(future, {spec.index: f"{quoted(spec.index)} + {offset}L"})


def with_segments(
    panel: DataFrame,
    spec: PanelSpec,
    before: int,
    after: int,
    length: int = SEGMENT_STEPS,
) -> DataFrame:
    """Add ``segment``, a time bucket of ``length`` steps, so that no group has to hold an entire series.

    Segments overlap: rows are duplicated so that each also includes ``before`` preceding and ``after`` following steps.
    """
    index = quoted(spec.index)
    segments_sql = f"sequence(floor(({index} - {after}) / {length}), floor(({index} + {before}) / {length}))"
    return panel.selectExpr("*", f"explode({segments_sql}) AS segment")


def around_origins(
    panel: DataFrame,
    spec: PanelSpec,
    origins: Iterable[int],
    history: int,
    horizon: int,
) -> DataFrame:
    """Emit each row once per forecast ``origin`` whose ``history`` or ``horizon`` steps include it.

    Rows are joined to origins on time buckets one window long, so each row is compared only with origins whose windows
    overlap its bucket. The per-row cost therefore depends on the spacing of the origins, not on their total number.
    """
    origins, index, length = sorted(set(origins)), quoted(spec.index), history + horizon
    buckets_sql = f"sequence(floor((origin - {history - 1}) / {length}), floor((origin + {horizon}) / {length}))"
    origins_df = panel.sparkSession.sql(
        f"SELECT explode({array_of(f'{origin}L' for origin in origins)}) AS origin"
    )
    buckets = origins_df.selectExpr(
        "origin", f"explode({buckets_sql}) AS _bucket"
    ).groupBy("_bucket")
    rows = panel.filter(
        f"{index} BETWEEN {origins[0] - history + 1} AND {origins[-1] + horizon}"
    )
    if len(origins) == 1:
        return rows.selectExpr("*", f"{origins[0]}L AS origin")
    rows = rows.selectExpr("*", f"floor({index} / {length}) AS _bucket")
    joined = lookup_join(
        rows,
        buckets.agg(collect_list("origin").alias("_near")),
        ["_bucket"],
        split_by=spec.series,
    )
    matching_origins_sql = (
        f"filter(_near, origin -> {index} - origin BETWEEN {1 - history} AND {horizon})"
    )
    return joined.selectExpr(
        *map(quoted, panel.columns), f"explode({matching_origins_sql}) AS origin"
    )


def _with_rolling_sums(segments: DataFrame, max_length: int) -> DataFrame:
    """Add ``runs1``, ``runs2``, ``runs4``, etc.: forward rolling sums of ``values`` for power-of-two window sizes."""
    segments = segments.selectExpr("*", "values AS runs1")
    for size in (1 << bit for bit in range(max_length.bit_length() - 1)):
        sums_sql = f"transform(runs{size}, (total, at) -> total + get(runs{size}, at + {size})) AS runs{2 * size}"
        segments = segments.selectExpr("*", sums_sql)
    return segments


def _rolling_mean_sql(start: str, count: str, max_count: int) -> str:
    """Build SQL for the mean of ``count`` values (up to ``max_count``), using one rolling sum per set bit of it."""
    sizes = (1 << bit for bit in range(max_count.bit_length()))
    terms = (
        f"IF({count} & {size} > 0, get(runs{size}, {start} + ({count} & {size - 1})), 0)"
        for size in sizes
    )
    return f"({' + '.join(terms)}) / {count}"


def training_windows(
    panel: DataFrame,
    spec: PanelSpec,
    shape: WindowShape,
    segment_steps: int = SEGMENT_STEPS,
) -> DataFrame:
    """Generate all sliding training windows from a gap-free panel.

    For each step, emit the longest allowed window ending there and the longest starting there, excluding duplicates and
    windows that are too short. Each horizon is as long as possible while leaving ``min_history`` steps of history.

    Returns ``start_idx``, ``end_idx``, ``first_prediction_idx``, ``encoder_length``, ``decoder_length``, the arrays
    ``history`` and ``target``, and their means. The arrays are sliced only if selected. Each mean sums only values
    inside its window, so an extreme value affects only the windows that contain it.
    """
    id_cols = list(map(quoted, spec.series))
    index = quoted(spec.index)
    target = quoted(spec.target)
    rows = with_segments(
        panel.select(*spec.columns), spec, shape.longest - 1, 1, segment_steps
    )
    segments = (
        repartition_for_explode(rows, *spec.series, "segment")
        .groupBy(*spec.series, "segment")
        .agg(
            expr(
                f"sort_array(collect_list(struct({index}, {target} AS value))).value AS values"
            ),
            expr(f"min({index}) AS first"),
            expr(f"max({index}) AS last"),
        )
    )
    # Each segment emits the windows that end in its own range. It overlaps the next by one step, so ``last`` falls in
    # that range only at the end of the series, where all shorter windows are emitted too.
    bounded_segments = segments.selectExpr(
        *id_cols,
        "first",
        "last",
        "values",
        f"greatest(segment * {segment_steps}, first + {shape.shortest - 1}) AS first_end",
        f"least((segment + 1) * {segment_steps} - 1, last) AS last_end",
    ).filter("first_end <= last_end")
    min_start_sql = f"greatest(end_idx - {shape.longest - 1}, first)"
    starts_sql = f"sequence({min_start_sql}, IF(end_idx = last, last - {shape.shortest - 1}, {min_start_sql}))"
    windows = (
        _with_rolling_sums(bounded_segments, max(shape.history, shape.horizon))
        .selectExpr("*", "explode(sequence(first_end, last_end)) AS end_idx")
        .selectExpr("*", f"explode({starts_sql}) AS start_idx")
        .selectExpr("*", "int(start_idx - first) AS a", "int(end_idx - first + 1) AS c")
        .selectExpr("*", f"greatest(a + {shape.min_history}, c - {shape.horizon}) AS b")
        .selectExpr("*", "b - a AS encoder_length", "c - b AS decoder_length")
    )
    # Within the segment's arrays the history is [a, b) and the target is [b, c).
    return windows.selectExpr(
        *id_cols,
        "start_idx",
        "end_idx",
        "first + b AS first_prediction_idx",
        "encoder_length",
        "decoder_length",
        "slice(values, a + 1, b - a) AS history",
        "slice(values, b + 1, c - b) AS target",
        f"{_rolling_mean_sql('a', 'encoder_length', shape.history)} AS history_mean",
        f"{_rolling_mean_sql('b', 'decoder_length', shape.horizon)} AS target_mean",
    )


def prediction_windows(
    panel: DataFrame, spec: PanelSpec, shape: WindowShape, most_steps: int | None = None
) -> DataFrame:
    """Build one window per series of a gap-free panel from that series' last ``horizon`` steps and preceding history.

    Returns ``first_prediction_idx``, ``encoder_length``, ``history`` and ``target``. Series that are too short are
    dropped. If the series are already truncated to their last N steps, pass N as ``most_steps`` to avoid a second pass.
    """
    id_cols = list(map(quoted, spec.series))
    index = quoted(spec.index)
    with_last_step = with_series_totals(
        panel, spec, {"_last": F.max(spec.index)}, most_steps
    )
    values_sql = f"sort_array(collect_list(struct({index}, {quoted(spec.target)} AS value))).value AS values"
    windows = with_last_step.filter(f"{index} > _last - {shape.longest}").groupBy(
        *spec.series, "_last"
    )
    windows = windows.agg(
        expr(values_sql), expr(f"int(count(*)) - {shape.horizon} AS encoder_length")
    )
    return windows.filter(f"encoder_length >= {shape.min_history}").selectExpr(
        *id_cols,
        f"_last - {shape.horizon - 1} AS first_prediction_idx",
        "encoder_length",
        "slice(values, 1, encoder_length) AS history",
        f"slice(values, encoder_length + 1, {shape.horizon}) AS target",
    )


def rebase_window_indexes(windows: DataFrame, base_step: int) -> DataFrame:
    """Convert the window index columns to offsets from ``base_step``."""
    return with_expressions(
        windows,
        {name: f"{name} - {base_step}" for name in _INDEXES if name in windows.columns},
    )


def filter_windows(
    windows: DataFrame, first_prediction_idx: int, series_filter: Column | None = None
) -> DataFrame:
    """Filter to windows whose horizon starts at ``first_prediction_idx`` and that match ``series_filter``, if given."""
    filtered = windows.filter(f"first_prediction_idx = {first_prediction_idx}")
    return filtered if series_filter is None else filtered.filter(series_filter)


def windows_at(
    panel: DataFrame, spec: PanelSpec, shape: WindowShape, first_prediction_idx: int
) -> DataFrame:
    """Return each series' longest window with a full horizon starting at ``first_prediction_idx``."""
    window_rows = lookback_slice(
        panel, spec, shape.longest, first_prediction_idx + shape.horizon - 1
    )
    return filter_windows(
        prediction_windows(window_rows, spec, shape), first_prediction_idx
    )


def window_features(
    windows: DataFrame, scales: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Explode windows to one row per step with ``relative_time_idx`` (0 = horizon start), history length and scales."""
    id_cols = list(map(quoted, spec.series))
    exploded = windows.join(scales, spec.ids, "left").selectExpr(
        "*", "posexplode(concat(history, target)) AS (_place, _value)"
    )
    return exploded.selectExpr(
        *id_cols,
        "first_prediction_idx",
        "_place - encoder_length AS relative_time_idx",
        f"_value AS {quoted(spec.target)}",
        "encoder_length",
        "center AS target_center",
        "scale AS target_scale",
    )
