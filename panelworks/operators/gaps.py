"""Regularize time series by resampling, trimming, and detecting or filling missing steps.

Series are partitioned into time segments so that no task has to sort or fill a whole series. Each row's next step is
looked up within its segment, and only the last row of each segment is shuffled again to find the next segment's start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType

from panelworks.functions.sql import array_of, quoted, with_expressions
from panelworks.operators.listed_readings import listed_step_totals
from panelworks.operators.partitions import MAX_SEQUENCE_LENGTH, explode_range
from panelworks.operators.series import StepRange
from panelworks.operators.windows import SEGMENT_STEPS
from panelworks.panel import PanelSpec

# A sum this small relative to its terms is treated as floating-point error from readings that cancel exactly.
_CANCELLATION_TOLERANCE = 1e-14


class MissingStepsError(ValueError):
    """Raised when a series has a gap and gaps are not allowed."""


def _step_window_sql(spec: PanelSpec, *extra_keys: str, direction: str = "ASC") -> str:
    partition_keys = ", ".join([*map(quoted, spec.series), *extra_keys])
    return f"OVER (PARTITION BY {partition_keys} ORDER BY {quoted(spec.index)} {direction})"


def _with_next_step(panel: DataFrame, spec: PanelSpec) -> tuple[DataFrame, DataFrame]:
    """Add the series' next step as ``_next``, and return the interior and boundary rows separately.

    A boundary row is the last row of a segment. Its ``_next`` is null at the end of a series. The first boundary row of
    each series also holds the series' first step in ``_start``.
    """
    index = quoted(spec.index)
    series_window = _step_window_sql(spec)
    cols = list(map(quoted, panel.columns))
    keys = [*map(quoted, spec.series), "_segment"]
    segments_df = panel.selectExpr(
        "*", f"floor({index} / {SEGMENT_STEPS}) AS _segment"
    ).repartition(*keys)
    next_step_df = segments_df.selectExpr(
        *cols, f"lead({index}) {_step_window_sql(spec, '_segment')} AS _next"
    )
    value_cols = (quoted(name) for name in panel.columns if name not in spec.keys)
    last_row_exprs = f"max({index}) AS {index}", *(
        f"max_by({name}, {index}) AS {name}" for name in value_cols
    )
    boundary_df = segments_df.groupBy(*keys).agg(
        expr(f"min({index}) AS _start"), *map(expr, last_row_exprs)
    )
    boundary_exprs = {
        "_next": f"lead(_start) {series_window}",
        "_start": f"IF(lag(_start) {series_window} IS NULL, _start, NULL)",
    }
    return next_step_df.filter("_next IS NOT NULL"), with_expressions(
        boundary_df, boundary_exprs
    ).select(*cols, "_next", "_start")


def step_totals(readings: DataFrame, spec: PanelSpec) -> DataFrame:
    """Compute the count (``readings``), sum (``total``) and sum of absolute values (``magnitude``) per series and step.

    All three are additive across batches; ``mean_of_totals`` computes the final mean. An input row holds either one
    reading or parallel arrays of steps and values.
    """
    if isinstance(readings.schema[spec.target].dataType, ArrayType):
        return listed_step_totals(readings, spec)
    target = quoted(spec.target)
    agg_exprs = (
        f"count({target}) AS readings",
        f"sum({target}) AS total",
        f"sum(abs({target})) AS magnitude",
    )
    return readings.groupBy(*spec.keys).agg(*map(expr, agg_exprs))


def mean_of_totals() -> Column:
    """Compute the mean from ``step_totals``. Readings that cancel give exactly 0 regardless of summation order."""
    return expr(
        f"IF(abs(total) <= magnitude * {_CANCELLATION_TOLERANCE}, 0, try_divide(total, readings))"
    )


def resample_mean(readings: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the count and mean of ``readings`` per series and step, including zeros and duplicates but not nulls."""
    return step_totals(readings, spec).select(
        *spec.keys, "readings", mean_of_totals().alias(spec.target)
    )


def zero_to_null(panel: DataFrame, column: str) -> DataFrame:
    """Replace exact zeros with null, e.g. for readings from a disconnected meter."""
    return with_expressions(panel, {column: f"nullif({quoted(column)}, 0)"})


def active_range(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return each series' ``first_step`` and ``last_step`` with a non-null value.

    Within that range, ``live_steps`` counts the steps with a value and ``filled_steps`` counts those without.
    """
    observed_step = f"IF({quoted(spec.target)} IS NULL, NULL, {quoted(spec.index)})"
    agg_exprs = (
        f"min({observed_step}) AS first_step",
        f"max({observed_step}) AS last_step",
        f"count({observed_step}) AS live_steps",
    )
    ranges_df = panel.groupBy(*spec.series).agg(*map(expr, agg_exprs))
    return ranges_df.selectExpr(
        "*", "coalesce(last_step - first_step + 1 - live_steps, 0) AS filled_steps"
    )


def is_long_span(span: StepRange) -> bool:
    """Return whether a series filled over ``span`` could be too long for one task, e.g. due to a mistyped year."""
    return span.last - span.first >= MAX_SEQUENCE_LENGTH


def _flag_filled_rows(
    steps: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and set ``is_filled`` on rows whose step differs from their source step, ``_own``."""
    existing_flag_clause = " OR is_filled" if "is_filled" in columns else ""
    output_cols = (quoted(name) for name in columns if name != "is_filled")
    return steps.selectExpr(
        *output_cols, f"{quoted(spec.index)} != _own{existing_flag_clause} AS is_filled"
    )


def _copies(
    rows: DataFrame,
    spec: PanelSpec,
    columns: Sequence[str],
    first: str,
    last: str,
    share: bool,
) -> DataFrame:
    """Explode each row over steps ``first`` to ``last`` (SQL expressions), flagging added rows as ``is_filled``."""
    range_exprs = f"{quoted(spec.index)} AS _own", f"{first} AS _from", f"{last} AS _to"
    exploded_df = explode_range(
        rows.selectExpr(*map(quoted, columns), *range_exprs),
        "_from",
        "_to",
        spec.index,
        rebalance=share,
    )
    return _flag_filled_rows(exploded_df, spec, columns)


def _forward_fill_within_segment(
    rows: DataFrame, spec: PanelSpec, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill each row up to ``_next`` in the same segment. These ranges are short, so they need no chunking."""
    index = quoted(spec.index)
    other_cols = (quoted(name) for name in columns if name != spec.index)
    explode_expr = f"explode(IF({index} < _next, sequence(bigint({index}), bigint(_next - 1)), NULL)) AS {index}"
    return _flag_filled_rows(
        rows.selectExpr(*other_cols, f"{index} AS _own", explode_expr), spec, columns
    )


def _stretch(
    panel: DataFrame, spec: PanelSpec, span: StepRange | None = None
) -> DataFrame:
    """Forward-fill each series and pad it to both ends of ``span``, if given. Added rows are flagged ``is_filled``.

    Gaps within a segment are short and are filled in the same partition. All others are rebalanced across tasks.
    """
    index, (interior_df, boundary_df) = quoted(spec.index), _with_next_step(panel, spec)
    range_exprs = [
        f"struct({index} AS _from, coalesce(_next - 1, {f'{span.last}L' if span else index}) AS _to)"
    ]
    if span:
        range_exprs.append(f"struct({span.first}L AS _from, _start - 1 AS _to)")
    boundary_df = boundary_df.selectExpr("*", f"inline({array_of(range_exprs)})")
    filled_df = _forward_fill_within_segment(interior_df, spec, panel.columns)
    # The union branches reuse the panel's shuffle exchanges only if their plans match up to that point. Spark removes
    # redundant aliases from both, except those naming the union's output, so alias the first branch explicitly.
    return filled_df.toDF(*filled_df.columns).union(
        _copies(boundary_df, spec, panel.columns, "_from", "_to", share=True)
    )


def _forward_fill_tails(panel: DataFrame, spec: PanelSpec, steps: int) -> DataFrame:
    """Forward-fill only the last ``steps`` of each series. Each task emits at most that many rows per series."""
    index = quoted(spec.index)
    window = _step_window_sql(spec, direction="DESC")
    tails_df = panel.selectExpr("*", f"row_number() {window} AS _back").filter(
        f"_back <= {steps}"
    )
    start_expr = f"greatest({index}, first({index}) {window} - {steps - 1})"
    end_expr = f"coalesce(lag({index}) {window} - 1, {index})"
    return _copies(tails_df, spec, panel.columns, start_expr, end_expr, share=False)


def complete_grid(panel: DataFrame, spec: PanelSpec, span: StepRange) -> DataFrame:
    """Reindex each series to every step of ``span``, which must cover the panel. Added rows have null values."""
    null_exprs = {
        name: f"IF(is_filled, NULL, {quoted(name)})"
        for name in panel.columns
        if name not in spec.keys
    }
    return with_expressions(_stretch(panel, spec, span), null_exprs, drop=["is_filled"])


def trim_and_fill(
    panel: DataFrame, spec: PanelSpec, fill: float = 0.0, last_steps: int | None = None
) -> DataFrame:
    """Trim leading and trailing nulls from each series and impute the remaining missing steps with ``fill``.

    If ``last_steps`` is set, only that many trailing steps of each series are filled and returned.
    """
    target = quoted(spec.target)
    non_null_df = panel.filter(f"{target} IS NOT NULL").select(*spec.columns)
    filled_df = handle_missing_steps(non_null_df, spec, last_steps=last_steps)
    return filled_df.selectExpr(
        *map(quoted, spec.keys), f"IF(is_filled, double({fill}), {target}) AS {target}"
    )


def missing_steps(rows: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return each gap within a series, with its ``first_missing``, ``last_missing`` and length (``missing_steps``)."""
    interior_df, boundary_df = _with_next_step(rows.select(*spec.keys).distinct(), spec)
    range_exprs = (
        f"{quoted(spec.index)} + 1 AS first_missing",
        "_next - 1 AS last_missing",
    )
    gaps_df = interior_df.union(boundary_df.drop("_start")).selectExpr(
        *map(quoted, spec.series), *range_exprs
    )
    return gaps_df.filter("first_missing <= last_missing").selectExpr(
        "*", "last_missing - first_missing + 1 AS missing_steps"
    )


def require_no_gaps(rows: DataFrame, spec: PanelSpec) -> None:
    """Raise ``MissingStepsError`` with an example gap if any series has missing steps."""
    gap = missing_steps(rows, spec).first()
    if gap is not None:
        raise MissingStepsError(
            f"Missing steps are not allowed, but there is at least one gap: {gap.asDict()}"
        )


def handle_missing_steps(
    panel: DataFrame, spec: PanelSpec, allow: bool = True, last_steps: int | None = None
) -> DataFrame:
    """Forward-fill gaps, flagging added rows as ``is_filled``. If ``allow`` is false, raise on any gap instead.

    If ``last_steps`` is set, only that many trailing steps of each series are filled and returned.
    """
    if not allow:
        require_no_gaps(panel, spec)
    return (
        _stretch(panel, spec)
        if last_steps is None
        else _forward_fill_tails(panel, spec, last_steps)
    )
