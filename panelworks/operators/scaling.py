"""Per-series standardization and categorical encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit, stddev_samp, when

from panelworks.functions.sql import quoted, with_expressions
from panelworks.functions.transforms import IDENTITY, Transformation
from panelworks.operators.joins import with_series_totals
from panelworks.operators.numbering import exact_medians, number_distinct_rows
from panelworks.panel import PanelSpec

# A series with a single value, or that varies only by rounding error, has no usable standard deviation to divide by.
_IS_CONSTANT = "(_deviation IS NULL OR _deviation <= abs(_mean) * 1e-14)"
_MOMENTS = {"_mean": avg, "_deviation": stddev_samp, "_least": F.min}


def _moments_to_scales(moments: DataFrame) -> DataFrame:
    scale_exprs = {
        "center": f"IF({_IS_CONSTANT}, _least, _mean)",
        "scale": f"IF({_IS_CONSTANT}, 1, _deviation)",
    }
    return with_expressions(
        moments.filter("_mean IS NOT NULL"), scale_exprs, drop=_MOMENTS
    )


def zscore_by_series(
    panel: DataFrame, spec: PanelSpec, output_col: str = "z"
) -> DataFrame:
    """Add the target's per-series z-score, using the sample standard deviation. It is null for a constant series.

    Uses a single window pass, which suits short series such as a sheet's rows. Use ``group_normalize`` for long series.
    """
    window = Window.partitionBy(*spec.series)
    moments = {
        column: agg_fn(spec.target).over(window) for column, agg_fn in _MOMENTS.items()
    }
    zscore_expr = (
        f"IF({_IS_CONSTANT}, NULL, ({quoted(spec.target)} - _mean) / _deviation)"
    )
    return with_expressions(
        panel.withColumns(moments), {output_col: zscore_expr}, drop=_MOMENTS
    )


def fit_scales(
    train_df: DataFrame,
    spec: PanelSpec,
    transformation: Transformation = IDENTITY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Fit each series' ``center`` and ``scale`` as the mean and sample standard deviation of the transformed target.

    A constant series has scale 1. ``also`` lists additional aggregates to compute in the same pass.
    """
    transformed = train_df.withColumn(
        "_value", transformation.forward(col(spec.target))
    )
    moments = (agg_fn("_value").alias(name) for name, agg_fn in _MOMENTS.items())
    return _moments_to_scales(transformed.groupBy(*spec.series).agg(*moments, *also))


def group_normalize(
    panel: DataFrame,
    spec: PanelSpec,
    cutoff: int,
    transformation: Transformation = IDENTITY,
) -> DataFrame:
    """Add ``center`` and ``scale``, fitted only on steps up to ``cutoff``, and the standardized target ``z``.

    Series with no training data are dropped. Long series stay distributed across tasks.
    """
    value = transformation.forward(col(spec.target))
    train_value = when(col(spec.index) <= cutoff, value)
    scaled = _moments_to_scales(
        with_series_totals(
            panel,
            spec,
            {name: agg_fn(train_value) for name, agg_fn in _MOMENTS.items()},
        )
    )
    return scaled.withColumn("z", (value - col("center")) / col("scale"))


def denormalize(z_col: str = "z", transformation: Transformation = IDENTITY) -> Column:
    """Invert ``group_normalize`` for a column of standardized values."""
    return transformation.backward(expr(f"{quoted(z_col)} * scale + center"))


def with_fallback_scales(
    series_ids: DataFrame, scales: DataFrame, spec: PanelSpec
) -> DataFrame:
    """Join each series to its ``center`` and ``scale``, imputing missing ones with the exact medians of ``scales``."""
    medians = exact_medians(scales, ["center", "scale"])
    fallbacks = {name: coalesce(name, lit(median)) for name, median in medians.items()}
    return series_ids.join(scales, spec.ids, "left").withColumns(fallbacks)


def encode_categories(
    df: DataFrame, vocab: DataFrame, columns: Sequence[str], output_col: str = "code"
) -> DataFrame:
    """Ordinal-encode ``columns``, numbering the categories in ``vocab`` from 1 in sorted order. Unseen ones get 0."""
    codes = number_distinct_rows(
        vocab.select(*columns).dropna().distinct(), columns, output_col
    ).rows
    return df.join(codes, list(columns), "left").fillna({output_col: 0})
