"""Recalibrate any model's quantile bands using only the historical errors of its median forecasts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from panelworks.folders import materialize
from panelworks.functions.quantiles import MEDIAN, QUANTILES
from panelworks.functions.sql import quoted, with_expressions
from panelworks.jobs.scoring import with_target_hour
from panelworks.operators.joins import lookup_join
from panelworks.operators.metrics import IS_COVERED
from panelworks.operators.numbering import exact_quantiles


class Recalibrated(NamedTuple):
    """The recalibrated ``forecasts``, and each model's q10-q90 ``coverage`` before and after recalibration."""

    forecasts: DataFrame
    coverage: DataFrame


def recalibrate_bands(
    forecasts: DataFrame,
    actuals: DataFrame,
    cutoff: dt.datetime,
    series_cols: Sequence[str],
    model_cols: Sequence[str] = (),
) -> Recalibrated:
    """Recalibrate the quantiles of forecasts issued at or after ``cutoff`` using the errors observed up to it.

    ``forecasts`` has ``model_cols``, ``series_cols``, ``origin_time``, ``horizon`` in hours and the quantiles;
    ``actuals`` has one ``actual`` per series and ``time``. Errors are scaled by each series' standard deviation so
    that all series can be pooled by model and horizon. Each new quantile is the original median plus the matching
    error quantile, rescaled to the series' units and clipped at zero. The ``errors`` column gives the sample size.

    Forecasts are deduplicated. Rows with no median, or no historical errors for their model and horizon, are dropped.
    Series with fewer than two distinct actuals up to the cutoff use a scale of 1. Later actuals are only reported.
    """
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'"
    group_cols = [*model_cols, "horizon"]
    scale_expr = expr("IF(min(actual) < max(actual), stddev_samp(actual), 1) AS scale")
    scales = (
        actuals.filter(f"time <= {cutoff_sql}").groupBy(*series_cols).agg(scale_expr)
    )
    usable = with_target_hour(forecasts).filter(
        f"{MEDIAN} IS NOT NULL AND (time <= {cutoff_sql} OR origin_time >= {cutoff_sql})"
    )
    joined = usable.dropDuplicates([*group_cols, *series_cols, "origin_time"]).join(
        actuals, [*series_cols, "time"], "left"
    )
    scored = materialize(
        joined.join(scales, list(series_cols), "left").fillna({"scale": 1}), "scored"
    )

    errors = scored.filter(f"time <= {cutoff_sql}").selectExpr(
        *map(quoted, group_cols), f"(actual - {MEDIAN}) / scale AS error"
    )
    offsets = exact_quantiles(errors, group_cols, "error", QUANTILES, count="errors")
    offsets = offsets.select(*group_cols, "errors", struct(*QUANTILES).alias("offsets"))
    post_cutoff = scored.filter(f"origin_time >= {cutoff_sql}")
    post_cutoff = lookup_join(
        post_cutoff, materialize(offsets, "offsets"), group_cols, split_by=series_cols
    )
    bands = {
        name: f"greatest({MEDIAN} + scale * offsets.{name}, 0)" for name in QUANTILES
    }
    recalibrated = with_expressions(
        post_cutoff, bands | {"was_covered": IS_COVERED}, drop=["offsets", "scale"]
    )
    coverage = recalibrated.groupBy(*model_cols).agg(
        expr("count(actual) AS scored"),
        expr("avg(double(was_covered)) AS coverage_before"),
        expr(f"avg(double({IS_COVERED})) AS coverage_after"),
    )
    return Recalibrated(recalibrated.drop("was_covered"), coverage)
