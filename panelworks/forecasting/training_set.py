"""Scale, segment and cache a panel for iterative training."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from panelworks.folders import materialize
from panelworks.forecasting.inputs import EFFECT_SLOTS, Encoder, Windows
from panelworks.forecasting.segments import (
    Sums,
    filter_by_origins,
    transform_target,
    sum_over_windows,
    task_count,
    training_segments,
)
from panelworks.forecasting.settings import ForecastSettings
from panelworks.functions.sql import finite_or_default, quoted
from panelworks.functions.transforms import IDENTITY, SOFTPLUS
from panelworks.operators.joins import lookup_join
from panelworks.operators.numbering import exact_medians, number_distinct_rows
from panelworks.operators.scaling import fit_scales
from panelworks.operators.series import time_bounds
from panelworks.panel import PanelSpec


class TrainingSet(ExitStack):
    """Panel data up to ``last_step`` (default: the panel's last step), with the final horizon held out for validation.

    Exiting the context manager unpersists the cache. Lost partitions are recomputed from the panel and stored tables.

    Attributes:
        series: Each series' ``code``, ``center``, ``scale`` and ``effects``.
        typical_scale: The median center and scale.
        segments: The output of ``training_segments``, with series codes and effects.
    """

    def __init__(
        self,
        panel: DataFrame,
        spec: PanelSpec,
        settings: ForecastSettings,
        last_step: int | None,
    ) -> None:
        super().__init__()
        index_col = quoted(spec.index)
        has_target = f"{finite_or_default(quoted(spec.target))} IS NOT NULL"
        last_step = time_bounds(panel, spec).last if last_step is None else last_step
        cutoff = last_step - settings.shape.horizon
        panel = panel.select(*spec.columns).filter(
            f"{has_target} AND {index_col} <= {last_step}"
        )
        extra_aggs = expr("count(*) AS steps"), expr(f"min({index_col}) AS first_step")
        scaler_input_df = (
            panel
            if settings.scale_on_validation
            else panel.filter(f"{index_col} <= {cutoff}")
        )
        series_df = fit_scales(
            scaler_input_df,
            spec,
            SOFTPLUS if settings.softplus else IDENTITY,
            also=extra_aggs,
        )
        series_df = number_distinct_rows(series_df, spec.series, "code").rows
        self._series_count, row_count, start, *medians = series_df.selectExpr(
            "count(*)",
            "coalesce(sum(steps), 0)",
            "coalesce(min(first_step), 0)",
            "coalesce(percentile_approx(center, 0.5), 0)",
            "coalesce(percentile_approx(scale, 0.5), 1)",
        ).collect()[0]
        self._scales = series_df.drop("steps", "first_step")
        if settings.median_for_unseen and row_count:
            medians = exact_medians(self._scales, ["center", "scale"]).values()

        self.spec = spec
        self.encoder = Encoder(settings, spec.unit, start, cutoff)
        self.typical_scale = tuple(medians)
        self.series = self._scales.selectExpr(
            "*", "CAST(NULL AS array<float>) AS effects"
        )
        self._tasks = task_count(panel, row_count)
        scaled_df = lookup_join(
            transform_target(panel, spec, settings), self._scales, spec.series
        )
        self._plain = self.segments = self._cached(
            training_segments(scaled_df, spec, settings, cutoff, self._tasks)
        )

    def _cached(self, segments_df: DataFrame) -> DataFrame:
        self.callback(segments_df.unpersist)
        return segments_df.persist()

    def _median_effects(self) -> tuple[float, ...]:
        zeros = f"array_repeat(float(0), {EFFECT_SLOTS[self.spec.unit]})"
        by_slot = self.series.selectExpr(
            f"posexplode(coalesce(effects, {zeros})) AS (slot, effect)"
        ).groupBy("slot")
        return tuple(
            median
            for _, median in sorted(
                by_slot.agg(percentile_approx("effect", 0.5)).collect()
            )
        )

    def use_effects(self, effects_df: DataFrame) -> bool:
        """Replace the per-series effects with ``effects_df``, joined on ``code``. Return False if this is a no-op.

        An effect present in most series is treated as shared, so the encoder's ``common_effects`` is set to the median
        across all series.
        """
        effects_df = materialize(effects_df, "effects")
        effects_count = effects_df.count()
        if self.segments is self._plain and not effects_count:
            return False
        self.series = self._scales.join(effects_df, "code", "left").select(
            *self._scales.columns, "effects"
        )
        common_effects = (
            self._median_effects() if 2 * effects_count > self._series_count else ()
        )
        self.encoder = replace(self.encoder, common_effects=common_effects)
        joined_df = lookup_join(self._plain, effects_df, ["code"], "left").repartition(
            self._tasks, "code", "segment"
        )
        self.segments = self._cached(joined_df.sortWithinPartitions("code", "segment"))
        return True

    def total(
        self, sum_fn: Callable[[Windows], Sums], origins: Iterable[int] | None = None
    ) -> dict[str, np.ndarray]:
        """Aggregate ``sum_fn`` with ``sum_over_windows``, optionally restricted to the windows at ``origins``."""
        segments_df = (
            self.segments
            if origins is None
            else filter_by_origins(self.segments, origins)
        )
        return sum_over_windows(segments_df, self._tasks, self.encoder, sum_fn)
