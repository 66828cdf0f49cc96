"""Ablation-based feature importance for a forecaster.

A feature's importance is the absolute change in the median forecast, in target units, when that feature is ablated,
summed over all horizons and samples. A sample is a series' window at one origin, provided it has enough history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelworks.forecasting.inputs import Encoded, Histories, median_of_present
from panelworks.forecasting.model import QuantileForecaster
from panelworks.forecasting.prediction import history_segments
from panelworks.forecasting.training import MEDIAN_PLACE
from panelworks.functions.sql import array_of, literal

# Maps each time unit to the calendar feature whose cycle the effect slots subdivide.
_EFFECT_CYCLES = {"hour": "day_of_week", "month": "month"}
_AblationFn = Callable[[Histories, Encoded], Iterator[tuple[Histories, Encoded]]]


def _ablation_importance(
    model: QuantileForecaster, panel: DataFrame, origin: int, ablate: _AblationFn
) -> DataFrame:
    """Compute ``samples``, ``importance``, ``share`` and ``rank`` for each ``ablate`` variant, indexed by ``place``."""
    encoder = model.encoder
    weights = model.weights[:, [MEDIAN_PLACE]].astype(np.float32)

    def compute_shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in encoder.windows(batch):
                windows, encoded = block.histories(), encoder.encode(block)
                baseline = encoder.forecast(windows, encoded, weights)
                shifts = [
                    np.abs(encoder.forecast(*variant, weights) - baseline).sum()
                    for variant in ablate(windows, encoded)
                ]
                yield pa.record_batch(
                    {
                        "place": range(len(shifts)),
                        "samples": [len(baseline)] * len(shifts),
                        "shift": shifts,
                    }
                )

    segments = history_segments(model, panel, [origin]).filter(
        f"history_steps >= {model.shape.min_history}"
    )
    shifts = segments.mapInArrow(
        compute_shifts, "place bigint, samples bigint, shift double"
    ).groupBy("place")
    totals_df = shifts.agg(
        expr("sum(samples) AS samples"), expr("sum(shift) AS importance")
    )
    # collect_list is safe here: there is one row per variant, regardless of the number of series.
    ranked_df = totals_df.selectExpr(
        "sum(importance) AS overall",
        "sort_array(collect_list(struct(-importance AS key, *))) AS ranking",
    ).selectExpr("overall", "posexplode(ranking) AS (before, row)")
    return ranked_df.selectExpr(
        "int(row.place) AS place",
        "row.samples",
        "row.importance",
        "coalesce(try_divide(row.importance, overall), 0) AS share",
        "before + 1 AS rank",
    )


def _standardize_as_unseen(
    windows: Histories, fallback: tuple[float, float] | None
) -> Histories:
    """Standardize the windows with the ``fallback`` center and scale, or with their own history statistics if None."""
    history, profile = (
        values * windows.scale + windows.center
        for values in (windows.history, windows.profile)
    )
    history_stats = np.nanmean(history, 1, keepdims=True), np.nanstd(
        history, 1, ddof=1, keepdims=True
    )
    center, scale = (
        history_stats
        if fallback is None
        else (np.full_like(windows.scale, value) for value in fallback)
    )
    scale = np.where(scale > 0, scale, 1)
    history, profile = (
        ((values - center) / scale).astype(np.float32) for values in (history, profile)
    )
    return windows._replace(
        center=center, scale=scale, history=history, profile=profile
    )


def feature_importance(
    model: QuantileForecaster, panel: DataFrame, origin: int
) -> DataFrame:
    """Compute the importance of each ``input``: target history, series ID, elapsed time and each calendar feature.

    An ablated feature is replaced with its mean over the training windows. Ablating the history sets a series to its
    own mean, and ablating the ID treats it as an unseen series. Effects shared by all series are attributed to the
    day-of-week or month feature.
    """
    spec = model.spec
    encoder = model.encoder
    means = model.input_means.astype(np.float32)
    input_names = encoder.input_names()
    fallback = model.typical_scale if encoder.settings.median_for_unseen else None
    groups = [
        name for name in dict.fromkeys(input_names.tolist()) if name != "intercept"
    ]

    def ablate(
        windows: Histories, encoded: Encoded
    ) -> Iterator[tuple[Histories, Encoded]]:
        common_effect = encoder.common_effect(windows)
        ablated_bases = {
            "history": windows.effect,
            _EFFECT_CYCLES[spec.unit]: encoded.base - common_effect,
        }
        for group in groups:
            if group == "series":
                unseen_windows = _standardize_as_unseen(
                    windows._replace(effect=common_effect), fallback
                )
                yield unseen_windows, encoder.encode(unseen_windows)
            else:
                inputs = np.where(input_names == group, means, encoded.inputs)
                yield windows, Encoded(
                    inputs, ablated_bases.get(group, encoded.base), encoded.spread
                )

    labels = {
        "history": spec.target,
        "series": "+".join(spec.series),
        "elapsed": f"{spec.unit}s_from_start",
    }
    kinds = {"history": "past", "series": "static"}
    return _ablation_importance(model, panel, origin, ablate).selectExpr(
        f"{array_of(literal(labels.get(group, group)) for group in groups)}[place] AS input",
        f"{array_of(literal(kinds.get(group, 'known')) for group in groups)}[place] AS kind",
        "* EXCEPT (place)",
    )


def history_importance(
    model: QuantileForecaster, panel: DataFrame, origin: int
) -> DataFrame:
    """Compute each history step's importance by masking it as missing. ``relative_time_idx`` is -1 at the origin."""
    encoder = model.encoder
    history_length = model.shape.history
    season = model.encoder.settings.season

    def ablate(
        windows: Histories, encoded: Encoded
    ) -> Iterator[tuple[Histories, Encoded]]:
        for step_idx in range(history_length):
            history = windows.history.copy()
            profile = windows.profile.copy()
            phase = step_idx % season
            history[:, step_idx] = np.nan
            profile[:, phase] = median_of_present(history[:, phase::season])
            yield windows, encoder.encode(
                windows._replace(history=history, profile=profile)
            )

    importance_df = _ablation_importance(model, panel, origin, ablate)
    return importance_df.selectExpr(
        f"place - {history_length} AS relative_time_idx", "* EXCEPT (place)"
    )
