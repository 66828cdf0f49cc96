"""Gradient-boosted trees on top of the linear forecaster, to capture feature interactions.

MLlib fits the trees to the residuals of the linear median forecast, normalized by window spread. The number of trees is
selected on the validation horizon, and is zero if none reduce the validation error. Prediction intervals come from the
quantiles of the remaining validation residuals.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, percentile_approx

from panelworks.folders import Folder, materialize
from panelworks.forecasting.calibration import HORIZON_PRIOR
from panelworks.forecasting.inputs import (
    CALENDAR_CYCLES,
    Encoded,
    Encoder,
    Windows,
    calendar_fractions,
)
from panelworks.forecasting.model import ModelLoadError, QuantileForecaster
from panelworks.forecasting.prediction import history_segments
from panelworks.forecasting.segments import filter_by_origins, select_window_columns
from panelworks.forecasting.settings import HOURLY, ForecastSettings
from panelworks.forecasting.training import MEDIAN_PLACE, NORMAL_OFFSETS, train
from panelworks.forecasting.training_set import TrainingSet
from panelworks.functions.quantiles import QUANTILES
from panelworks.functions.sql import array_of, quoted
from panelworks.functions.transforms import softplus
from panelworks.panel import PanelSpec

BOOSTING_FILE = "boosting.json"
# Use a calendar feature only if the training data spans this many of its cycles, to avoid overfitting to single dates.
_MIN_CYCLES = 2


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the gradient-boosted trees.

    Attributes:
        max_trees: Number of trees to fit before selecting the best ensemble size.
        depth: Maximum tree depth.
        step_size: Learning rate, applied to every tree after the first.
        least_leaf: Minimum number of examples per leaf.
        horizons_per_window: Approximate number of horizons sampled from each window, using a fixed seed. A value of 1
            yields about one example per panel row.
    """

    max_trees: int = 15
    depth: int = 4
    step_size: float = 0.2
    least_leaf: int = 50
    horizons_per_window: int = 1


def _build_features(
    encoder: Encoder,
    input_names: np.ndarray,
    windows: Windows,
    encoded: Encoded,
    median: np.ndarray,
) -> Sequence[np.ndarray]:
    """Build the tree features, each of shape (window, horizon). ``input_names`` labels the encoded input columns."""
    settings = encoder.settings
    horizons = np.arange(1, settings.shape.horizon + 1)
    deviations = encoded.inputs[:, input_names == "history"][
        :, : settings.shape.history
    ]
    seasonal_lags = deviations.reshape(len(median), -1, settings.season)[
        ..., (horizons - 1) % settings.season
    ]
    cycles = CALENDAR_CYCLES[encoder.unit]
    train_span = encoder.last_step - encoder.first_step
    origins, origin_idx = np.unique(windows.origin, return_inverse=True)
    phases = calendar_fractions(origins[:, None] + horizons, encoder.unit)
    columns = [
        horizons,
        median,
        *(
            deviations[:, -steps:].mean(1, keepdims=True)
            for steps in (1, 3, settings.season)
        ),
        seasonal_lags[:, -1],
        seasonal_lags[:, 0],
        encoded.base,
        encoded.spread,
        windows.effect / encoded.spread,
        *encoded.inputs[:, input_names == "series"].T[..., None],
        *(
            phase[origin_idx]
            for name, phase in phases.items()
            if train_span >= _MIN_CYCLES * cycles[name][0]
        ),
    ]
    return np.broadcast_arrays(*columns)


def _build_examples(
    linear: QuantileForecaster,
    segments: DataFrame,
    keep_cols: Sequence[str] = (),
    share: float | None = None,
) -> DataFrame:
    """Build one row per window and ``horizon``, with ``features`` and the linear median's ``error`` (NaN if unknown).

    The final forecast is ``level`` plus ``unit`` times the predicted residual. If ``share`` is set, sample that
    fraction of the examples that are valid for training.
    """
    encoder, weights, keep_cols = (
        linear.encoder,
        linear.weights[:, MEDIAN_PLACE].astype(np.float64),
        list(keep_cols),
    )
    input_names = encoder.input_names()

    def to_record_batch(
        batch: pa.RecordBatch, windows: Windows, mask: np.ndarray
    ) -> pa.RecordBatch:
        encoded = encoder.encode(windows)
        median, (window_idx, horizon_idx) = encoded.inputs @ weights, np.nonzero(mask)
        columns = _build_features(encoder, input_names, windows, encoded, median)
        features = np.stack(
            [column[window_idx, horizon_idx] for column in columns],
            axis=-1,
            dtype=np.float32,
        )
        list_offsets = np.arange(
            0, features.size + 1, features.shape[1], dtype=np.int32
        )
        outputs = {
            "horizon": horizon_idx.astype(np.int32) + 1,
            "features": pa.ListArray.from_arrays(list_offsets, features.ravel()),
            "error": (encoded.targets(windows) - median)[mask],
            "level": (
                (encoded.base + encoded.spread * median) * windows.scale
                + windows.center
            )[mask],
            "unit": (encoded.spread * windows.scale)[mask],
        }
        return pa.record_batch(
            {name: batch[name].take(windows.segment[window_idx]) for name in keep_cols}
            | outputs
        )

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(encoder.settings.seed)
        for batch in batches:
            for windows in encoder.windows(batch):
                mask = np.ones(windows.future.shape, bool)
                if share is not None:
                    windows, mask = encoder.for_training(windows)
                    mask &= rng.random(mask.shape) < share
                if mask.any():
                    yield to_record_batch(batch, windows, mask)

    schema_exprs = (
        "0 AS horizon",
        "array(float(0)) AS features",
        "0D AS error",
        "0D AS level",
        "0D AS unit",
    )
    schema = segments.selectExpr(
        *map(quoted, keep_cols), *schema_exprs
    ).schema.toNullable()
    examples_df = select_window_columns(segments, *keep_cols).mapInArrow(
        generate_examples, schema
    )
    return examples_df.withColumn("features", array_to_vector("features"))


def _predict_residuals(
    examples_df: DataFrame, trees: GBTRegressionModel | None
) -> DataFrame:
    return (
        examples_df.withColumn("prediction", lit(0.0))
        if trees is None
        else trees.transform(examples_df)
    )


def _band_offsets(scored_df: DataFrame, horizon: int) -> np.ndarray:
    """Compute each residual quantile's offset from the median, with shape (quantile, horizon).

    Horizons with few samples are shrunk toward the pooled estimate.
    """
    quantiles = percentile_approx(expr("error - prediction"), list(QUANTILES.values()))
    rollup_rows = scored_df.rollup("horizon").agg(F.count("*"), quantiles).collect()
    stats = {
        step: (count, np.array(values) - values[MEDIAN_PLACE])
        for step, count, values in rollup_rows
    }
    _, pooled = stats.get(None, (0, NORMAL_OFFSETS[:, 0]))
    unpooled = (stats.get(step, (0, pooled)) for step in range(1, horizon + 1))
    return np.column_stack(
        [
            pooled + (values - pooled) * count / (count + HORIZON_PRIOR)
            for count, values in unpooled
        ]
    )


@dataclass(frozen=True, eq=False)
class BoostedForecaster:
    """A linear forecaster with gradient-boosted trees fitted to its residuals.

    Attributes:
        trees: The fitted ensemble, or None if no tree reduced the validation error.
        offsets: Offsets from the median by quantile and horizon, in units of window spread.
        errors: Validation MAE in units of window spread, indexed by number of trees, starting at zero.
    """

    linear: QuantileForecaster
    trees: GBTRegressionModel | None
    offsets: np.ndarray
    errors: list[float]

    def predict_quantiles(self, panel: DataFrame, *origins: int) -> DataFrame:
        """Forecast the steps after each origin. The output has the same rows and columns as the linear model's."""
        spec = self.linear.spec
        settings = self.linear.encoder.settings
        keep_cols = [*spec.series, "code", "history_steps", "origin"]
        scored_df = _predict_residuals(
            _build_examples(
                self.linear, history_segments(self.linear, panel, origins), keep_cols
            ),
            self.trees,
        )
        quantile_cols = []
        for name, offsets in zip(QUANTILES, self.offsets):
            value = expr(
                f"level + unit * (prediction + {array_of(f'{offset}D' for offset in offsets)}[horizon - 1])"
            )
            value = softplus(value) if settings.softplus else value
            quantile_cols.append(
                (greatest(value, lit(0.0)) if settings.non_negative else value).alias(
                    name
                )
            )
        forecasts_df = scored_df.select(
            *map(quoted, keep_cols), "horizon", *quantile_cols
        )
        return forecasts_df.selectExpr(
            "*", "code > 0 AS seen", f"origin + horizon AS {quoted(spec.index)}"
        )

    def save(self, path: str) -> None:
        """Save to a directory with no existing model. The metadata file is written last, as a commit marker."""
        self.linear.save(f"{path}/linear")
        if self.trees is not None:
            self.trees.save(f"{path}/trees")
        metadata = {
            "has_trees": self.trees is not None,
            "offsets": self.offsets.tolist(),
            "errors": self.errors,
        }
        Folder(self.linear.scales.sparkSession, path).create(
            BOOSTING_FILE, json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedForecaster:
        """Load a model written by ``save``. Raises ``ModelLoadError`` if the save did not complete."""
        folder = Folder(spark, path)
        if not folder.exists(BOOSTING_FILE):
            raise ModelLoadError(
                f"No saved model in {path}: {BOOSTING_FILE} is absent, so saving never finished there"
            )
        saved = json.loads(folder.read_text(BOOSTING_FILE))
        trees = GBTRegressionModel.load(f"{path}/trees") if saved["has_trees"] else None
        return cls(
            QuantileForecaster.load(spark, f"{path}/linear"),
            trees,
            np.array(saved["offsets"]),
            saved["errors"],
        )


def _truncate_ensemble(
    spark: SparkSession, trees: GBTRegressionModel, num_trees: int
) -> GBTRegressionModel:
    """Return a model with only the first ``num_trees`` trees. MLlib exposes this constructor only in the JVM."""
    java_model = trees._to_java()
    java_cls = getattr(spark._jvm, "org.apache.spark.ml.regression.GBTRegressionModel")
    truncated = java_cls(
        trees.uid, java_model.trees()[:num_trees], java_model.treeWeights()[:num_trees]
    )
    param_map = java_model.extractParamMap().put(java_model.maxIter(), num_trees)
    return GBTRegressionModel._from_java(truncated.copy(param_map))


def _fit_trees(
    train_df: DataFrame, val_df: DataFrame, boosting: BoostingSettings, seed: int
) -> tuple[GBTRegressionModel | None, list[float]]:
    """Fit the ensemble and truncate it to the best iteration. Also return the validation MAE for each ensemble size."""
    baseline_mae = val_df.selectExpr("avg(abs(label))").first()[0]
    if baseline_mae is None or train_df.isEmpty():
        return None, []
    estimator = GBTRegressor(
        maxDepth=boosting.depth,
        stepSize=boosting.step_size,
        minInstancesPerNode=boosting.least_leaf,
        seed=seed,
    )
    trees = estimator.setMaxIter(boosting.max_trees).fit(train_df)
    errors = [baseline_mae, *trees.evaluateEachIteration(val_df, "absolute")]
    if (best_num_trees := errors.index(min(errors))) < boosting.max_trees:
        trees = (
            _truncate_ensemble(train_df.sparkSession, trees, best_num_trees)
            if best_num_trees
            else None
        )
    return trees, errors


def fit_boosted_forecaster(
    panel: DataFrame,
    spec: PanelSpec,
    settings: ForecastSettings = HOURLY,
    boosting: BoostingSettings = BoostingSettings(),
    last_step: int | None = None,
) -> BoostedForecaster:
    """Fit a linear model as in ``fit_quantile_forecaster``, then fit trees on the same train/validation split.

    No trees are fitted if the validation set is empty.
    """
    limit = settings.outlier_limit
    horizon = settings.shape.horizon
    label_expr = f"least(greatest(error, -{limit}D), {limit}D) AS label"
    with TrainingSet(panel, spec, settings, last_step) as data:
        (linear,), cutoff = train(data), data.encoder.last_step
        train_df = _build_examples(
            linear, data.segments, share=boosting.horizons_per_window / horizon
        )
        train_df = materialize(train_df.selectExpr("features", label_expr), "examples")
        count_expr = f"size(filter(points.step, step -> step BETWEEN {cutoff - settings.seen_steps + 1} AND {cutoff}))"
        val_segments = filter_by_origins(data.segments, [cutoff]).filter(
            f"{count_expr} >= {settings.shape.min_history}"
        )
        val_df = _build_examples(linear, val_segments).filter("NOT isnan(error)")
        val_df = materialize(val_df.selectExpr("*", label_expr), "examples")
    trees, errors = _fit_trees(train_df, val_df, boosting, settings.seed)
    return BoostedForecaster(
        linear, trees, _band_offsets(_predict_residuals(val_df, trees), horizon), errors
    )
