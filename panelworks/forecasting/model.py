"""The trained forecasting model and its persistence."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelworks.folders import Folder
from panelworks.forecasting.inputs import Encoder
from panelworks.forecasting.settings import ForecastSettings
from panelworks.functions.quantiles import QUANTILES
from panelworks.panel import PanelSpec, WindowShape

MODEL_FILE = "model.json"
SERIES_TABLE = "series"
FORMAT_VERSION = 3


class ModelLoadError(RuntimeError):
    """Raised when a saved model is missing or incomplete."""


class RoundScore(NamedTuple):
    """Validation metrics after one training round, in the target's units."""

    round: int
    val_loss: float
    val_mae: float
    val_rows: int
    stale_rounds: int


def best_round(scores: list[RoundScore]) -> RoundScore:
    """Return the training round with the lowest validation loss. Ties go to the earliest round."""
    return min(scores, key=lambda score: score.val_loss)


@dataclass(frozen=True, eq=False)
class QuantileForecaster:
    """A trained quantile model with all the state needed for inference.

    Attributes:
        weights: Coefficients from the best training round, with shape (feature, quantile, horizon).
        widening: Calibration margin applied to both bounds of each prediction interval, in units of spread.
            Indexed by interval (outermost first) and horizon.
        input_means: The mean of each feature over the training windows.
        scales: The series seen in training, each with its ``code`` (1-based, ordered by id), ``center``, ``scale``
            and ``effects`` (null if it has no series-specific seasonality). Kept as a distributed DataFrame.
        typical_scale: Median center and scale of those series, used for unseen series not scaled by their own history.
        log: Validation metrics for every training round.
    """

    spec: PanelSpec
    encoder: Encoder
    weights: np.ndarray
    widening: np.ndarray
    input_means: np.ndarray
    scales: DataFrame
    typical_scale: tuple[float, float]
    log: list[RoundScore]

    @property
    def shape(self) -> WindowShape:
        return self.encoder.settings.shape

    def uncalibrated(self) -> QuantileForecaster:
        """Return a copy of this model without prediction interval calibration."""
        return replace(self, widening=np.zeros_like(self.widening))

    def save(self, path: str) -> None:
        """Save to a folder with no existing model. The model file is written last and lists the required data files."""
        folder = Folder(self.scales.sparkSession, path)
        self.scales.write.parquet(f"{folder.path}/{SERIES_TABLE}", mode="errorifexists")
        payload = {
            "format": FORMAT_VERSION,
            "spec": asdict(self.spec),
            "encoder": asdict(self.encoder),
            "log": [score._asdict() for score in self.log],
            "typical_scale": self.typical_scale,
            "series_schema": self.scales.schema.jsonValue(),
            "series_files": [
                name for name in folder.names(SERIES_TABLE) if name.endswith(".parquet")
            ],
            "input_means": self.input_means.tolist(),
            "widening": self.widening.tolist(),
            "weights": self.weights.ravel().tolist(),
        }
        folder.create(MODEL_FILE, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QuantileForecaster:
        """Load a model written by ``save``. Raises ``ModelLoadError`` if any part of it is missing."""
        folder = Folder(spark, path)
        if not folder.exists(MODEL_FILE):
            raise ModelLoadError(
                f"No saved model in {path}: {MODEL_FILE} is absent, so saving never finished there"
            )
        try:
            payload = json.loads(folder.read_text(MODEL_FILE))
            if payload["format"] != FORMAT_VERSION:
                raise ValueError(
                    f"its format is {payload['format']}, not {FORMAT_VERSION}"
                )
            if missing_files := set(payload["series_files"]) - set(
                folder.names(SERIES_TABLE)
            ):
                raise ValueError(
                    f"{len(missing_files)} of the files under {SERIES_TABLE} are absent"
                )
            settings = payload["encoder"].pop("settings")
            payload["encoder"]["common_effects"] = tuple(
                payload["encoder"]["common_effects"]
            )
            encoder = Encoder(
                ForecastSettings(WindowShape(**settings.pop("shape")), **settings),
                **payload["encoder"],
            )
            weights_shape = (
                len(encoder.input_names()),
                len(QUANTILES),
                encoder.settings.shape.horizon,
            )
            scales_reader = spark.read.schema(
                StructType.fromJson(payload["series_schema"])
            )
            return cls(
                spec=PanelSpec(**payload["spec"]),
                encoder=encoder,
                weights=np.reshape(payload["weights"], weights_shape),
                widening=np.array(payload["widening"]),
                input_means=np.array(payload["input_means"]),
                scales=scales_reader.parquet(f"{folder.path}/{SERIES_TABLE}"),
                typical_scale=tuple(payload["typical_scale"]),
                log=[RoundScore(**score) for score in payload["log"]],
            )
        except (KeyError, TypeError, ValueError) as error:
            raise ModelLoadError(
                f"The saved model in {path} is incomplete: {error}"
            ) from error
