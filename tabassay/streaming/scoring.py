"""Streaming inference with preprocessing parameters and a model fitted once on training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tabassay.functions.frames import with_columns
from tabassay.functions.sql import all_not_missing, array_of, as_number, quoted, sum_of
from tabassay.models.examples import Examples
from tabassay.models.linear import LinearModel, fit_ridge
from tabassay.operators.impute import fill, numeric_fills
from tabassay.operators.outliers import Bounds, clip_outliers, fit_bounds
from tabassay.operators.scaling import ScalerParams, apply_scalers, fit_scalers
from tabassay.sources.outputs import OutputFolder
from tabassay.streaming.sinks import RunningJob, start_append_sink


@dataclass(frozen=True)
class FrozenScorer:
    """Imputation values, clipping bounds, scaler parameters and a ridge model (None if the training set was empty)."""

    fills: Mapping[str, float]
    bounds: Mapping[str, Bounds]
    scales: Mapping[str, ScalerParams]
    model: LinearModel | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], target: str
    ) -> "FrozenScorer":
        df = train_df.where(all_not_missing(train_df, [target]))
        fill_values = {
            name: mean or 0.0 for name, mean in numeric_fills(df, features).items()
        }
        df = fill(df, fill_values)
        bounds = fit_bounds(df, features)
        df = clip_outliers(df, bounds)
        scalers = fit_scalers(df, features)
        df = apply_scalers(df, scalers).selectExpr(
            "0L AS row_id",
            f"{array_of(map(quoted, features))} AS features",
            f"double({quoted(target)}) AS label",
        )
        with Examples(df, df.count(), features) as examples:
            return cls(
                fill_values,
                bounds,
                scalers,
                fit_ridge(examples) if examples.size else None,
            )

    def to_document(self) -> dict:
        model = self.model and {
            "slopes": self.model.slopes.tolist(),
            "intercept": self.model.intercept,
        }
        return {
            "fills": self.fills,
            "bounds": self.bounds,
            "scales": self.scales,
            "model": model,
        }

    @classmethod
    def from_document(cls, document: dict) -> "FrozenScorer":
        model = document["model"]
        return cls(
            document["fills"],
            {name: Bounds(*limits) for name, limits in document["bounds"].items()},
            {
                name: ScalerParams(*params)
                for name, params in document["scales"].items()
            },
            model and LinearModel(np.array(model["slopes"]), model["intercept"]),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess features and add n_filled, n_clipped and prediction in one projection, for batch or streaming."""
        n_filled = sum_of(f"int({as_number(df, name)} IS NULL)" for name in self.fills)
        n_clipped = sum_of(
            f"int({limits.is_outside(quoted(name))})"
            for name, limits in self.bounds.items()
        )
        df = fill(with_columns(df, {"n_filled": n_filled}), self.fills)
        df = apply_scalers(
            clip_outliers(with_columns(df, {"n_clipped": n_clipped}), self.bounds),
            self.scales,
        )
        prediction = (
            self.model.expression(array_of(map(quoted, self.fills)))
            if self.model
            else "double(NULL)"
        )
        return with_columns(df, {"prediction": prediction})


def start_scoring_stream(
    train_df: DataFrame,
    stream_df: DataFrame,
    features: Sequence[str],
    target: str,
    outputs: OutputFolder,
    trigger_interval: str | None = None,
) -> RunningJob:
    """Score a stream and append it to the sink table. A restarted job reuses the scorer from its first run."""
    document = outputs.keep_report(
        "scorer", lambda: FrozenScorer.fit(train_df, features, target).to_document()
    )
    return start_append_sink(
        FrozenScorer.from_document(document).score(stream_df), outputs, trigger_interval
    )
