"""Training, scoring and persistence for tree ensemble models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asinh, col, expr, lit, sinh

from candlemill.models.boosting import BoostedTrees, BoostingParams
from candlemill.models.examples import (
    FEATURES,
    class_label,
    repartition_deterministically,
    to_feature_vector,
)
from candlemill.models.histograms import MAX_BINS
from candlemill.models.specs import ModelSpec
from candlemill.models.window_forest import AveragedTrees, fit_window_forest
from candlemill.operators.splits import Fold
from candlemill.schemas import SESSION_KEY, require_columns
from candlemill.sources.literals import create_local_df
from candlemill.sources.scratch import cleanup_unused_shuffles, shuffled_once
from candlemill.sources.warehouse import Warehouse

# Above this many feature values in total (2 GB), avoid materializing the windows for MLlib.
MAX_COPIED_WINDOW_VALUES = 250_000_000

_ENSEMBLE_FOLDER = "ensemble"
_MODEL_CLASSES = {
    "RandomForestRegressionModel": RandomForestRegressionModel,
    "RandomForestClassificationModel": RandomForestClassificationModel,
    "BoostedTrees": BoostedTrees,
    "AveragedTrees": AveragedTrees,
}


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble and the metadata needed for scoring."""

    name: str
    inputs: Sequence[str]
    outputs: Sequence[str]
    target: str
    horizon: int
    log_scale: bool
    baseline: str | None
    ensemble: Model

    @classmethod
    def fit(
        cls,
        spec: ModelSpec,
        examples_df: DataFrame,
        fold: Fold,
        weight: Column | None = None,
        steps: DataFrame | None = None,
    ) -> "TreeModel":
        """Fit on the fold's training period. The validation period is only used for early stopping in boosting.

        For windowed examples, ``steps`` holds the per-session rows that the windows were built from. A large forest
        fit then avoids materializing the windows, with the same hyperparameters as MLlib but different random samples.
        """
        train_df = fold.train.of(examples_df)
        val_df = fold.validation and fold.validation.of(examples_df)
        weight_and_label = (
            lit(1.0 if weight is None else weight).alias("weight"),
            _label(spec),
        )
        columns = (FEATURES, *weight_and_label)
        is_classifier = spec.classes is not None
        if isinstance(spec.ensemble, BoostingParams):
            booster = spec.ensemble.estimator(is_classifier, spec.classes or 2)
            ensemble = booster.fit_watching(
                train_df.select(*columns), val_df and val_df.select(*columns)
            )
        elif (
            steps is not None
            and weight is None
            and _should_use_window_forest(spec, fold)
        ):
            ensemble = fit_window_forest(
                spec, steps.select(*SESSION_KEY, FEATURES, _label(spec)), fold.train
            )
        else:
            # MLlib plans its input up to four times, and each plan would otherwise rerun the shuffle.
            with shuffled_once(
                repartition_deterministically(
                    train_df, fold.train.rows, spec.inputs, *weight_and_label
                )
            ) as partitioned_df:
                ensemble = (
                    spec.ensemble.estimator(is_classifier)
                    .setWeightCol("weight")
                    .fit(partitioned_df)
                )
        # Shuffle files holding split statistics would otherwise accumulate across fits.
        cleanup_unused_shuffles(examples_df.sparkSession)
        metadata = (spec.name, spec.inputs, spec.outputs, spec.target, spec.horizon)
        return cls(*metadata, spec.log_scale, spec.baseline, ensemble)

    @staticmethod
    def is_saved(warehouse: Warehouse, name: str) -> bool:
        """Return whether a model with this name exists in the warehouse."""
        return warehouse.exists(f"models/{name}")

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "TreeModel":
        """Load the latest model version saved under ``name``."""
        versions = warehouse.versions(f"models/{name}")
        if not versions:
            raise FileNotFoundError(
                f"the warehouse at {warehouse.root} has no {name} model"
            )
        metadata = warehouse.commit_note(versions[-1])["model"]
        return cls(
            **metadata
            | {
                "ensemble": _MODEL_CLASSES[metadata["ensemble"]].load(
                    f"{versions[-1]}/{_ENSEMBLE_FOLDER}"
                )
            }
        )

    def save(self, warehouse: Warehouse) -> str:
        """Save the model and its metadata as a new version of ``models/<name>`` and return that version's path."""

        def write_ensemble(folder: str) -> None:
            self.ensemble.save(f"{folder}/{_ENSEMBLE_FOLDER}")

        metadata = vars(self) | {"ensemble": type(self.ensemble).__name__}
        return warehouse.commit(
            f"models/{self.name}", write_ensemble, {"model": metadata}
        )

    def score(self, rows: DataFrame, fill_value: float | None = None) -> DataFrame:
        """Add prediction columns. Impute missing features with ``fill_value`` if given; otherwise drop those rows."""
        require_columns(rows, self.inputs, f"the input of the {self.name} model")
        feature_cols = list(self.inputs)
        complete_df = (
            rows.dropna(subset=feature_cols)
            if fill_value is None
            else rows.fillna(fill_value, feature_cols)
        )
        return self.predict(complete_df.select("*", to_feature_vector(feature_cols)))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add prediction columns to the examples and drop the feature vector."""
        if _is_classifier(self.ensemble):
            probabilities = vector_to_array(col("probability"))
            values = [
                probabilities[i]
                for i in (range(len(self.outputs)) if len(self.outputs) > 1 else [1])
            ]
        else:
            prediction = col("prediction") + _baseline(self)
            values = [sinh(prediction) if self.log_scale else prediction]
        output_cols = [
            value.alias(name) for name, value in zip(self.outputs, values, strict=True)
        ]
        return (
            self.ensemble.transform(examples_df)
            .select(*examples_df.columns, *output_cols)
            .drop(FEATURES)
        )

    def importances(self, spark: SparkSession, folder: str) -> DataFrame:
        """Rank features by their share of the total split gain over all trees of the model saved in ``folder``."""
        gains = _compute_feature_gains(
            spark, self.ensemble, f"{folder}/{_ENSEMBLE_FOLDER}"
        )
        importances = {
            name: gains.get(i, 0) / (sum(gains.values()) or 1)
            for i, name in enumerate(self.inputs)
        }
        ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
        rows = [
            (name, importance, rank)
            for rank, (name, importance) in enumerate(ranked, start=1)
        ]
        return create_local_df(
            spark, rows, "feature string, importance double, rank int"
        )


def _should_use_window_forest(spec: ModelSpec, fold: Fold) -> bool:
    is_large = fold.train.rows * len(spec.inputs) > MAX_COPIED_WINDOW_VALUES
    return is_large and spec.baseline is None and spec.ensemble.bins <= MAX_BINS


def _is_classifier(ensemble: Model) -> bool:
    return (
        ensemble.classifies
        if isinstance(ensemble, BoostedTrees)
        else ensemble.hasParam("probabilityCol")
    )


def _compute_feature_gains(
    spark: SparkSession, ensemble: Model, folder: str
) -> dict[int, float]:
    """Return the total reduction in training error for each feature index.

    In a forest, each split contributes its gain times the total weight of its rows. MLlib's built-in importances
    normalize each tree first, which would give a low-gain tree as much influence as any other.
    """
    if isinstance(ensemble, BoostedTrees):
        return dict(enumerate(ensemble.gains))
    splits_df = (
        spark.read.parquet(f"{folder}/data")
        .select("nodeData.*")
        .filter("leftChild >= 0")
    )
    # For classifiers, impurityStats holds the weight per class; for regressors, its first element is the total weight.
    class_weight_sum_sql = "aggregate(impurityStats, 0D, (total, part) -> total + part)"
    weight_sql = (
        class_weight_sum_sql if _is_classifier(ensemble) else "impurityStats[0]"
    )
    return dict(
        splits_df.groupBy("split.featureIndex")
        .agg(expr(f"sum(gain * {weight_sql})"))
        .collect()
    )


def _baseline(model: ModelSpec | TreeModel) -> Column:
    """Return the offset added to the ensemble's prediction, on the scale used for training."""
    if model.baseline is None:
        return lit(0.0)
    value = vector_to_array(col(FEATURES))[model.inputs.index(model.baseline)]
    return asinh(value) if model.log_scale else value


def _label(spec: ModelSpec) -> Column:
    """Build the training label column from the spec's target."""
    target = col(spec.target)
    if spec.classes is None:
        return ((asinh(target) if spec.log_scale else target) - _baseline(spec)).alias(
            "label"
        )
    return class_label(target, spec.classes)
