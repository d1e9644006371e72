"""Model specifications: features, targets and tree ensemble hyperparameters.

The default is a random forest. MLlib trains all its trees in the same few passes over the data, whereas boosting
needs a pass per tree, and the forest performs no worse on noisy market targets. Use ``spec.boosted()`` for boosting.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor

from candlemill.models.boosting import BoostingParams
from candlemill.operators.labels import HORIZON, MAX_TARGET_RETURN
from candlemill.operators.sequences import TEST_START, VALIDATION_START, WINDOW_INPUTS
from candlemill.schemas import INDICATOR_COLUMNS, PROBABILITY_COLUMNS, VALUE_COLUMNS

SEED = 42


@dataclass(frozen=True)
class RandomForestParams:
    """Random forest hyperparameters. Trees use bootstrap samples and consider a third of the features per split.

    ``pass_megabytes`` caps the split statistics that a task aggregates at once; any excess requires extra passes.
    """

    trees: int = 24
    depth: int = 5
    bins: int = 32
    min_leaf_rows: int = 50
    pass_megabytes: int = 16

    def estimator(self, is_classifier: bool) -> Estimator:
        """Build an MLlib estimator with these hyperparameters."""
        return (RandomForestClassifier if is_classifier else RandomForestRegressor)(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="onethird",
            maxMemoryInMB=self.pass_megabytes,
            seed=SEED,
        )


@dataclass(frozen=True)
class ModelSpec:
    """The features, target and training configuration of one model.

    Regression and binary models have one output column; multiclass models have one per class. ``splits`` gives the
    start of the optional validation period and of the test period, as dates or as fractions of the dates. Rows whose
    absolute return exceeds ``max_abs_return`` are excluded. ``log_scale`` applies the inverse hyperbolic sine to the
    target, a log-like transform that also supports zero and negative values. If ``baseline`` names an input feature,
    the trees are fitted on the difference between the target and that feature.
    """

    name: str
    inputs: tuple[str, ...]
    target: str
    outputs: tuple[str, ...]
    classes: int | None = None
    splits: tuple[float | date, ...] = (0.7, 0.85)
    max_abs_return: float | None = MAX_TARGET_RETURN
    log_scale: bool = False
    baseline: str | None = None
    ensemble: RandomForestParams | BoostingParams = RandomForestParams()
    boosting: BoostingParams = BoostingParams(
        trees=300, depth=4, learning_rate=0.05, bins=64, sampling=0.9, min_leaf_weight=5
    )
    horizon: int = HORIZON

    def boosted(self, **overrides: float | None) -> "ModelSpec":
        """Return a copy of this spec that uses gradient boosting, with optional hyperparameter overrides."""
        return replace(self, ensemble=replace(self.boosting, **overrides))


# Prices span a wide range, so this model needs finer bins and deeper trees than the others. The log scale keeps
# high-priced stocks from dominating the splits.
PRICE_MODEL = ModelSpec(
    "price",
    inputs=("encode_sector", *VALUE_COLUMNS, *INDICATOR_COLUMNS),
    target="target_close",
    outputs=("predicted_close",),
    log_scale=True,
    ensemble=RandomForestParams(
        trees=12, depth=7, bins=192, min_leaf_rows=5, pass_megabytes=48
    ),
    boosting=BoostingParams(trees=1000, depth=4, learning_rate=0.02, min_leaf_weight=3),
)
# Predicts the same target, but is fitted on the change from today's close. It is more accurate, but its feature
# importances describe the price change and not the price level.
PRICE_MOVE_MODEL = replace(
    PRICE_MODEL,
    baseline="close",
    ensemble=RandomForestParams(),
    boosting=replace(PRICE_MODEL.boosting, bins=64, min_leaf_weight=100),
)
RETURN_MODEL = ModelSpec(
    "return",
    inputs=PRICE_MODEL.inputs,
    target="target_return",
    outputs=("predicted_return",),
    splits=(date(2024, 1, 1),),
    max_abs_return=None,
    boosting=BoostingParams(
        trees=500,
        depth=5,
        learning_rate=0.03,
        max_leaves=31,
        bins=64,
        min_leaf_weight=100,
    ),
)
SIGNAL_MODEL = ModelSpec(
    "signal",
    inputs=(*VALUE_COLUMNS, *INDICATOR_COLUMNS),
    target="target_label",
    outputs=PROBABILITY_COLUMNS,
    classes=3,
    ensemble=RandomForestParams(depth=6, min_leaf_rows=30),
    boosting=BoostingParams(
        trees=500,
        depth=4,
        learning_rate=0.025,
        bins=64,
        min_leaf_weight=100,
        patience=50,
    ),
)
OUTPERFORMANCE_MODEL = ModelSpec(
    "outperformance",
    inputs=("encode_sector", *INDICATOR_COLUMNS),
    target="label",
    outputs=("outperform_probability",),
    classes=2,
    splits=(0.8,),
    max_abs_return=None,
)
RISK_MODEL = replace(
    OUTPERFORMANCE_MODEL,
    name="risk",
    target="risk_drop_label",
    outputs=("risk_probability",),
)

_SEQUENCE_OVERRIDES = {
    "inputs": WINDOW_INPUTS,
    "splits": (VALIDATION_START, TEST_START),
}
SEQUENCE_SIGNAL_MODEL = replace(
    SIGNAL_MODEL, name="sequence_signal", **_SEQUENCE_OVERRIDES
)
SEQUENCE_RETURN_MODEL = replace(
    RETURN_MODEL, name="sequence_return", **_SEQUENCE_OVERRIDES
)
