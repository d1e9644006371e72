"""Training jobs for models that use flattened 30-session windows instead of single sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, flatten, lit

from candlemill.functions.signals import encode_signal_label
from candlemill.models.examples import to_examples
from candlemill.models.specs import (
    SEQUENCE_RETURN_MODEL,
    SEQUENCE_SIGNAL_MODEL,
    ModelSpec,
)
from candlemill.models.trees import TreeModel
from candlemill.operators.class_metrics import sweep_confidence_thresholds
from candlemill.operators.forecasts import get_settled_return_forecasts
from candlemill.operators.sequences import STEP_INPUTS, with_sliding_windows
from candlemill.operators.signal_tables import with_signals
from candlemill.operators.splits import Calendar
from candlemill.plans.market_data import MarketData
from candlemill.plans.return_forecasts import ReturnMarts
from candlemill.plans.signals import SignalMarts
from candlemill.plans.training import save_model_and_predictions
from candlemill.plans.training_sets import STEP_OUTCOME, scaled_steps
from candlemill.schemas import PROBABILITY_COLUMNS, SESSION_KEY
from candlemill.session import run_concurrently
from candlemill.sources.scratch import materialize


def train_sequence_signal_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spec: ModelSpec = SEQUENCE_SIGNAL_MODEL,
) -> DataFrame:
    """Train a signal classifier on sliding windows and score the test period.

    The confidence threshold is tuned on the validation year.
    """
    market = MarketData(spark, data_dir, warehouse_dir)
    warehouse = market.warehouse
    steps, windows = _build_steps_and_windows(market, spec)
    fold = Calendar.of(windows).split(*spec.splits)
    model = TreeModel.fit(spec, windows, fold, steps=steps)
    validation_scores = model.predict(fold.validation.of(windows))
    test_scores = model.predict(fold.test.of(windows))
    threshold_sweep, saved_scores = run_concurrently(
        spark,
        lambda: warehouse.publish(
            f"mart/{spec.name}_thresholds",
            sweep_confidence_thresholds(validation_scores),
            spec.name,
        ),
        lambda: save_model_and_predictions(model, test_scores, warehouse),
    )
    best_threshold_pct = threshold_sweep.filter("is_best").first().threshold_pct
    signals = with_signals(saved_scores, min_probability=best_threshold_pct / 100)
    marts = SignalMarts(signals, warehouse, spec.name)
    run_concurrently(spark, marts.quality, marts.best_buy)
    return signals.select(
        *SESSION_KEY,
        "target_label",
        *PROBABILITY_COLUMNS,
        encode_signal_label("predicted_signal").alias("predicted_label"),
        lit(best_threshold_pct).alias("threshold_pct"),
        encode_signal_label("adjusted_signal").alias("adjusted_label"),
    )


def train_sequence_return_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spec: ModelSpec = SEQUENCE_RETURN_MODEL,
) -> DataFrame:
    """Train a five-session return model on sliding windows, publish its error metrics and return the test forecasts."""
    market = MarketData(spark, data_dir, warehouse_dir)
    steps, windows = _build_steps_and_windows(market, spec)
    fold = Calendar.of(windows).split(*spec.splits)
    model = TreeModel.fit(spec, windows, fold, steps=steps)
    saved_scores = save_model_and_predictions(
        model, model.predict(fold.test.of(windows)), market.warehouse
    )
    settled_forecasts = get_settled_return_forecasts(saved_scores)
    ReturnMarts(settled_forecasts, market.warehouse, spec.name).summary()
    return settled_forecasts.select(
        *SESSION_KEY, "actual_return", "predicted_return", "prediction_error"
    )


def _build_steps_and_windows(
    market: MarketData, spec: ModelSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the scaled time steps and their sliding windows as training examples.

    Windows are thirty times the size of the materialized steps, so they are recomputed on each use instead of cached.
    The steps are bucketed by symbol and cast to the windows' float precision, so building windows needs no shuffle.
    """
    scaled = scaled_steps(
        market, spec.horizon, scaling_table=f"models/{spec.name}_scaling"
    )
    float_steps = scaled.withColumns(
        {name: col(name).cast("float") for name in STEP_INPUTS}
    )
    steps = materialize(float_steps, buckets=market.buckets)
    windows = to_examples(
        spec, with_sliding_windows(steps), flatten("inputs"), STEP_OUTCOME
    )
    return to_examples(spec, steps, STEP_INPUTS, ()), windows


JOBS = (train_sequence_signal_model, train_sequence_return_model)
