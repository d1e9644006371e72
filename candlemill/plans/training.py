"""Train, evaluate and publish the price, return, signal and outperformance models.

Each ``run_*`` function takes labeled features, so all models can share one input table. It saves the
model, stores its test predictions in ``results/``, publishes its marts and returns the predictions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.functions.signals import is_same_direction
from candlemill.models.examples import PREDICTION_CONTEXT, cached_examples
from candlemill.models.specs import (
    OUTPERFORMANCE_MODEL,
    PRICE_MODEL,
    PRICE_MOVE_MODEL,
    RETURN_MODEL,
    SIGNAL_MODEL,
    ModelSpec,
)
from candlemill.models.trees import TreeModel
from candlemill.operators import forecasts, outperformance, signal_tables
from candlemill.operators.labels import with_outperformance
from candlemill.operators.splits import Calendar
from candlemill.plans.market_data import MarketData
from candlemill.plans.outperformance import OutperformanceMarts
from candlemill.plans.price_forecasts import PriceMarts
from candlemill.plans.return_forecasts import ReturnMarts
from candlemill.plans.signals import SignalMarts
from candlemill.schemas import PROBABILITY_COLUMNS, SESSION_KEY
from candlemill.session import run_concurrently
from candlemill.sources.warehouse import Warehouse


def train_price_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spec: ModelSpec = PRICE_MODEL,
) -> DataFrame:
    """Train a model to predict the close five sessions ahead, publish its marts and return its test forecasts."""
    market = MarketData(spark, data_dir, warehouse_dir)
    forecasts_df = run_price_model(
        market.outcomes(with_sector=True, horizon=spec.horizon), market.warehouse, spec
    )
    columns = (
        "target_date",
        "close",
        "target_close",
        "predicted_close",
        "predicted_return",
    )
    return forecasts_df.select(
        *SESSION_KEY, *columns, is_same_direction().alias("direction_correct")
    )


def train_boosted_price_model(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train boosted trees on the change from the current close, with validation early stopping, and publish forecasts.

    Uses the same model name and marts as ``train_price_model``, so ``score_latest_prices`` uses whichever ran last.
    """
    return train_price_model(spark, data_dir, warehouse_dir, PRICE_MOVE_MODEL.boosted())


def run_price_model(
    outcomes: DataFrame, warehouse: Warehouse, spec: ModelSpec = PRICE_MODEL
) -> DataFrame:
    """Train the price model and publish its forecast, accuracy, top-return, backtest, metrics and insight marts."""
    forecasts_df = forecasts.get_settled_price_forecasts(
        _fit_and_evaluate(outcomes, spec, warehouse)
    )
    PriceMarts(forecasts_df, warehouse, spec.name).all()
    return forecasts_df


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spec: ModelSpec = PRICE_MODEL,
) -> DataFrame:
    """Fit the price model and publish its features ranked by importance."""
    market = MarketData(spark, data_dir, warehouse_dir)
    model = fit_model(market, spec)
    return _publish_importances(model, model.save(Warehouse(spark)), market.warehouse)


def train_return_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spec: ModelSpec = RETURN_MODEL,
) -> DataFrame:
    """Train the five-session return model on pre-2024 data, publish its marts and return its test forecasts."""
    market = MarketData(spark, data_dir, warehouse_dir)
    forecasts_df = run_return_model(
        market.outcomes(with_sector=True, horizon=spec.horizon), market.warehouse, spec
    )
    return forecasts_df.select(
        *SESSION_KEY,
        "close",
        "actual_return",
        "predicted_return",
        "prediction_error",
        "signal",
    )


def run_return_model(
    outcomes: DataFrame, warehouse: Warehouse, spec: ModelSpec = RETURN_MODEL
) -> DataFrame:
    """Train the return model and publish its forecast, error, backtest, metrics and insight marts."""
    forecasts_df = forecasts.get_settled_return_forecasts(
        _fit_and_evaluate(outcomes, spec, warehouse)
    )
    ReturnMarts(forecasts_df, warehouse, spec.name).all()
    return forecasts_df


def train_signal_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spec: ModelSpec = SIGNAL_MODEL,
) -> DataFrame:
    """Train the SELL/HOLD/BUY classifier, publish its marts and return its test signals."""
    market = MarketData(spark, data_dir, warehouse_dir)
    outcomes = market.outcomes(with_sector=True, horizon=spec.horizon)
    signals = run_signal_model(outcomes, market.dimension, market.warehouse, spec)
    signal_columns = ("predicted_signal", "adjusted_signal")
    return signals.select(
        *SESSION_KEY,
        "encode_sector",
        "target_signal",
        *PROBABILITY_COLUMNS,
        *signal_columns,
    )


def run_signal_model(
    outcomes: DataFrame,
    dimension_df: DataFrame,
    warehouse: Warehouse,
    spec: ModelSpec = SIGNAL_MODEL,
) -> DataFrame:
    """Train the signal model and publish its signal, sector, accuracy, backtest, metrics and insight marts."""
    signals = signal_tables.with_signal_outcomes(
        signal_tables.with_signals(_fit_and_evaluate(outcomes, spec, warehouse))
    )
    SignalMarts(signals, warehouse, spec.name).all(dimension_df)
    return signals


def train_outperformance_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    spec: ModelSpec = OUTPERFORMANCE_MODEL,
) -> DataFrame:
    """Train a classifier for outperforming the market average, publish its marts and return its test predictions."""
    market = MarketData(spark, data_dir, warehouse_dir)
    # These rows are read twice: for the market average and for the labels.
    outcomes = market.outcomes(with_sector=True, horizon=spec.horizon, reread=True)
    predictions = run_outperformance_model(
        outcomes, market.dimension, market.warehouse, spec
    )
    is_correct = col("prediction_correct").cast("boolean")
    return predictions.select(
        *SESSION_KEY,
        "close",
        "label",
        outperformance.PROBABILITY,
        "predicted_label",
        is_correct,
    )


def run_outperformance_model(
    outcomes: DataFrame,
    dimension_df: DataFrame,
    warehouse: Warehouse,
    spec: ModelSpec = OUTPERFORMANCE_MODEL,
) -> DataFrame:
    """Train the outperformance model and publish its top, daily, sector and metrics marts."""
    scores = _fit_and_evaluate(
        with_outperformance(outcomes), spec, warehouse, context=["close"]
    )
    predictions = outperformance.valid_predictions(scores)
    OutperformanceMarts(predictions, warehouse, spec.name).all(dimension_df)
    return predictions


def get_labeled_features(market: MarketData, spec: ModelSpec) -> DataFrame:
    """Return the labeled features, including sector codes only if the model uses them."""
    return market.outcomes("encode_sector" in spec.inputs, spec.horizon)


def fit_model(market: MarketData, spec: ModelSpec) -> TreeModel:
    """Fit a model on its training split without testing or saving it."""
    with cached_examples(
        spec, get_labeled_features(market, spec), context=()
    ) as examples:
        return TreeModel.fit(spec, examples, Calendar.of(examples).split(*spec.splits))


def get_predictions_table_name(model_name: str) -> str:
    """Return the name of the table that stores a model's test predictions."""
    return f"results/{model_name}_predictions"


def save_model_and_predictions(
    model: TreeModel, predictions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Save the model, feature importances and test predictions. Return the stored predictions for metrics and marts."""
    stored_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(get_predictions_table_name(model.name), predictions),
        lambda: _publish_importances(model, model.save(warehouse), warehouse),
    )
    return stored_df


def _fit_and_evaluate(
    outcomes: DataFrame,
    spec: ModelSpec,
    warehouse: Warehouse,
    context: Sequence[str] = PREDICTION_CONTEXT,
) -> DataFrame:
    with cached_examples(spec, outcomes, context) as examples:
        fold = Calendar.of(examples).split(*spec.splits)
        model = TreeModel.fit(spec, examples, fold)
        return save_model_and_predictions(
            model, model.predict(fold.test.of(examples)), warehouse
        )


def _publish_importances(
    model: TreeModel, model_dir: str, warehouse: Warehouse
) -> DataFrame:
    importances_df = model.importances(warehouse.spark, model_dir).coalesce(1)
    return warehouse.publish(
        f"mart/{model.name}_feature_importance", importances_df, model.name
    )


JOBS = (
    train_price_model,
    train_boosted_price_model,
    feature_importance,
    train_return_model,
    train_signal_model,
    train_outperformance_model,
)
