"""Tests for signals and forecast metrics against hand-computed cases and reference implementations."""

from datetime import date
from statistics import fmean

import pytest

from candlemill.functions.signals import (
    five_band_signal,
    four_band_signal,
    gated_signal,
    most_likely_signal,
)
from candlemill.operators import class_metrics, forecasts
from candlemill.operators.metric_tables import unpivot_metrics
from candlemill.operators.regression_metrics import compute_price_error_metrics
from candlemill.plans import signals
from candlemill.sources.literals import create_local_df
from tests.support import assert_rows, column, double_columns_ddl


def reference_ranking_metrics(
    labelled_scores: list[tuple[int, float]],
) -> tuple[float | None, float | None]:
    """Compute pairwise ROC AUC, and average precision using each positive's score as a threshold."""
    positives, negatives = (
        [score for label, score in labelled_scores if label == target]
        for target in (1, 0)
    )
    if not positives or not negatives:
        return None, None
    roc_auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return roc_auc, fmean(
        fmean(label for label, score in labelled_scores if score >= threshold)
        for threshold in positives
    )


@pytest.mark.parametrize(
    ("chances", "gate", "expected"),
    [
        ((0.45, 0.10, 0.45), (0.4, 0.0), ("SELL", "SELL")),
        ((0.45, 0.10, 0.45), (0.4, 0.03), ("SELL", "HOLD")),
        ((0.10, 0.45, 0.45), (0.4, 0.0), ("HOLD", "BUY")),
        ((0.05, 0.50, 0.45), (0.4, 0.0), ("HOLD", "HOLD")),
        ((0.20, 0.20, 0.60), (0.6, 0.0), ("BUY", "BUY")),
        ((0.21, 0.20, 0.59), (0.6, 0.0), ("BUY", "HOLD")),
    ],
)
def test_signal_tie_breaking_and_confidence_thresholds(spark, chances, gate, expected):
    df = create_local_df(
        spark,
        [chances],
        "sell_probability double, hold_probability double, buy_probability double",
    )
    assert_rows(df.select(most_likely_signal(), gated_signal(*gate)), [expected])


def test_forecast_on_boundary_falls_in_stronger_band_but_lower_bin(spark):
    df = create_local_df(spark, [(0.03,)], "predicted_return double")
    assert_rows(
        df.select(five_band_signal(), four_band_signal()), [("STRONG_BUY", "BUY")]
    )
    assert column(
        forecasts.count_by_bin(df, "predicted_return"), "row_count", "bin_no"
    ) == [0, 0, 0, 0, 1, 0, 0]


def test_price_error_metrics_include_naive_baseline(spark):
    closes = [(110.0, 108.0), (90.0, 95.0), (None, 1.0)]
    scores_df = create_local_df(
        spark, closes, double_columns_ddl("target_close", "predicted_close")
    )
    forecasts_df = scores_df.selectExpr(
        "*",
        "100D AS close",
        "'AAA' AS symbol",
        "NULL AS trading_date",
        "NULL AS target_date",
    )
    metrics_df = compute_price_error_metrics(
        forecasts.get_settled_price_forecasts(forecasts_df)
    )
    actual_df = metrics_df.select(
        "row_count", "mae", "return_mae", "baseline_return_mae", "directional_accuracy"
    )
    assert_rows(actual_df, [(2, 3.5, 0.035, 0.1, 100.0)])


def test_macro_averages_include_classes_with_no_support(spark):
    predictions_df = create_local_df(
        spark,
        [("BUY", "BUY"), ("SELL", "HOLD"), (None, "BUY")],
        "target_signal string, call string",
    )
    metrics_df = class_metrics.compute_signal_metrics(
        class_metrics.compute_confusion_counts(predictions_df, {"raw": "call"})
    )
    assert_rows(
        metrics_df, [("raw", 50.0, 1 / 3, 1 / 3, 1 / 3, 100.0, 0.0, "SELL", 50.0)]
    )


def test_unpivot_metrics_keeps_numbers_and_strings_and_skips_arrays(spark):
    metrics_df = spark.range(1).selectExpr(
        "2 AS days", "'HOLD' AS label", "array(1) AS matrix", "double(NULL) AS r2"
    )
    expected = [
        ("test", "days", 2.0, None),
        ("test", "label", None, "HOLD"),
        ("test", "r2", None, None),
    ]
    assert_rows(unpivot_metrics({"test": metrics_df}), expected)


def test_signal_metrics_mart_contains_classification_and_backtest_metrics(
    spark, odd_data
):
    strategy = signals.DEFAULT_STRATEGY
    strategy_params = (
        strategy.top_k,
        strategy.min_volume,
        strategy.min_close,
        strategy.min_score,
    )
    (backtest_row,) = (
        row
        for row in signals.backtest_signals_sweep(spark, odd_data).collect()
        if row[:4] == strategy_params
    )
    costs = {
        "transaction_cost_rate": 0.001,
        "slippage_rate": 0.001,
        "round_trip_cost_rate": 0.004,
    }
    groups = {
        f"test_{row.signal_kind}": row.asDict()
        for row in signals.signal_metrics(spark, odd_data).collect()
    }
    expected = [
        (
            group,
            name,
            *((None, value) if isinstance(value, str) else (float(value), None)),
        )
        for group, metrics in (
            groups | {"backtest": backtest_row.asDict() | costs}
        ).items()
        for name, value in metrics.items()
        if name != "signal_kind"
    ]
    assert_rows(signals.signal_metrics_mart(spark, odd_data), expected)
