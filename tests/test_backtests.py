"""Check backtests against hand-computed results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrame

from candlemill.operators import backtest
from candlemill.operators.backtest import Strategy, TopKBacktest
from candlemill.operators.signal_tables import with_signals
from candlemill.plans.signals import build_buy_backtest
from candlemill.schemas import PROBABILITY_COLUMNS
from candlemill.sources.literals import create_local_df
from tests.support import assert_rows, column, double_columns_ddl

ZERO_COST_STRATEGY = Strategy(top_k=2, transaction_cost_rate=0.0, slippage_rate=0.0)

# Day, symbol, predicted return and actual return.
TWO_DAY_FORECASTS = [
    (1, "AAA", 0.03, 0.10),
    (1, "BBB", 0.02, -0.02),
    (1, "CCC", 0.01, 0.01),
    (2, "AAA", 0.01, -0.01),
    (2, "BBB", 0.04, 0.05),
    (2, "CCC", 0.03, 0.03),
]


def make_forecasts(
    spark, rows: list[tuple], liquidity: dict[str, tuple[float, float]] | None = None
) -> DataFrame:
    """Build a forecast DataFrame. ``liquidity`` overrides the default (volume, close) of (1e6, 100) per symbol."""
    full_rows = [
        (date(2024, 1, day), *rest, *(liquidity or {}).get(rest[0], (1e6, 100.0)))
        for day, *rest in rows
    ]
    schema = f"trading_date date, symbol string, {double_columns_ddl('predicted_return', 'actual_return', 'volume', 'close')}"
    return create_local_df(spark, full_rows, schema).selectExpr(
        "*", "close * (1 + actual_return) AS target_close"
    )


def run(forecasts_df: DataFrame, *strategies: Strategy) -> TopKBacktest:
    return TopKBacktest(forecasts_df, "predicted_return", strategies)


def test_buys_top_k_forecasts_and_compounds_returns(spark):
    daily_df = run(make_forecasts(spark, TWO_DAY_FORECASTS), Strategy(top_k=2)).daily()
    actual_df = daily_df.select(
        "selected_symbols", "daily_return", "cumulative_return", "cumulative_return_net"
    )
    assert_rows(
        actual_df, [("AAA,BBB", 0.04, 0.04, 0.036), ("BBB,CCC", 0.04, 0.0816, 0.073296)]
    )


def test_liquidity_filters_apply_to_selection_and_benchmark(spark):
    forecasts_df = make_forecasts(
        spark,
        TWO_DAY_FORECASTS[:3],
        {"AAA": (100.0, 10.0), "BBB": (2e5, 4.0), "CCC": (1e5, 5.0)},
    )
    daily_df = run(
        forecasts_df, replace(ZERO_COST_STRATEGY, min_volume=100_000, min_close=5.0)
    ).daily()
    assert_rows(
        daily_df.select("selected_symbols", "benchmark_return"), [("CCC", 0.01)]
    )


def test_day_without_trades_has_no_cost_and_counts_in_metrics(spark):
    result = run(
        make_forecasts(spark, TWO_DAY_FORECASTS), Strategy(top_k=2, min_score=0.04)
    )
    assert_rows(
        result.daily().select("selected_symbols", "daily_return_net"),
        [("", 0.0), ("BBB", 0.046)],
    )
    assert_rows(
        result.metrics().select("backtest_days", "trade_days", "hit_rate"),
        [(2, 1, 50.0)],
    )


def test_parameter_sweep_is_sorted_and_matches_individual_runs(spark):
    forecasts_df = make_forecasts(
        spark, TWO_DAY_FORECASTS, {"AAA": (10.0, 50.0), "CCC": (500.0, 3.0)}
    )
    strategies = ZERO_COST_STRATEGY.grid(top_k=(1, 3), min_volume=(0, 100))
    sweep_metrics = (
        run(forecasts_df, *strategies, replace(ZERO_COST_STRATEGY, min_close=1e9))
        .metrics()
        .collect()
    )
    assert_rows(
        sweep_metrics,
        [run(forecasts_df, strategy).metrics().first() for strategy in strategies],
    )
    assert sweep_metrics == sorted(
        sweep_metrics, key=lambda row: -row.cumulative_return_net
    )


@pytest.mark.parametrize(
    "settings", [{"top_k": 0}, {"top_k": 1, "slippage_rate": -0.001}]
)
def test_rejects_invalid_strategy_settings(settings):
    with pytest.raises(ValueError, match="positive|negative"):
        Strategy(**settings)


def test_drawdown_uses_first_day_equity_as_initial_peak(spark):
    forecasts_df = make_forecasts(
        spark,
        [(1, "AAA", -0.5, -0.10), (2, "AAA", -0.5, 0.05), (3, "AAA", -0.5, -0.02)],
    )
    daily_df = backtest.backtest_top_n_holdings(forecasts_df, [10])
    assert column(daily_df, "drawdown", "trading_date") == pytest.approx([0, 0, -0.02])
    assert (
        backtest.compute_holding_metrics(daily_df.filter("trading_date = '2024-01-01'"))
        .first()
        .sharpe_ratio
        is None
    )


def test_trades_only_buy_signals(spark):
    score_rows = [
        ("AAA", 0.5, 0.05, 0.45, 90.0),
        ("BBB", 0.3, 0.3, 0.4, 105.0),
        ("CCC", 0.1, 0.2, 0.7, 110.0),
    ]
    scores_df = create_local_df(
        spark,
        score_rows,
        f"symbol string, {double_columns_ddl(*PROBABILITY_COLUMNS, 'target_close')}",
    )
    bar_exprs = ("DATE '2024-01-01' AS trading_date", "100D AS close", "1e6 AS volume")
    signals_df = with_signals(scores_df.selectExpr("*", *bar_exprs))
    assert column(
        build_buy_backtest(signals_df, ZERO_COST_STRATEGY).daily(), "selected_symbols"
    ) == ["CCC,BBB"]
    assert column(
        build_buy_backtest(signals_df, ZERO_COST_STRATEGY, min_margin=0.2).daily(),
        "selected_symbols",
    ) == ["CCC"]

    buys_df = signals_df.filter("adjusted_signal = 'BUY'")
    assert_rows(
        backtest.summarize_best_signal_backtest(
            backtest.backtest_best_buy_signal(buys_df), buys_df
        ),
        [(1, 1, 1.0, 0.1, 0.1, 0.0)],
    )
