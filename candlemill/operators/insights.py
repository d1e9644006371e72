"""Daily insights for dashboards and alerts, each with a metric value, a severity and a message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from candlemill.functions.formulas import to_aliased_columns, rows_of, to_sql_literals
from candlemill.operators.frames import union_all
from candlemill.operators.ranking import filter_latest_date, get_top_n_rows

STRONG_EXPECTED_RETURN = 0.02


def build_forecast_insights(
    forecasts: DataFrame, backtest_days: DataFrame, top_n: int = 10
) -> DataFrame:
    """Build insights 1 to ``top_n`` from the latest day's top forecasts, and 0 from the backtest's excess return."""
    forecast_insight = _insight_exprs(
        "expected_return_5d",
        value="predicted_return",
        severity=f"if(predicted_return >= {STRONG_EXPECTED_RETURN}, 'success', 'info')",
        message=(
            "%s is forecast to move %+.2f%% over five sessions.",
            "symbol",
            "100 * predicted_return",
        ),
        symbol="symbol",
    )
    excess_return = "(cumulative_return - benchmark_cumulative_return)"
    backtest_insight = _insight_exprs(
        "backtest_outperformance",
        value=excess_return,
        severity=f"if({excess_return} < 0, 'warning', 'success')",
        message=(
            "Before costs, the backtest ends %+.2f%% against the market.",
            f"100 * {excess_return}",
        ),
    )
    top_forecasts = get_top_n_rows(
        filter_latest_date(forecasts, "trading_date"),
        [desc("predicted_return"), "symbol"],
        top_n,
        "insight_no",
    )
    insights = union_all(
        [
            top_forecasts.select("insight_no", *to_aliased_columns(forecast_insight)),
            _get_latest_day_row(backtest_days).select(
                *to_aliased_columns({"insight_no": "0", **backtest_insight})
            ),
        ]
    )
    return insights.select("insight_no", _latest_date(forecasts), *forecast_insight)


def build_signal_insights(
    signals: DataFrame, signal_metrics: DataFrame, backtest_days: DataFrame
) -> DataFrame:
    """Build insights for the latest day's gated counts and top candidates, ungated accuracy and net backtest return."""
    buys, sells, holds = (
        f"count_if(adjusted_signal = '{name}')" for name in ("BUY", "SELL", "HOLD")
    )
    count_insight = _insight_exprs(
        "adjusted_buy_count",
        value=buys,
        severity=f"if({buys} > 0, 'success', 'info')",
        message=(
            "After the confidence gate there are %d BUY, %d SELL and %d HOLD signals.",
            buys,
            sells,
            holds,
        ),
    )

    def build_top_candidate(side: str, severity: str) -> dict[str, str]:
        probability = f"{side.lower()}_probability"
        symbol = f"min_by(symbol, struct(-{probability}, symbol))"
        max_probability = f"max({probability})"
        message = (
            f"%s is the likeliest {side}, at %.1f%%.",
            symbol,
            f"100 * {max_probability}",
        )
        return _insight_exprs(
            probability, max_probability, to_sql_literals(severity), message, symbol
        )

    accuracy_insight = _insight_exprs(
        "accuracy",
        "accuracy",
        "'info'",
        ("%.2f%% of the ungated signals were right.", "accuracy"),
    )
    net_return = "cumulative_return_net"
    backtest_insight = _insight_exprs(
        net_return,
        net_return,
        "'success'",
        ("The BUY backtest ends %+.2f%% after costs.", f"100 * {net_return}"),
    )
    daily_insights = rows_of(
        [
            count_insight,
            build_top_candidate("BUY", "success"),
            build_top_candidate("SELL", "warning"),
        ]
    )
    insights = union_all(
        [
            filter_latest_date(signals, "trading_date")
            .groupBy("trading_date")
            .agg(daily_insights),
            signal_metrics.filter("signal_kind = 'raw'").select(
                *to_aliased_columns(accuracy_insight)
            ),
            _get_latest_day_row(backtest_days).select(
                *to_aliased_columns(backtest_insight)
            ),
        ]
    )
    return insights.select(
        "metric_name",
        _latest_date(signals),
        "symbol",
        "metric_value",
        "severity",
        "message",
    )


def _insight_exprs(
    name: str, value: str, severity: str, message: tuple[str, ...], symbol: str = "NULL"
) -> dict[str, str]:
    """Build the SQL expressions for one insight. ``message`` is a format string followed by its SQL arguments."""
    template, *format_args = message
    return {
        "symbol": f"string({symbol})",
        "metric_name": to_sql_literals(name),
        "metric_value": f"double({value})",
        "severity": severity,
        "message": f"format_string({to_sql_literals(template)}, {', '.join(format_args)})",
    }


def _get_latest_day_row(df: DataFrame) -> DataFrame:
    return df.orderBy(desc("trading_date")).limit(1)


def _latest_date(df: DataFrame) -> Column:
    return df.agg(F.max("trading_date")).scalar().alias("insight_date")
