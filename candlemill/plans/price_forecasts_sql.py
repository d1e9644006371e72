"""DuckDB reference queries for the ``price_forecasts`` jobs."""

from candlemill.plans.shared_sql import SELECT_DAILY_BACKTEST, backtest

_WITH_SETTLED = """WITH settled AS (
    SELECT *, predicted_close / close - 1 AS predicted_return, target_close / close - 1 AS actual_return,
        predicted_close - target_close AS price_error, (predicted_close > close) = (target_close > close) AS agrees
    FROM forecast_scores WHERE target_close IS NOT NULL AND predicted_close IS NOT NULL)"""

_SINGLE_BACKTEST_CTES = backtest(
    "settled",
    "predicted_return",
    "true",
    top_k=[10],
    min_volume=[100000],
    min_close=[5],
    min_score=[0.004],
)
_BACKTEST_SWEEP_CTES = backtest(
    "settled",
    "predicted_return",
    "true",
    top_k=[5, 10, 20],
    min_volume=[50000, 100000, 200000],
    min_close=[5, 10],
    min_score=[0, 0.004, 0.01, 0.02],
)

_METRICS_QUERY = """SELECT count(*) AS row_count, avg(abs(price_error)) AS mae, sqrt(avg(price_error ^ 2)) AS rmse,
    avg(100 * abs(price_error) / target_close) AS mape,
    1 - avg(price_error ^ 2) / nullif(var_pop(target_close), 0) AS r2,
    avg(abs(predicted_return - actual_return)) AS return_mae,
    sqrt(avg((predicted_return - actual_return) ^ 2)) AS return_rmse, 100 * avg(agrees::DOUBLE) AS directional_accuracy,
    avg(abs(close - target_close)) AS baseline_mae, sqrt(avg((close - target_close) ^ 2)) AS baseline_rmse,
    avg(100 * abs(close - target_close) / target_close) AS baseline_mape,
    avg(abs(actual_return)) AS baseline_return_mae, sqrt(avg(actual_return ^ 2)) AS baseline_return_rmse
FROM settled"""

PRICE_METRICS = f"{_WITH_SETTLED} {_METRICS_QUERY}"

PRICE_FORECAST_MART = f"""{_WITH_SETTLED}
SELECT trading_date AS prediction_date, target_date, symbol, target_close AS real_close, predicted_close,
    actual_return, predicted_return, agrees::INT AS direction_correct, price_error,
    100 * abs(price_error) / target_close AS error_pct, greatest(0, 100 - error_pct) AS accuracy_pct
FROM settled"""

PRICE_ACCURACY_MART = f"""
SELECT target_date AS date, symbol, real_close, predicted_close, price_error, error_pct, accuracy_pct
FROM ({PRICE_FORECAST_MART})"""

TOP_EXPECTED_RETURN = f"""{_WITH_SETTLED}
SELECT trading_date AS prediction_date,
    row_number() OVER (PARTITION BY trading_date ORDER BY predicted_return DESC, symbol)::INT AS rank, symbol,
    target_date, predicted_close, predicted_return, actual_return
FROM settled QUALIFY rank <= 10"""

FORECAST_DAY_SUMMARY = """
SELECT trading_date AS prediction_date, count(*) AS num_symbols, avg(predicted_close) AS avg_predicted_close,
    median(predicted_close) AS median_predicted_close,
    CASE WHEN count(DISTINCT target_date) = 1 THEN min(target_date)::VARCHAR ELSE 'Multiple' END AS target_date
FROM forecast_scores WHERE predicted_close IS NOT NULL GROUP BY trading_date"""

BACKTEST_TOP_K = f"{_WITH_SETTLED}, {_SINGLE_BACKTEST_CTES} {SELECT_DAILY_BACKTEST}"

BACKTEST_TOP_K_SWEEP = f"{_WITH_SETTLED}, {_BACKTEST_SWEEP_CTES} SELECT * FROM sweep"

PRICE_METRICS_MART = f"""{_WITH_SETTLED}, {_SINGLE_BACKTEST_CTES}, tested AS (SELECT * EXCLUDE (row_count) FROM ({_METRICS_QUERY})),
traded AS (
    SELECT COLUMNS(*)::DOUBLE FROM (
        SELECT *, 0.001 AS transaction_cost_rate, 0.001 AS slippage_rate, 0.004 AS round_trip_cost_rate FROM sweep)
)
SELECT 'test' AS metric_group, * FROM tested UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))
UNION ALL
SELECT 'backtest', * FROM traded UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (COLUMNS(*)))"""

FORECAST_INSIGHTS = f"""{_WITH_SETTLED}, {_SINGLE_BACKTEST_CTES}
SELECT row_number() OVER (ORDER BY predicted_return DESC, symbol)::INT AS insight_no, trading_date AS insight_date,
    symbol, 'expected_return_5d' AS metric_name, predicted_return AS metric_value,
    CASE WHEN predicted_return >= 0.02 THEN 'success' ELSE 'info' END AS severity,
    printf('%s is forecast to move %+.2f%% over five sessions.', symbol, 100 * predicted_return) AS message
FROM settled WHERE trading_date = (SELECT max(trading_date) FROM settled) QUALIFY insight_no <= 10
UNION ALL
SELECT 0, (SELECT max(trading_date) FROM settled), NULL, 'backtest_outperformance',
    cumulative_return - benchmark_cumulative_return AS gap, CASE WHEN gap < 0 THEN 'warning' ELSE 'success' END,
    printf('Before costs, the backtest ends %+.2f%% against the market.', 100 * gap)
FROM sweep"""
