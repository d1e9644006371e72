"""DuckDB reference queries for the ``return_forecasts`` jobs."""

from candlemill.plans.shared_sql import DIMENSION_CTE, share

_WITH_SETTLED = """WITH settled AS (
    SELECT *, target_close / close - 1 AS actual_return, predicted_return_5d AS predicted_return,
        actual_return - predicted_return AS prediction_error, abs(prediction_error) AS abs_error
    FROM forecast_scores WHERE target_close IS NOT NULL AND predicted_return_5d IS NOT NULL)"""

_WITH_CURVES = f"""{_WITH_SETTLED}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trading_date ORDER BY predicted_return DESC, symbol) AS rank FROM settled
), days AS (
    SELECT top_n, trading_date, count(*) AS selected_count, avg(predicted_return) AS avg_predicted_return,
        avg(actual_return) AS avg_actual_return, avg((actual_return > 0)::DOUBLE) AS win_rate
    FROM ranked JOIN unnest([5, 10, 20]) AS sizes(top_n) ON rank <= top_n GROUP BY ALL
), grown AS (
    SELECT *, product(1 + avg_actual_return) OVER (PARTITION BY top_n ORDER BY trading_date) AS equity FROM days
), curves AS (
    SELECT * EXCLUDE (equity), equity - 1 AS cumulative_return,
        equity / max(equity) OVER (PARTITION BY top_n ORDER BY trading_date) - 1 AS drawdown
    FROM grown)"""


def _top_ten_sql(list_name: str, order_by: str) -> str:
    return f"""SELECT '{list_name}' AS list_name, row_number() OVER (ORDER BY {order_by}, symbol, trading_date)::INT AS rank,
        symbol, trading_date, predicted_return, actual_return, abs_error FROM settled QUALIFY rank <= 10"""


RETURN_METRICS = f"""{_WITH_SETTLED}
SELECT count(*) AS row_count, avg(abs_error) AS mae, sqrt(avg(abs_error ^ 2)) AS rmse, max(abs_error) AS max_abs_error,
    1 - avg(abs_error ^ 2) / nullif(var_pop(actual_return), 0) AS r2,
    avg(abs_error / nullif(abs(actual_return), 0)) AS mape,
    100 * avg((sign(actual_return) = sign(predicted_return))::DOUBLE) AS sign_accuracy,
    avg(abs(actual_return)) AS baseline_mae, sqrt(avg(actual_return ^ 2)) AS baseline_rmse,
    avg(predicted_return) AS avg_predicted, min(predicted_return) AS min_predicted,
    max(predicted_return) AS max_predicted, avg((predicted_return > 0)::DOUBLE) AS positive_ratio
FROM settled"""

RETURN_HISTOGRAM = """
SELECT bin_no, lower_bound::DOUBLE AS lower_bound, upper_bound::DOUBLE AS upper_bound,
    count(predicted_return_5d) AS row_count
FROM (VALUES (1, NULL, -0.05), (2, -0.05, -0.03), (3, -0.03, -0.01), (4, -0.01, 0.01), (5, 0.01, 0.03),
        (6, 0.03, 0.05), (7, 0.05, NULL)) AS bins(bin_no, lower_bound, upper_bound)
    LEFT JOIN forecast_scores ON predicted_return_5d > coalesce(lower_bound::DOUBLE, '-inf')
        AND predicted_return_5d <= coalesce(upper_bound::DOUBLE, 'inf')
GROUP BY ALL"""

RETURN_FORECAST_MART = f"""{_WITH_SETTLED}, {DIMENSION_CTE}
SELECT symbol, trading_date, close, volume, encode_sector, actual_return, predicted_return, prediction_error, abs_error,
    CASE WHEN predicted_return >= 0.03 THEN 'STRONG_BUY' WHEN predicted_return >= 0.01 THEN 'BUY'
        WHEN predicted_return > -0.01 THEN 'HOLD' WHEN predicted_return > -0.03 THEN 'SELL'
        ELSE 'STRONG_SELL' END AS signal
FROM settled LEFT JOIN dimension USING (symbol)"""

EXTREME_PREDICTIONS = f"""{_WITH_SETTLED} {_top_ten_sql("best", "predicted_return DESC")}
UNION ALL {_top_ten_sql("worst", "predicted_return")} UNION ALL {_top_ten_sql("largest_error", "abs_error DESC")}"""

BACKTEST_TOP_N = f"{_WITH_CURVES} SELECT * EXCLUDE (top_n) FROM curves WHERE top_n = 10"

BACKTEST_TOP_N_SWEEP = f"""{_WITH_CURVES}
SELECT top_n, avg(avg_actual_return) AS avg_return, avg((avg_actual_return > 0)::DOUBLE) AS win_rate,
    min(drawdown) AS max_drawdown,
    CASE WHEN count(*) > 1 THEN {share("avg_return", "stddev_samp(avg_actual_return)")} END AS sharpe_ratio
FROM curves GROUP BY top_n"""

COMPARE_FORECAST_MODELS = f"""WITH paired AS (
    SELECT trading_date, symbol, target_close / close - 1 AS actual, unnest(['price', 'return']) AS model_name,
        unnest([predicted_close / close - 1, predicted_return_5d]) AS predicted
    FROM forecast_scores WHERE target_close + predicted_close + predicted_return_5d IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, trading_date ORDER BY predicted DESC, symbol) AS pick_no,
        row_number() OVER (PARTITION BY model_name, trading_date ORDER BY actual DESC, symbol) AS winner_no
    FROM paired
), ranked AS (
    SELECT *, avg(pick_no) OVER (PARTITION BY model_name, trading_date, predicted) AS predicted_rank,
        avg(winner_no) OVER (PARTITION BY model_name, trading_date, actual) AS actual_rank
    FROM placed
), days AS (
    SELECT model_name, trading_date, count(*) AS day_rows, sum(abs(actual - predicted)) AS errors,
        count(*) FILTER (sign(actual) = sign(predicted)) AS agreeing,
        CASE WHEN min(predicted) < max(predicted) AND min(actual) < max(actual)
            THEN corr(predicted_rank, actual_rank) END AS ic,
        avg((winner_no <= 10)::DOUBLE) FILTER (pick_no <= 10) AS hits, avg(actual) FILTER (pick_no <= 10) AS earned
    FROM ranked GROUP BY model_name, trading_date
), grown AS (
    SELECT *, product(1 + earned) OVER (PARTITION BY model_name ORDER BY trading_date) AS equity FROM days
), curves AS (
    SELECT *, equity / max(equity) OVER (PARTITION BY model_name ORDER BY trading_date) - 1 AS drawdown FROM grown
)
SELECT model_name, sum(day_rows)::BIGINT AS row_count, sum(errors) / row_count AS mae,
    100 * sum(agreeing) / row_count AS sign_accuracy, count(ic) AS ic_days, avg(ic) AS rank_ic,
    avg(hits) AS precision_at_10, arg_max(equity, trading_date) - 1 AS cumulative_return, min(drawdown) AS max_drawdown,
    CASE WHEN count(*) > 1 THEN {share("avg(earned)", "stddev_samp(earned)")} END AS sharpe_ratio
FROM curves GROUP BY model_name"""
