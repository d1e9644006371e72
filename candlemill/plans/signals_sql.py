"""DuckDB SQL equivalents of the ``signals`` jobs."""

from candlemill.plans.shared_sql import (
    SELECT_DAILY_BACKTEST,
    DIMENSION_CTE,
    backtest,
    count_if,
    expand_template,
    build_profile_query,
    share,
)

_WITH_SIGNALS = """WITH signals AS (
    SELECT *, greatest(sell_probability, hold_probability, buy_probability) AS signal_confidence,
        CASE signal_confidence WHEN sell_probability THEN 'SELL' WHEN hold_probability THEN 'HOLD'
            ELSE 'BUY' END AS predicted_signal,
        CASE WHEN sell_probability >= 0.6 THEN 'SELL' WHEN buy_probability >= 0.6 THEN 'BUY'
            ELSE 'HOLD' END AS adjusted_signal,
        buy_probability - sell_probability AS buy_sell_margin, target_close / close - 1 AS target_return,
        CASE WHEN target_return <= -0.025 THEN 'SELL' WHEN target_return >= 0.025 THEN 'BUY'
            WHEN target_return IS NOT NULL THEN 'HOLD' END AS target_signal,
        predicted_signal = target_signal AS is_correct
    FROM signal_scores
), latest AS (SELECT * FROM signals WHERE trading_date = (SELECT max(trading_date) FROM signals)),
classes(class_name, class_no) AS (VALUES ('SELL', 0), ('HOLD', 1), ('BUY', 2))"""

# Requires preceding ``kinds`` and ``calls`` CTEs. ``calls`` holds each labeled row's ``signal`` per signal kind.
_PER_CLASS_CTE = f"""counted AS (
    SELECT signal_kind, class_name, class_no, count(signal) AS total,
        {count_if("target_signal = class_name")} AS support, {count_if("signal = class_name")} AS fired_count,
        {count_if("signal = class_name AND target_signal = class_name")} AS hits
    FROM (FROM kinds, classes) LEFT JOIN calls USING (signal_kind) GROUP BY ALL
), per_class AS (
    SELECT *, {share("support", "total")} AS support_share, {share("fired_count", "total")} AS fired_share,
        {share("hits", "fired_count")} AS class_precision, {share("hits", "support")} AS class_recall,
        {share("2 * class_precision * class_recall", "class_precision + class_recall")} AS class_f1
    FROM counted)"""

_WITH_CLASS_METRICS = f"""{_WITH_SIGNALS}, kinds(signal_kind) AS (VALUES ('raw'), ('gated')), calls AS (
    SELECT signal_kind, target_signal,
        CASE signal_kind WHEN 'raw' THEN predicted_signal ELSE adjusted_signal END AS signal
    FROM signals, kinds WHERE target_signal IS NOT NULL
), {_PER_CLASS_CTE}"""

_CLASS_METRIC_COLUMNS = ("class_precision", "class_recall", "class_f1")
_TOTALS = "sum(support)::BIGINT, sum(fired_count)::BIGINT, sum(support_share), sum(fired_share)"

_IS_BUY = "buy_probability > greatest(sell_probability, hold_probability)"
_DEFAULT_BACKTEST_CTE = backtest(
    "signals",
    "buy_probability",
    _IS_BUY,
    top_k=[5],
    min_volume=[100000],
    min_close=[10],
    min_score=[0.35],
)
_SWEEP_BACKTEST_CTE = backtest(
    "signals",
    "buy_probability",
    _IS_BUY,
    top_k=[5, 10, 20],
    min_volume=[50000, 100000, 200000],
    min_close=[5, 10],
    min_score=[0.35, 0.45, 0.55, 0.6, 0.65],
)


def _build_watchlist_query(
    list_name: str, side: str, source: str, score_column: str, limit: int
) -> str:
    return f"""SELECT '{list_name}' AS list_name,
        row_number() OVER (ORDER BY {score_column} DESC, symbol, trading_date)::INT AS rank, trading_date, symbol,
        CASE WHEN {side}_probability >= 0.6 THEN upper('{side}') ELSE 'WATCH' END AS status, close, volume,
        buy_probability, sell_probability, buy_sell_margin
    FROM {source} QUALIFY rank <= {limit}"""


def _build_top_candidate_query(side: str, severity: str) -> str:
    return f"""(SELECT '{side}_probability', symbol, {side}_probability, '{severity}',
        printf('%s is the likeliest {side.upper()}, at %.1f%%.', symbol, 100 * {side}_probability)
    FROM latest ORDER BY {side}_probability DESC, symbol LIMIT 1)"""


SIGNAL_METRICS = f"""{_WITH_CLASS_METRICS}
SELECT signal_kind, 100 * sum(hits) / sum(support) AS accuracy, avg(class_precision) AS macro_precision,
    avg(class_recall) AS macro_recall, avg(class_f1) AS macro_f1,
    100 * max(class_precision) FILTER (class_name = 'BUY') AS buy_precision,
    100 * max(class_precision) FILTER (class_name = 'SELL') AS sell_precision,
    first(class_name ORDER BY support DESC, class_no) AS baseline_label, 100 * max(support_share) AS baseline_accuracy
FROM per_class WHERE total > 0 GROUP BY signal_kind"""

SIGNAL_CONFUSION_MATRIX = f"""{_WITH_CLASS_METRICS}, grid AS (
    SELECT signal_kind, per_class.class_name AS target_signal, classes.class_name AS signal, support
    FROM per_class, classes
)
SELECT signal_kind, target_signal AS actual_signal, signal AS predicted_signal, count(calls.signal) AS row_count,
    {share("row_count", "support")} AS row_share
FROM grid LEFT JOIN calls USING (signal_kind, target_signal, signal) GROUP BY 1, 2, 3, support"""

SIGNAL_CLASS_REPORT = f"""{_WITH_CLASS_METRICS}
SELECT signal_kind, class_name, support, fired_count, support_share, fired_share, {expand_template("#", _CLASS_METRIC_COLUMNS)} FROM per_class
UNION ALL SELECT signal_kind, 'macro', {_TOTALS}, {expand_template("avg(#)", _CLASS_METRIC_COLUMNS)} FROM per_class GROUP BY signal_kind
UNION ALL SELECT signal_kind, 'weighted', {_TOTALS}, {expand_template("sum(# * support_share)", _CLASS_METRIC_COLUMNS)}
FROM per_class GROUP BY signal_kind"""

SIGNAL_THRESHOLD_SWEEP = f"""{_WITH_SIGNALS}, kinds AS (SELECT range::INT AS signal_kind FROM range(50, 76)), calls AS (
    SELECT signal_kind, target_signal,
        CASE WHEN sell_probability >= greatest(signal_kind / 100, signal_confidence) THEN 'SELL'
            WHEN buy_probability >= greatest(signal_kind / 100, signal_confidence) THEN 'BUY' ELSE 'HOLD' END AS signal
    FROM signals, kinds WHERE target_signal IS NOT NULL AND year(trading_date) = 2024
), {_PER_CLASS_CTE}
SELECT signal_kind AS threshold_pct, sum(fired_count) FILTER (class_name <> 'HOLD')::BIGINT AS signal_count,
    avg(class_f1) AS macro_f1, row_number() OVER (ORDER BY round(avg(class_f1), 14) DESC, signal_kind) = 1 AS is_best
FROM per_class GROUP BY signal_kind"""

TRADING_SIGNAL_MART = f"""{_WITH_SIGNALS}, {DIMENSION_CTE}
SELECT trading_date, symbol, target_date, close, volume, sell_probability, hold_probability, buy_probability,
    predicted_signal, adjusted_signal, signal_confidence, buy_sell_margin, target_return, target_signal, is_correct,
    encode_sector, sector
FROM signals LEFT JOIN dimension USING (symbol)"""

SIGNAL_SECTOR_SUMMARY = f"""
SELECT trading_date, sector, encode_sector,
    {expand_template(count_if("adjusted_signal = upper('#')") + " AS #_count", ("sell", "hold", "buy"))}, count(*) AS total_symbols
FROM ({TRADING_SIGNAL_MART}) GROUP BY ALL"""

SIGNAL_ACCURACY_MART = f"""{_WITH_SIGNALS}
SELECT target_date AS date, symbol, target_signal AS real_signal, predicted_signal, is_correct
FROM signals WHERE target_signal IS NOT NULL"""

BACKTEST_SIGNALS = f"{_WITH_SIGNALS}, {_DEFAULT_BACKTEST_CTE} {SELECT_DAILY_BACKTEST}"

BACKTEST_SIGNALS_SWEEP = f"{_WITH_SIGNALS}, {_SWEEP_BACKTEST_CTE} SELECT * FROM sweep"

BACKTEST_BEST_BUY = f"""{_WITH_SIGNALS}
SELECT *, product(1 + strategy_return) OVER (ORDER BY trading_date) - 1 AS cumulative_return FROM (
    SELECT trading_date, symbol, buy_sell_margin AS score, target_return AS strategy_return
    FROM signals WHERE target_close IS NOT NULL AND buy_probability >= 0.6
    QUALIFY row_number() OVER (PARTITION BY trading_date ORDER BY score DESC, symbol) = 1)"""

SIGNAL_WATCHLIST = f"""{_WITH_SIGNALS}
{_build_watchlist_query("latest_buy", "buy", "latest WHERE buy_probability >= sell_probability", "buy_probability", 10)}
UNION ALL {_build_watchlist_query("latest_sell", "sell", "latest WHERE buy_sell_margin <= 0", "sell_probability", 10)}
UNION ALL {_build_watchlist_query("strongest_buy", "buy", "signals WHERE buy_probability >= 0.6", "buy_sell_margin", 1)}
UNION ALL {_build_watchlist_query("strongest_sell", "sell", "signals WHERE sell_probability >= 0.6", "sell_probability", 1)}"""

SIGNAL_INSIGHTS = f"""{_WITH_SIGNALS}, {_DEFAULT_BACKTEST_CTE}, gated AS (
    SELECT {expand_template(count_if("adjusted_signal = upper('#')") + " AS #s", ("buy", "sell", "hold"))}
    FROM latest GROUP BY trading_date
), findings(metric_name, symbol, metric_value, severity, message) AS (
    SELECT 'adjusted_buy_count', NULL, buys::DOUBLE, CASE WHEN buys > 0 THEN 'success' ELSE 'info' END,
        printf('After the confidence gate there are %d BUY, %d SELL and %d HOLD signals.', buys, sells, holds)
    FROM gated
    UNION ALL {_build_top_candidate_query("buy", "success")} UNION ALL {_build_top_candidate_query("sell", "warning")}
    UNION ALL SELECT 'accuracy', NULL, 100 * avg(is_correct::DOUBLE) AS accuracy, 'info',
        printf('%.2f%% of the ungated signals were right.', accuracy) FROM signals HAVING count(is_correct) > 0
    UNION ALL SELECT 'cumulative_return_net', NULL, cumulative_return_net, 'success',
        printf('The BUY backtest ends %+.2f%% after costs.', 100 * cumulative_return_net) FROM sweep
)
SELECT metric_name, (SELECT max(trading_date) FROM signals) AS insight_date, * EXCLUDE (metric_name) FROM findings"""

_PROFILE_QUERY = build_profile_query(
    "signals",
    labels=("adjusted_signal", "predicted_signal", "target_signal"),
    dates=("trading_date", "target_date"),
    numbers=(
        "target_return",
        "signal_confidence",
        "buy_probability",
        "sell_probability",
        "close",
        "volume",
    ),
)

SIGNAL_MART_PROFILE = f"{_WITH_SIGNALS} {_PROFILE_QUERY}"
