"""DuckDB reference queries for the ``market`` jobs."""

from candlemill.plans.shared_sql import (
    DIMENSION_CTE,
    NON_POSITIVE_PRICE,
    OUTCOMES_CTE,
    OHLC_OUT_OF_RANGE,
    PRICES_CTE,
    SESSIONS_CTE,
    count_if,
    expand_template,
)

_WITH_LATEST = f"""WITH {SESSIONS_CTE}, {OUTCOMES_CTE},
latest AS (SELECT * FROM outcomes WHERE trading_date = (SELECT max(trading_date) FROM sessions))"""

_COMPARED_SYMBOLS = ("dskw00", "ltcl00", "mktx9")
_LAST_CLOSE_TEMPLATE = "last(close ORDER BY date, row_seq) FILTER (symbol = upper('#') AND close IS NOT NULL) AS close_#"
_DAY_VOLUME_TEMPLATE = (
    "sum(coalesce(volume, 0)) FILTER (symbol = upper('#')) AS volume_#"
)


def _leaderboard_sql(
    list_name: str, table: str, metric: str, order: str = "DESC", limit: int = 10
) -> str:
    return f"""SELECT '{list_name}' AS list_name, row_number() OVER (ORDER BY {metric} {order}, symbol)::INT AS rank, symbol,
        close, {metric} AS metric_value FROM {table} QUALIFY rank <= {limit}"""


MARKET_OVERVIEW = f"""WITH {SESSIONS_CTE}, {DIMENSION_CTE}
SELECT count(*) AS total_rows, count(DISTINCT symbol) AS total_symbols, min(trading_date) AS min_date,
    max(trading_date) AS max_date, {count_if(NON_POSITIVE_PRICE)} AS non_positive_prices,
    {count_if("volume < 0")} AS negative_volume, {count_if(OHLC_OUT_OF_RANGE)} AS invalid_ohlc,
    count(*) - count(DISTINCT (symbol, date)) AS duplicate_keys, (SELECT count(*) FROM sessions) AS feature_rows,
    (SELECT count(DISTINCT sector) FROM dimension) AS sector_count
FROM prices"""

MARKET_DAILY = f"""WITH {PRICES_CTE}
SELECT trading_date, sum(volume) AS total_volume, avg(close) AS avg_close FROM prices
GROUP BY trading_date ORDER BY trading_date DESC LIMIT 180"""

SECTOR_PERFORMANCE = f"""{_WITH_LATEST}, {DIMENSION_CTE}
SELECT sector, row_number() OVER (ORDER BY avg_return_5d DESC, sector)::INT AS rank, * EXCLUDE (sector) FROM (
    SELECT coalesce(sector, 'UNKNOWN') AS sector, trading_date, avg(return_5d) AS avg_return_5d, count(*) AS stock_count
    FROM latest LEFT JOIN dimension USING (symbol) WHERE return_5d IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 15"""

MARKET_LEADERS = f"""{_WITH_LATEST}, movers AS (SELECT * FROM latest WHERE return_5d IS NOT NULL), traded AS (
    SELECT symbol, sum(volume) AS volume, avg(close) AS close FROM prices
    WHERE trading_date = (SELECT max(trading_date) FROM prices) GROUP BY symbol
)
{_leaderboard_sql("gainers", "movers", "return_5d")} UNION ALL {_leaderboard_sql("losers", "movers", "return_5d", "ASC")}
UNION ALL {_leaderboard_sql("volume", "latest", "volume")}
UNION ALL {_leaderboard_sql("volatility", "latest", "volatility_20d", "DESC NULLS LAST, abs(return_5d) DESC NULLS LAST")}
UNION ALL {_leaderboard_sql("total_volume", "traded", "volume", "DESC NULLS LAST", 15)}"""

SYMBOL_PRICE_MATRIX = f"""WITH {PRICES_CTE}
SELECT trading_date, {expand_template(_LAST_CLOSE_TEMPLATE, _COMPARED_SYMBOLS)}, {expand_template(_DAY_VOLUME_TEMPLATE, _COMPARED_SYMBOLS)}
FROM prices WHERE symbol IN ({expand_template("upper('#')", _COMPARED_SYMBOLS)}) GROUP BY trading_date"""

DISTINCT_SYMBOLS_AND_DATES = f"""WITH {SESSIONS_CTE}
SELECT 'symbols' AS list_name, row_number() OVER (ORDER BY symbol) AS position, symbol AS choice
FROM sessions GROUP BY symbol
UNION ALL
SELECT 'dates', row_number() OVER (ORDER BY trading_date DESC) AS position, trading_date::VARCHAR
FROM sessions GROUP BY trading_date QUALIFY position <= 2000"""
