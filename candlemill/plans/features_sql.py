"""DuckDB reference queries for the ``features`` jobs."""

from candlemill.plans.shared_sql import (
    DIMENSION_CTE,
    OUTCOMES_CTE,
    SESSIONS_CTE,
    expand_template,
)
from candlemill.schemas import FEATURE_TABLE_SCHEMA

FEATURE_ROWS = f"SELECT {expand_template('#', FEATURE_TABLE_SCHEMA)} FROM outcomes LEFT JOIN dimension USING (symbol)"

BUILD_FEATURE_TABLE = (
    f"WITH {SESSIONS_CTE}, {OUTCOMES_CTE}, {DIMENSION_CTE} {FEATURE_ROWS}"
)

LATEST_FEATURE_ROWS = f"""
SELECT * FROM ({BUILD_FEATURE_TABLE} QUALIFY trading_date = max(trading_date) OVER (PARTITION BY symbol))
WHERE {expand_template("# IS NOT NULL", FEATURE_TABLE_SCHEMA, " AND ")}"""

FEATURE_LOOKUP = f"""WITH {SESSIONS_CTE}, {OUTCOMES_CTE}
SELECT trading_date, symbol, close, volume, return_5d, ma_20, ma_50, volatility_20d, drawdown_20d FROM outcomes
WHERE symbol = 'DSKW00' AND trading_date BETWEEN '2023-01-03' AND '2025-06-30' ORDER BY trading_date DESC LIMIT 500"""
