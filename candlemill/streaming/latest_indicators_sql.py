"""DuckDB reference query for ``stream_latest_indicators`` after all input is processed."""

from candlemill.plans.shared_sql import (
    OUTCOMES_CTE,
    SESSIONS_CTE,
    VALUE_COLUMNS_SQL,
    expand_template,
)
from candlemill.schemas import INDICATOR_COLUMNS

STREAM_LATEST_INDICATORS = f"""WITH {SESSIONS_CTE}, {OUTCOMES_CTE}
SELECT symbol, trading_date, {VALUE_COLUMNS_SQL}, {expand_template("#", INDICATOR_COLUMNS)} FROM outcomes
QUALIFY trading_date = max(trading_date) OVER (PARTITION BY symbol)"""
