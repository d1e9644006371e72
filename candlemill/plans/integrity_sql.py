"""DuckDB reference query for the ``integrity`` job."""

from candlemill.plans.features_sql import BUILD_FEATURE_TABLE
from candlemill.plans.loads_sql import LOAD_PRICE_TABLE, LOAD_SYMBOL_DIMENSION
from candlemill.plans.outperformance_sql import PUBLISH_OUTPERFORMANCE_SCORES
from candlemill.plans.price_forecasts_sql import PRICE_FORECAST_MART
from candlemill.plans.return_forecasts_sql import RETURN_FORECAST_MART
from candlemill.plans.risk_sql import RISK_ALERT_MART
from candlemill.plans.signals_sql import TRADING_SIGNAL_MART

_REFERENCING_TABLES = {
    "prices": LOAD_PRICE_TABLE,
    "features": BUILD_FEATURE_TABLE,
    "price_forecasts": PRICE_FORECAST_MART,
    "return_forecasts": RETURN_FORECAST_MART,
    "trading_signals": TRADING_SIGNAL_MART,
    "outperformance": PUBLISH_OUTPERFORMANCE_SCORES,
    "risk_alerts": RISK_ALERT_MART,
}

WAREHOUSE_INTEGRITY = f"WITH listed AS ({LOAD_SYMBOL_DIMENSION}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS total_rows, count(*) FILTER (is_orphan) AS orphan_rows,
        count(DISTINCT symbol) AS total_symbols, count(DISTINCT symbol) FILTER (is_orphan) AS orphan_symbols,
        orphan_rows / nullif(total_rows, 0) AS orphan_ratio
    FROM (SELECT symbol, symbol NOT IN (SELECT symbol FROM listed) AS is_orphan FROM ({query}))"""
    for name, query in _REFERENCING_TABLES.items()
)
