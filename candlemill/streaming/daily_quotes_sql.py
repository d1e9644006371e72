"""DuckDB reference query for ``stream_daily_quotes`` after all input is processed."""

from candlemill.plans.ingest_sql import QUOTE_CTES

STREAM_DAILY_QUOTES = f"""WITH {QUOTE_CTES}
SELECT symbol, date, fetched_at, open, high, low, volume, close,
    count(*) OVER (PARTITION BY symbol, date) AS quote_count
FROM quotes
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, payload_id DESC, item_index DESC) = 1"""
