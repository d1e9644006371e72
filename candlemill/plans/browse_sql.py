"""DuckDB reference queries for the ``browse`` jobs on the price table."""

from candlemill.plans.loads_sql import LOAD_PRICE_TABLE
from candlemill.plans.shared_sql import PRICES_CTE, build_profile_query
from candlemill.schemas import VALUE_COLUMNS

TABLE_ROWS = LOAD_PRICE_TABLE

TABLE_EXTENT = f"""WITH {PRICES_CTE}
SELECT count(*) AS total_rows, count(DISTINCT symbol) AS total_symbols, min(trading_date) AS first_date,
    max(trading_date) AS last_date
FROM prices"""

TABLE_PROFILE = f"WITH {PRICES_CTE} {build_profile_query('prices', labels=['symbol'], dates=['date'], numbers=VALUE_COLUMNS)}"

EXPORT_TABLE = LOAD_PRICE_TABLE
