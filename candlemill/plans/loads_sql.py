"""DuckDB reference queries for the ``loads`` jobs."""

from candlemill.plans.shared_sql import DIMENSION_CTE, PRICES_CTE, VALUE_COLUMNS_SQL

LOAD_PRICE_TABLE = (
    f"WITH {PRICES_CTE} SELECT symbol, date, {VALUE_COLUMNS_SQL} FROM prices"
)

LOAD_SYMBOL_DIMENSION = f"WITH {DIMENSION_CTE} SELECT * FROM dimension"

SECTOR_CODE_MAPPING = f"WITH {DIMENSION_CTE} SELECT * FROM codes"

SAMPLE_SYMBOL_UNIVERSE = f"""WITH {DIMENSION_CTE}
SELECT row_number() OVER (ORDER BY symbol)::INT AS position, symbol, company_name, sector, listed_date
FROM (FROM dimension ORDER BY md5('42:' || symbol) LIMIT 500)"""
