"""DuckDB reference queries for the ``quality`` jobs."""

from candlemill.plans.shared_sql import (
    INVALID_OHLC,
    NON_POSITIVE_PRICE,
    count_if,
    expand_template,
    missing,
    number,
    normalize_symbol,
    time,
)
from candlemill.schemas import RAW_COLUMNS, VALUE_COLUMNS

_NULL_IF_MISSING_TEMPLATE = f"CASE WHEN NOT {missing('#')} THEN # END"

_CELL_QUERY_TEMPLATE = f"""SELECT ingest_seq, '#' AS column_name, time, symbol, # AS raw_value, {number("#")} AS cell_value
    FROM raw_bars"""
_CELL_CTES = f"""cells AS ({expand_template(_CELL_QUERY_TEMPLATE, VALUE_COLUMNS, " UNION ALL ")}), described AS (
    SELECT column_name, count(cell_value) AS value_count, avg(cell_value) AS mean, stddev_samp(cell_value) AS std,
        min(cell_value) AS min_value, quantile_cont(cell_value, 0.25) AS q1, quantile_cont(cell_value, 0.5) AS median,
        quantile_cont(cell_value, 0.75) AS q3, max(cell_value) AS max_value
    FROM cells RIGHT JOIN unnest({list(VALUE_COLUMNS)}) AS names(column_name) USING (column_name)
    GROUP BY column_name)"""

MISSING_VALUE_PROFILE = expand_template(
    f"""SELECT '#' AS column_name, {count_if(missing("#"))} AS missing_count,
        round_even(missing_count / nullif(count(*), 0), 6) AS missing_ratio FROM raw_bars""",
    RAW_COLUMNS,
    " UNION ALL ",
)

DUPLICATE_BAR_ROWS = f"""
SELECT ingest_seq, symbol, time, count(*) OVER (PARTITION BY {expand_template(_NULL_IF_MISSING_TEMPLATE, ("symbol", "time"))}) AS key_copies,
    count(*) OVER (PARTITION BY {expand_template(_NULL_IF_MISSING_TEMPLATE, RAW_COLUMNS)}) AS row_copies
FROM raw_bars QUALIFY key_copies > 1"""

INVALID_NUMERIC_CELLS = f"""WITH {_CELL_CTES}
SELECT * EXCLUDE (cell_value) FROM cells WHERE cell_value IS NULL AND NOT {missing("raw_value")}"""

BAR_RULE_VIOLATIONS = f"""
SELECT ingest_seq, symbol, time, {time("time")} IS NULL AS invalid_time, {NON_POSITIVE_PRICE} AS non_positive_price,
    {INVALID_OHLC} AS invalid_ohlc, coalesce(volume < 0, false) AS negative_volume,
    coalesce(abs(volume - round(volume)) > 1e-6, false) AS fractional_volume
FROM (SELECT ingest_seq, symbol, time, {expand_template(number("#") + " AS #", VALUE_COLUMNS)} FROM raw_bars)
WHERE invalid_time OR non_positive_price OR invalid_ohlc OR negative_volume OR fractional_volume"""

SYMBOL_AUDIT = f"""WITH known AS (SELECT {normalize_symbol()} AS symbol FROM trusted_bars WHERE symbol IS NOT NULL), counted AS (
    SELECT CASE WHEN NOT {missing("symbol")} THEN {normalize_symbol()} END AS symbol, count(*) AS row_count FROM raw_bars GROUP BY 1
)
SELECT *, NOT coalesce(regexp_full_match(symbol, '[A-Z0-9]+'), false) AS bad_format,
    coalesce(symbol IN ('???', '123', 'NULL', 'A@', 'ZZZZZZ'), false) AS junk_marker,
    EXISTS (FROM known) AND coalesce(symbol NOT IN (FROM known), true) AS not_trusted
FROM counted"""

NUMERIC_PROFILE = f"WITH {_CELL_CTES} SELECT * FROM described"

IQR_OUTLIERS = f"""WITH {_CELL_CTES}
SELECT ingest_seq, column_name, time, symbol, cell_value, q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence
FROM cells JOIN described USING (column_name) WHERE cell_value < lower_fence OR cell_value > upper_fence"""

IQR_OUTLIER_FENCES = f"""WITH {_CELL_CTES}
SELECT column_name, value_count, q1, median, q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence, coalesce(outside, 0) AS outlier_count
FROM described
    LEFT JOIN (SELECT column_name, count(*) AS outside FROM ({IQR_OUTLIERS}) GROUP BY 1) USING (column_name)"""

PROFILE_RAW_BARS = f"""
WITH duplicates AS ({DUPLICATE_BAR_ROWS}), violations AS ({BAR_RULE_VIOLATIONS}), audit AS ({SYMBOL_AUDIT})
SELECT count(*) AS total_rows, {count_if(expand_template(missing("#"), RAW_COLUMNS, " OR "))} AS rows_with_missing,
    (SELECT count(*) FROM duplicates WHERE row_copies > 1) AS duplicate_full_rows,
    (SELECT count(*) FROM duplicates) AS duplicate_key_rows,
    (SELECT count(*) FROM violations WHERE invalid_time) AS invalid_times,
    min({time("time")}) AS first_time, max({time("time")}) AS last_time,
    (SELECT coalesce(sum(row_count), 0)::BIGINT FROM audit WHERE bad_format OR junk_marker OR not_trusted)
        AS invalid_symbols,
    (SELECT count(audit.symbol) FROM audit) AS unique_symbols,
    (SELECT count(*) FROM ({INVALID_NUMERIC_CELLS})) AS invalid_numbers,
    (SELECT count(*) FROM violations WHERE non_positive_price) AS non_positive_prices,
    {expand_template("(SELECT count(*) FROM violations WHERE #) AS #", ("invalid_ohlc", "negative_volume", "fractional_volume"))}
FROM raw_bars"""
