"""DuckDB reference queries for the ``cleaning`` jobs."""

from candlemill.plans.shared_sql import (
    VALUES_NOT_NULL,
    INVALID_OHLC,
    NON_POSITIVE_PRICE,
    VALUE_COLUMNS_SQL,
    count_if,
    expand_template,
    number,
    normalize_symbol,
    time,
)
from candlemill.schemas import PRICE_COLUMNS, VALUE_COLUMNS

_SYMBOL_EXPR = f"CASE WHEN {normalize_symbol()} NOT IN ('', 'NAN', 'NONE') THEN {normalize_symbol()} END"
_JUNK_SYMBOLS = "('???', '123', 'NULL', 'A@', 'ZZZZZZ')"

# Requires a preceding ``history`` CTE with the raw schema.
CLEANING_CTES = f"""typed AS (
    SELECT ingest_seq, {_SYMBOL_EXPR} AS symbol, {time("time")} AS date, {expand_template(number("#") + " AS #", VALUE_COLUMNS)}
    FROM history
), snapshot AS (
    SELECT * FROM (SELECT row_seq, {_SYMBOL_EXPR} AS symbol, date, {VALUE_COLUMNS_SQL} FROM trusted_bars)
    WHERE symbol IS NOT NULL AND date IS NOT NULL AND {VALUES_NOT_NULL}
    QUALIFY row_seq = min(row_seq) OVER (PARTITION BY symbol, date)
), repaired AS (
    SELECT ingest_seq, symbol, date, row_seq IS NOT NULL AS is_matched,
        {expand_template("CASE WHEN row_seq IS NULL THEN typed.# ELSE snapshot.# END AS #", VALUE_COLUMNS)},
        date > (SELECT max(date) FROM snapshot) AS is_new
    FROM typed LEFT JOIN snapshot USING (symbol, date)
), assessed AS (
    SELECT *, CASE WHEN date IS NULL THEN 'invalid_date'
        WHEN symbol IS NULL OR symbol IN {_JUNK_SYMBOLS} OR symbol NOT IN (SELECT symbol FROM snapshot) THEN 'invalid_symbol'
        WHEN ingest_seq < max(ingest_seq) OVER (PARTITION BY symbol, date) THEN 'duplicate_key'
        WHEN NOT is_matched AND NOT is_new THEN 'not_in_snapshot'
        WHEN NOT ({VALUES_NOT_NULL}) THEN 'missing_numeric' WHEN {NON_POSITIVE_PRICE} THEN 'non_positive_price'
        WHEN volume < 0 THEN 'negative_volume' WHEN {INVALID_OHLC} THEN 'invalid_ohlc' END AS reject_reason
    FROM repaired
), clean AS (
    SELECT symbol, date, {expand_template("round_even(100 * #, 0) / 100 AS #", PRICE_COLUMNS)},
        round_even(volume, 0)::BIGINT AS volume
    FROM assessed WHERE reject_reason IS NULL)"""

_WITH_CLEANED = f"WITH history AS (FROM raw_bars), {CLEANING_CTES}"

_CELL_DIFF_QUERY = expand_template(
    f"""SELECT ingest_seq, '#' AS column_name, symbol, date, typed.# AS dirty_value, snapshot.# AS reference_value
    FROM typed JOIN snapshot USING (symbol, date)
    WHERE symbol NOT IN {_JUNK_SYMBOLS} AND (typed.# IS NULL OR abs(typed.# - snapshot.#) > 1e-9)""",
    VALUE_COLUMNS,
    " UNION ALL ",
)
_REMOVED_COUNT_TEMPLATE = count_if("reject_reason = '#'") + " AS removed_#"

CLEAN_BARS = f"{_WITH_CLEANED} SELECT * FROM clean"

REJECTED_BARS = f"""{_WITH_CLEANED}
SELECT ingest_seq, symbol, date, reject_reason FROM assessed WHERE reject_reason IS NOT NULL"""

KEPT_NEW_KEYS = f"""{_WITH_CLEANED}
SELECT symbol, date, max(ingest_seq) AS ingest_seq, bool_or(reject_reason IS NULL) AS is_clean FROM assessed
WHERE is_new AND reject_reason IS DISTINCT FROM 'invalid_symbol' GROUP BY symbol, date"""

SNAPSHOT_CELL_DIFF = f"{_WITH_CLEANED} {_CELL_DIFF_QUERY}"

CLEANING_FUNNEL = f"""{_WITH_CLEANED}, valid AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, date) AS copies FROM typed
    WHERE date IS NOT NULL AND symbol NOT IN {_JUNK_SYMBOLS} AND symbol IN (SELECT symbol FROM snapshot)
), keys AS (SELECT DISTINCT symbol, date FROM valid)
SELECT count(*) AS rows_in, (SELECT count(*) FROM snapshot) AS snapshot_rows,
    (SELECT count(DISTINCT snapshot.symbol) FROM snapshot) AS snapshot_symbols,
    {expand_template(_REMOVED_COUNT_TEMPLATE, ("invalid_date", "invalid_symbol"))}, (SELECT count(*) FROM valid) AS valid_rows,
    (SELECT count(*) FROM valid WHERE NOT ({VALUES_NOT_NULL})) AS missing_numeric_rows,
    (SELECT count(*) FROM valid WHERE {NON_POSITIVE_PRICE}) AS non_positive_price_rows,
    (SELECT count(*) FROM valid WHERE volume < 0) AS negative_volume_rows,
    (SELECT count(*) FROM valid WHERE {INVALID_OHLC}) AS invalid_ohlc_rows,
    (SELECT count(*) FROM valid WHERE copies > 1) AS duplicate_key_rows,
    (SELECT count(*) FROM ({_CELL_DIFF_QUERY})) AS restored_cells, (SELECT count(*) FROM keys) AS unique_keys,
    {expand_template(_REMOVED_COUNT_TEMPLATE, ("duplicate_key", "not_in_snapshot"))},
    (SELECT count(*) FROM keys WHERE date > (SELECT max(date) FROM snapshot)) AS new_keys_kept,
    (SELECT count(*) FROM keys) - removed_not_in_snapshot AS rows_before_final_rules,
    {expand_template(_REMOVED_COUNT_TEMPLATE, ("missing_numeric", "non_positive_price", "negative_volume", "invalid_ohlc"))},
    {count_if("reject_reason IS NULL")} AS rows_out, rows_in - rows_out AS rows_removed,
    (SELECT count(*) FROM snapshot) - rows_out AS rows_missing_vs_snapshot
FROM assessed"""
