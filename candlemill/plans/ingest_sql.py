"""DuckDB reference queries for the ``ingest`` jobs."""

from candlemill.plans.shared_sql import (
    VALUE_COLUMNS_SQL,
    count_if,
    parse_csv_line,
    parse_csv_header,
    expand_template,
    missing,
    number,
    normalize_symbol,
    time,
    trim,
)
from candlemill.schemas import VALUE_COLUMNS

_PARSED_BAR_COLUMNS = f"""CASE WHEN NOT {missing("symbol")} THEN {normalize_symbol()} END AS symbol, {time("time")} AS time,
    {expand_template(number("#") + " AS #", VALUE_COLUMNS)}"""
_IS_VALID_BAR = (
    "symbol <> '' AND time IS NOT NULL AND open + high + low + close IS NOT NULL"
)

MERGE_CTES = f"""split_lines AS (
    SELECT line_seq, file_name, {parse_csv_header("header")} AS names, {parse_csv_line("line")} AS cells FROM daily_lines
), line_texts AS (
    SELECT line_seq, file_name,
        list_has_all(names, ['open', 'high', 'low', 'close', 'volume', 'symbol'])
            AND list_has_any(names, ['time', 'trading_date']) AS has_columns,
        cells[coalesce(list_position(names, 'time'), list_position(names, 'trading_date'))] AS time,
        {expand_template("cells[list_position(names, '#')] AS #", (*VALUE_COLUMNS, "symbol", "status"))}
    FROM split_lines
), line_bars AS (
    SELECT line_seq, file_name, {_PARSED_BAR_COLUMNS} FROM line_texts WHERE has_columns
), merged AS (
    SELECT symbol, time, {VALUE_COLUMNS_SQL}, file_name AS source_file
    FROM line_bars ANTI JOIN (SELECT {time("time")}::DATE AS day FROM raw_bars WHERE NOT {missing("symbol")})
        ON time::DATE = day
    WHERE {_IS_VALID_BAR}
    QUALIFY file_name = min(file_name) OVER (PARTITION BY time::DATE)
        AND line_seq = max(line_seq) OVER (PARTITION BY file_name, symbol, time))"""

QUOTE_CTES = """answers AS (
    SELECT payload_id, fetched_at, CASE WHEN json_valid(body) THEN body END::JSON AS body FROM quote_payloads
), lists AS (
    SELECT payload_id, fetched_at, json_extract(body, '$.data[*]') AS items
    FROM answers WHERE (body ->> 'code') = 'SUCCESS'
), items AS (
    SELECT payload_id, fetched_at, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM lists
), quotes AS (
    SELECT payload_id, (place - 1)::INT AS item_index, fetched_at, fetched_at::DATE AS date,
        item ->> 'stockSymbol' AS symbol, (item ->> 'openPrice')::DOUBLE AS open, (item ->> 'highest')::DOUBLE AS high,
        (item ->> 'lowest')::DOUBLE AS low, (item ->> 'stockVol')::BIGINT AS volume,
        (item ->> 'matchedPrice')::DOUBLE AS close
    FROM items WHERE (item ->> 'stockSymbol') <> '')"""

MERGE_DAILY_FILES = f"WITH {MERGE_CTES} SELECT * FROM merged"

DAILY_FILE_LEDGER = f"""WITH {MERGE_CTES}, held AS (
    SELECT file_name, {count_if(f"lower({trim('status')}) IS DISTINCT FROM 'no_data'")} AS data_rows,
        bool_and(has_columns) AS has_columns
    FROM line_texts GROUP BY file_name
)
SELECT file_name, data_rows, count(time) AS merged_rows, count(DISTINCT time::DATE) AS merged_dates,
    CASE WHEN count(time) > 0 THEN 'merged' WHEN data_rows = 0 THEN 'no_data'
        WHEN NOT has_columns THEN 'missing_columns' ELSE 'nothing_new' END AS outcome
FROM held LEFT JOIN merged ON file_name = source_file GROUP BY file_name, data_rows, has_columns"""

BACKFILL_MISSING_BARS = f"""
SELECT symbol, time, {VALUE_COLUMNS_SQL}
FROM (SELECT ingest_seq, {_PARSED_BAR_COLUMNS} FROM backfill_bars)
    ANTI JOIN (SELECT {_PARSED_BAR_COLUMNS} FROM raw_bars) USING (symbol, time)
WHERE {_IS_VALID_BAR} QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY symbol, time)"""

COLLECT_QUOTE_HISTORY = f"WITH {QUOTE_CTES} SELECT * EXCLUDE (fetched_at) FROM quotes"
