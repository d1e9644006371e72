"""DuckDB SQL equivalents of the ``uploads`` jobs."""

from candlemill.plans.shared_sql import (
    parse_csv_line,
    parse_csv_header,
    expand_template,
    number,
    time,
    trim,
)
from candlemill.schemas import VALUE_COLUMNS

_WITH_RECORDS = rf"""WITH split_files AS (
    SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM upload_files
), headed AS (
    SELECT *, [lower(title) FOR title IN {parse_csv_header("lines[1]")}] AS lower_names FROM split_files
), snake_cased AS (
    SELECT *, [trim(regexp_replace(replace(name, '%', 'pct'), '[^a-z0-9]+', '_', 'g'), '_') FOR name IN lower_names]
        AS words
    FROM headed
), cleaned AS (
    SELECT *, [CASE WHEN word = '' THEN 'column' WHEN word = 'volumn' THEN 'volume'
        WHEN regexp_matches(word, '^\d') THEN 'col_' || word ELSE word END FOR word IN words] AS bases
    FROM snake_cased
), files AS (
    SELECT *, [base || coalesce('_' || nullif(len([seen FOR seen IN bases[:place] IF seen = base]), 1), '')
        FOR base, place IN bases] AS names
    FROM cleaned
), numbered AS (
    SELECT * EXCLUDE (lines, content, kept), md5(content) AS file_checksum,
        generate_subscripts(kept, 1) - 1 AS row_index, unnest(kept) AS line
    FROM (SELECT *, [text FOR text IN lines[2:] IF text <> ''] AS kept FROM files)
), records AS (SELECT *, {parse_csv_line("line")} AS cells FROM numbered)"""


def _get_cell(column_name: str, header_column: str = "names") -> str:
    return f"cells[list_position({header_column}, '{column_name}')]"


def _parse_integer(cell: str) -> str:
    return f"""CASE WHEN lower({trim(cell)}) IN ('true', 'yes') THEN 1
        WHEN lower({trim(cell)}) IN ('false', 'no') THEN 0
        WHEN {number(cell)} % 1 = 0 THEN TRY_CAST({number(cell)} AS BIGINT) END"""


INFER_COLUMN_TYPES = f"""{_WITH_RECORDS}, all_cells AS (
    SELECT table_name, unnest(names) AS column_name, unnest(cells) AS cell FROM records
    UNION ALL SELECT table_name, unnest(names), NULL FROM files
)
SELECT table_name, column_name, count(cell) AS value_count, count({number("cell")}) AS number_count,
    CASE WHEN column_name = 'time' OR ends_with(column_name, '_at') THEN 'timestamp'
        WHEN column_name = 'date' OR ends_with(column_name, '_date') THEN 'date'
        WHEN starts_with(column_name, 'is_') OR ends_with(column_name, '_correct') THEN 'boolean'
        WHEN ends_with(column_name, '_count') OR ends_with(column_name, '_rows') THEN 'integer'
        WHEN column_name IN ('symbol', 'company_name', 'sector', 'model_name') OR value_count = 0 THEN 'string'
        WHEN number_count >= 0.8 * value_count THEN 'double' ELSE 'string' END AS column_type
FROM all_cells WHERE column_name IS NOT NULL GROUP BY table_name, column_name"""

STAGE_SYMBOL_HISTORY = f"""{_WITH_RECORDS}
SELECT file_id, row_index, {time(_get_cell("date", "titles"))}::DATE AS trading_date,
    coalesce({_get_cell("symbol", "titles")}, '') AS symbol, {expand_template(number(_get_cell("#", "titles")) + " AS #", VALUE_COLUMNS)},
    file_name AS source_file, file_checksum, layer AS source_system
FROM (SELECT *, [CASE name WHEN 'volumn' THEN 'volume' ELSE name END FOR name IN lower_names] AS titles FROM records)
WHERE table_name = 'symbol_history' AND trading_date IS NOT NULL"""

AUDIT_LOG_ROWS = f"""{_WITH_RECORDS}
SELECT file_id, row_index, table_name, file_name AS source_file,
    '{{' || array_to_string(
        [to_json(name) || ':' || coalesce(to_json(cells[place])::VARCHAR, 'null') FOR name, place IN lower_names], ','
    ) || '}}' AS row_json
FROM records WHERE layer = 'audit'"""

APPEND_RISK_REPORTS = f"""{_WITH_RECORDS}
SELECT file_id, row_index, {time(_get_cell("prediction_date"))}::DATE AS prediction_date,
    {expand_template(f"coalesce({trim(_get_cell('#'))}, '') AS #", ("symbol", "model_name"))},
    {number(_get_cell("risk_probability"))} AS risk_probability,
    {expand_template(_parse_integer(_get_cell("#")) + " AS #", ("prediction_correct", "alert_count"))},
    {expand_template(number(_get_cell("#")) + " AS #", ("accuracy_pct", "col_5d_return"))}
FROM records WHERE table_name = 'risk_report' AND prediction_date IS NOT NULL"""

_DATE_KEY_COLUMN = """CASE table_name WHEN 'symbol_history' THEN 'date' WHEN 'risk_report' THEN 'prediction_date'
    ELSE 'trading_date' END"""

PUBLISH_LAYERS = f"""{_WITH_RECORDS}, targets AS (
    SELECT layer, table_name, count(content) AS file_count, ['symbol', {_DATE_KEY_COLUMN}] AS keys,
        flatten(list(names)) AS all_names
    FROM files GROUP BY layer, table_name
), loadable AS (
    SELECT layer, table_name, count(*) AS row_count FROM records
    WHERE layer = 'audit' OR {time(f"cells[list_position(names, {_DATE_KEY_COLUMN})]")} IS NOT NULL GROUP BY ALL
), assessed AS (
    SELECT *, array_to_string([key FOR key IN keys IF NOT list_contains(all_names, key)], ', ') AS absent,
        CASE WHEN file_count = 0 THEN 'missing' WHEN layer <> 'audit' AND absent <> '' THEN 'failed'
            ELSE 'success' END AS status
    FROM targets LEFT JOIN loadable USING (layer, table_name)
)
SELECT layer, table_name, file_count,
    CASE status WHEN 'success' THEN coalesce(row_count, 0) ELSE 0 END AS rows_uploaded,
    status, CASE status WHEN 'failed' THEN 'no file has the key columns: ' || absent ELSE '' END AS error_message
FROM assessed"""
