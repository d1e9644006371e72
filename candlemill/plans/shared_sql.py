"""SQL fragments and helpers shared by the ``*_sql`` modules.

Each DuckDB reference query in those modules reads the input tables as views and defines the expected output of the
job of the same name. The queries favor clarity over scalability, and the tests compare each job with its query.
"""

from collections.abc import Iterable

from candlemill.schemas import VALUE_COLUMNS


def expand_template(
    template: str, values: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each value for ``#`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("#", str(value)) for value in values)


def trim(column: str) -> str:
    return f"trim({column}, ' ' || chr(9) || chr(13) || chr(10))"


def normalize_symbol(column: str = "symbol") -> str:
    return f"upper({trim(column)})"


def missing(column: str) -> str:
    return f"({column} IS NULL OR {column} IN ('', 'NULL', 'NaN', 'nan', 'None'))"


def number(column: str) -> str:
    value = f"TRY_CAST({trim(column)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({trim(column)}, '{pattern}') AND isfinite({value}) THEN {value} END"


def time(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({trim(column)}, '{pattern}') THEN TRY_CAST({trim(column)} AS TIMESTAMP) END"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def share(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def parse_csv_line(line: str) -> str:
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"?|[^,]*),', 1)"""
    unquoted = """replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')"""
    return f"""[nullif(CASE WHEN starts_with(cell, '"') THEN {unquoted} ELSE cell END, '') FOR cell IN {fields}]"""


def parse_csv_header(header: str) -> str:
    return f"[{trim("coalesce(name, '')")} FOR name IN {parse_csv_line(f'ltrim({header}, chr(65279))')}]"


VALUE_COLUMNS_SQL = expand_template("#", VALUE_COLUMNS)
VALUES_NOT_NULL = expand_template("# IS NOT NULL", VALUE_COLUMNS, " AND ")
NON_POSITIVE_PRICE = "coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, false)"
OHLC_OUT_OF_RANGE = "coalesce(high < low OR high < open OR high < close OR low > open OR low > close, false)"
INVALID_OHLC = f"(open + high + low + close IS NOT NULL AND {OHLC_OUT_OF_RANGE})"

PRICES_CTE = f"""prices AS (
    SELECT row_seq, {normalize_symbol()} AS symbol, date, date::DATE AS trading_date, {VALUE_COLUMNS_SQL}
    FROM trusted_bars WHERE symbol IS NOT NULL AND date IS NOT NULL)"""

SESSIONS_CTE = f"""{PRICES_CTE}, sessions AS (
    SELECT symbol, trading_date, {VALUE_COLUMNS_SQL} FROM prices WHERE symbol <> '' AND {VALUES_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY symbol, trading_date ORDER BY date DESC, row_seq DESC) = 1)"""

DIMENSION_CTE = f"""listings AS (
    SELECT row_seq, {normalize_symbol()} AS symbol, {trim("company_name")} AS company_name, {trim("short_name")} AS short_name,
        CASE WHEN {trim("sector")} NOT IN ('', 'nan', 'NaN', 'None', '<NA>') THEN {trim("sector")} END AS sector,
        {time("listed_date")} AS listed_date
    FROM company_listings
), codes AS (
    SELECT sector, (row_number() OVER (ORDER BY min(row_seq)) - 1)::INT AS encode_sector
    FROM listings WHERE sector IS NOT NULL GROUP BY sector
), dimension AS (
    SELECT symbol, coalesce(nullif(company_name, ''), nullif(short_name, ''), symbol) AS company_name, sector,
        encode_sector, listed_date
    FROM listings LEFT JOIN codes USING (sector) WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY row_seq DESC) = 1)"""


def _rolling(aggregate: str, column: str, window_size: int) -> str:
    window_spec = (
        f"(PARTITION BY symbol ORDER BY trading_date ROWS {window_size - 1} PRECEDING)"
    )
    return f"CASE WHEN count({column}) OVER {window_spec} = {window_size} THEN {aggregate}({column}) OVER {window_spec} END"


# Adds the technical indicators and five-session targets. Requires a preceding ``sessions`` CTE.
OUTCOMES_CTE = f"""shifted AS (
    SELECT *, {expand_template("close / nullif(lag(close, #) OVER by_date, 0) - 1 AS return_#d", (1, 3, 5, 10, 20))},
        volume / nullif(lag(volume) OVER by_date, 0) - 1 AS volume_change_1d,
        lead(trading_date, 5) OVER by_date AS target_date, lead(open, 5) OVER by_date AS future_open,
        lead(close, 5) OVER by_date AS target_close
    FROM sessions WINDOW by_date AS (PARTITION BY symbol ORDER BY trading_date)
), rolled AS (
    SELECT *, target_close / nullif(close, 0) - 1 AS target_return,
        {_rolling("avg", "close", 5)} AS ma_5, {_rolling("avg", "close", 20)} AS ma_20,
        {_rolling("avg", "close", 50)} AS ma_50, {_rolling("max", "close", 20)} AS rolling_max_20d,
        {_rolling("avg", "volume", 5)} AS volume_ma_5, {_rolling("avg", "volume", 20)} AS volume_ma_20,
        {_rolling("stddev_samp", "return_1d", 5)} AS volatility_5d,
        {_rolling("stddev_samp", "return_1d", 20)} AS volatility_20d
    FROM shifted
), outcomes AS (
    SELECT *, close / nullif(ma_20, 0) - 1 AS price_vs_ma20, ma_5 / nullif(ma_20, 0) - 1 AS ma5_vs_ma20,
        volatility_5d / nullif(volatility_20d, 0) - 1 AS volatility_change,
        close / nullif(rolling_max_20d, 0) - 1 AS drawdown_20d,
        volume_ma_5 / nullif(volume_ma_20, 0) AS volume_ratio_5_20, (high - low) / nullif(close, 0) AS daily_range,
        CASE WHEN high = low THEN 0 ELSE abs(close - open) / (high - low) END AS body_ratio,
        CASE WHEN high = low THEN 0.5 ELSE (close - low) / (high - low) END AS close_position,
        CASE WHEN target_return <= -0.025 THEN 'SELL' WHEN target_return >= 0.025 THEN 'BUY'
            WHEN target_return IS NOT NULL THEN 'HOLD' END AS target_signal,
        (target_return <= -0.05)::INT AS risk_drop_label
    FROM rolled)"""


def build_profile_query(
    table: str, labels: Iterable[str], dates: Iterable[str], numbers: Iterable[str]
) -> str:
    """Build a column profiling query: top three values for labels, min/max for dates and mean/min/max for numbers."""
    top_values_sql = f"""SELECT '#' AS column_name, 'top_' || row_number() OVER commonest AS statistic, # AS value_text,
        count(*)::DOUBLE AS value_number
    FROM {table} GROUP BY # WINDOW commonest AS (ORDER BY count(*) DESC, # NULLS LAST)
    QUALIFY row_number() OVER commonest <= 3"""
    date_range_sql = f"""SELECT '#', unnest(['min', 'max']), unnest([min(#), max(#)])::VARCHAR, NULL
    FROM {table} HAVING count(#) > 0"""
    numeric_stats_sql = f"""SELECT '#', unnest(['mean', 'min', 'max']), NULL, unnest([avg(#), min(#), max(#)])
    FROM {table} HAVING count(#) > 0"""
    parts = (
        (top_values_sql, labels),
        (date_range_sql, dates),
        (numeric_stats_sql, numbers),
    )
    return " UNION ALL ".join(
        expand_template(template, columns, " UNION ALL ")
        for template, columns in parts
        if columns
    )


def backtest(
    table: str, score_column: str, buy_condition: str, **param_grid: Iterable[float]
) -> str:
    """Build the backtest CTEs: ``curves`` (daily results) and ``sweep`` (metrics per ``param_grid`` combination)."""
    param_tables = ", ".join(
        f"unnest({list(values)}) AS {name}s({name})"
        for name, values in param_grid.items()
    )
    param_columns = "top_k, min_volume, min_close, min_score"
    sharpe_template = f"{share('avg(#)', 'stddev_samp(#)')} * sqrt(252)"
    return f"""settings AS (
    SELECT top_k::INT AS top_k, min_volume::BIGINT AS min_volume, min_close::DOUBLE AS min_close,
        min_score::DOUBLE AS min_score
    FROM {param_tables}
), eligible AS (
    SELECT {param_columns}, trading_date, symbol, {score_column} AS score, target_close / close - 1 AS actual,
        {buy_condition} AND {score_column} >= min_score AS wanted
    FROM {table} JOIN settings ON volume >= min_volume AND close >= min_close WHERE target_close IS NOT NULL
), marked AS (
    SELECT *, wanted AND row_number() OVER (
        PARTITION BY {param_columns}, trading_date, wanted ORDER BY score DESC, symbol) <= top_k AS picked
    FROM eligible
), days AS (
    SELECT {param_columns}, trading_date,
        coalesce(string_agg(symbol, ',' ORDER BY score DESC, symbol) FILTER (picked), '') AS selected_symbols,
        {count_if("picked")} AS selected_count, coalesce(avg(actual) FILTER (picked), 0) AS daily_return,
        coalesce(avg(actual) FILTER (picked) - 0.004, 0) AS daily_return_net, avg(actual) AS benchmark_return,
        coalesce(avg(score) FILTER (picked), 0) AS avg_{score_column}
    FROM marked GROUP BY ALL
), curves AS (
    SELECT *, product(1 + daily_return) OVER so_far - 1 AS cumulative_return,
        product(1 + daily_return_net) OVER so_far - 1 AS cumulative_return_net,
        product(1 + benchmark_return) OVER so_far - 1 AS benchmark_cumulative_return
    FROM days WINDOW so_far AS (PARTITION BY {param_columns} ORDER BY trading_date)
), sizes AS (
    SELECT {param_columns}, count(*) AS eligible_rows, count(DISTINCT symbol) AS eligible_symbols FROM eligible GROUP BY ALL
), sweep AS (
    SELECT {param_columns} AS min_{score_column}, eligible_rows, eligible_symbols, count(*) AS backtest_days,
        {count_if("selected_count > 0")} AS trade_days, avg(daily_return) AS avg_daily_return,
        avg(daily_return_net) AS avg_daily_return_net,
        arg_max(cumulative_return, trading_date) AS cumulative_return,
        arg_max(cumulative_return_net, trading_date) AS cumulative_return_net,
        arg_max(benchmark_cumulative_return, trading_date) AS benchmark_cumulative_return,
        100 * avg((daily_return > 0)::DOUBLE) AS hit_rate, {expand_template(sharpe_template, ["daily_return"])} AS sharpe_ratio,
        {expand_template(sharpe_template, ["daily_return_net"])} AS sharpe_ratio_net
    FROM curves JOIN sizes USING ({param_columns}) GROUP BY ALL)"""


SELECT_DAILY_BACKTEST = (
    "SELECT * EXCLUDE (top_k, min_volume, min_close, min_score) FROM curves"
)
