"""DuckDB reference queries for the ``nightly`` jobs."""

from candlemill.plans.cleaning_sql import CLEANING_CTES
from candlemill.plans.features_sql import FEATURE_ROWS
from candlemill.plans.ingest_sql import MERGE_CTES
from candlemill.plans.shared_sql import DIMENSION_CTE, OUTCOMES_CTE, expand_template
from candlemill.plans.training_sets_sql import COMPLETE_ROWS_CTE, with_date_index
from candlemill.schemas import RAW_COLUMNS

_WITH_REFRESHED = f"""WITH {MERGE_CTES}, history AS (
    SELECT ingest_seq, {expand_template("#", RAW_COLUMNS)} FROM raw_bars
    UNION ALL
    SELECT (SELECT coalesce(max(ingest_seq), 0) + 1 FROM raw_bars), {expand_template("#::VARCHAR", RAW_COLUMNS)} FROM merged
), {CLEANING_CTES}, sessions AS (
    SELECT symbol, date::DATE AS trading_date, open, high, low, close, volume::DOUBLE AS volume FROM clean
    QUALIFY date = max(date) OVER (PARTITION BY symbol, date::DATE)
), {OUTCOMES_CTE}, {DIMENSION_CTE}"""


def _test_row_count_sql(condition: str, split_fraction: float) -> str:
    indexed_query = with_date_index(f"complete WHERE {condition}")
    return f"(SELECT count(*) FROM ({indexed_query}) WHERE date_no >= floor(dates * {split_fraction}::DOUBLE))"


_WITHIN_RETURN_CAP = "abs(target_return) <= 0.2"
_HAS_SECTOR = "encode_sector IS NOT NULL"
_OUTPERFORMANCE_ROW_COUNT = _test_row_count_sql(
    f"{_HAS_SECTOR} AND target_close <> 0", 0.8
)

DAILY_REFRESH = f"{_WITH_REFRESHED} {FEATURE_ROWS}"

DAILY_FULL_RUN = f"""{_WITH_REFRESHED}, {COMPLETE_ROWS_CTE}
SELECT step_no, step, 'success' AS status, row_count FROM (VALUES
    (1, 'merge', (SELECT count(*) FROM merged)),
    (2, 'profile', (SELECT count(*) FROM history)),
    (3, 'clean', (SELECT count(*) FROM clean)),
    (4, 'load_prices', (SELECT count(*) FROM clean)),
    (5, 'load_symbols', (SELECT count(*) FROM dimension)),
    (6, 'features', (SELECT count(*) FROM sessions)),
    (7, 'price_model', {_test_row_count_sql(f"{_HAS_SECTOR} AND {_WITHIN_RETURN_CAP}", 0.85)}),
    (8, 'return_model', (SELECT count(*) FROM complete WHERE {_HAS_SECTOR} AND trading_date >= '2024-01-01')),
    (9, 'signal_model', {_test_row_count_sql(_WITHIN_RETURN_CAP, 0.85)}),
    (10, 'outperformance_model', {_OUTPERFORMANCE_ROW_COUNT}),
    (11, 'outperformance_upload', {_OUTPERFORMANCE_ROW_COUNT}),
    (12, 'risk_model', {_test_row_count_sql(_HAS_SECTOR, 0.8)}),
    (13, 'risk_upload', {_test_row_count_sql(_HAS_SECTOR, 0.8)}),
    (14, 'publish', NULL)
) AS steps(step_no, step, row_count)"""
