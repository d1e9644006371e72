"""DuckDB SQL equivalents of the ``training_sets`` jobs."""

from candlemill.operators.sequences import STEP_INPUTS
from candlemill.plans.shared_sql import (
    DIMENSION_CTE,
    OUTCOMES_CTE,
    SESSIONS_CTE,
    count_if,
    expand_template,
)
from candlemill.schemas import INDICATOR_COLUMNS


def with_date_index(source: str) -> str:
    """Build a query that adds a zero-based date index (``date_no``) and the distinct date count (``dates``)."""
    return f"""SELECT *, dense_rank() OVER (ORDER BY trading_date) - 1 AS date_no,
        count(DISTINCT trading_date) OVER () AS dates FROM {source}"""


COMPLETE_ROWS_CTE = f"""complete AS (
    SELECT * FROM outcomes LEFT JOIN dimension USING (symbol)
    WHERE {expand_template("# IS NOT NULL", (*INDICATOR_COLUMNS, "target_return"), " AND ")})"""

_WITH_COMPLETE_ROWS = (
    f"WITH {SESSIONS_CTE}, {OUTCOMES_CTE}, {DIMENSION_CTE}, {COMPLETE_ROWS_CTE}"
)
_RETURN_FILTERED_ROWS = with_date_index(
    "complete WHERE encode_sector IS NOT NULL AND abs(target_return) <= 0.2"
)

_ROBUST_SCALE_TEMPLATE = """(# - (SELECT median(#) FROM train))
    / (SELECT coalesce(nullif(quantile_cont(#, 0.75) - quantile_cont(#, 0.25), 0), 1) FROM train) AS #"""
_WITH_SCALED = f"""WITH {SESSIONS_CTE}, {OUTCOMES_CTE}, steps AS (
    SELECT *, {expand_template("# / nullif(close, 0) - 1 AS #_rel", ("open", "high", "low"))}, 0::DOUBLE AS close_rel,
        ln(1 + greatest(volume, 0)) AS log_volume,
        CASE WHEN year(trading_date) < 2024 THEN 'train' WHEN year(trading_date) = 2024 THEN 'validation'
            ELSE 'test' END AS split
    FROM outcomes
), usable AS (
    SELECT * FROM steps WHERE abs(target_return) <= 0.2 AND {expand_template("# IS NOT NULL", STEP_INPUTS, " AND ")}
), train AS (SELECT * FROM usable WHERE split = 'train'), scaled AS (
    SELECT symbol, trading_date, split, {expand_template(_ROBUST_SCALE_TEMPLATE, STEP_INPUTS)}, target_return, target_signal
    FROM usable WHERE EXISTS (FROM train))"""

_WINDOW_BOUNDS_TEMPLATE = """min(trading_date) FILTER (part = '#') AS #_start_date,
    max(trading_date) FILTER (part = '#') AS #_end_date, count(*) FILTER (part = '#') AS #_rows"""

FORWARD_LABELS = f"""WITH {SESSIONS_CTE}, {OUTCOMES_CTE}
SELECT symbol, trading_date, close, target_date, future_open, target_close, target_return, target_signal,
    risk_drop_label
FROM outcomes"""

OUTPERFORMANCE_LABELS = f"""WITH {SESSIONS_CTE}, {OUTCOMES_CTE}
SELECT *, (future_return - benchmark_return >= 1e-12)::INT AS label FROM (
    SELECT symbol, trading_date, 1 - close / target_close AS future_return,
        avg(future_return) OVER (PARTITION BY trading_date) AS benchmark_return
    FROM outcomes WHERE target_close <> 0)"""

TRAINING_ROWS = f"""{_WITH_COMPLETE_ROWS}
SELECT symbol, trading_date, close, target_date, target_close, target_return,
    CASE WHEN date_no < floor(dates * 0.7::DOUBLE) THEN 'train'
        WHEN date_no < floor(dates * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM ({_RETURN_FILTERED_ROWS})"""

WALK_FORWARD_FOLDS = f"""{_WITH_COMPLETE_ROWS}, placed AS (
    SELECT fold_id, trading_date, floor(dates * 0.1::DOUBLE) AS step,
        floor(dates * 0.5::DOUBLE) + (fold_id - 1) * step AS train_dates,
        CASE WHEN date_no < train_dates THEN 'train' WHEN date_no < train_dates + step THEN 'validation'
            WHEN date_no < train_dates + 2 * step THEN 'test' END AS part
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS fold_id FROM ({_RETURN_FILTERED_ROWS})) WHERE train_dates + 2 * step <= dates
)
SELECT fold_id, {expand_template(_WINDOW_BOUNDS_TEMPLATE, ("train", "validation", "test"))} FROM placed GROUP BY fold_id"""

RISK_SPLIT_REPORT = f"""{_WITH_COMPLETE_ROWS}
SELECT CASE WHEN date_no < floor(dates * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split, count(*) AS row_count,
    min(trading_date) AS start_date, max(trading_date) AS end_date, {count_if("risk_drop_label = 1")} AS positives,
    {count_if("risk_drop_label = 0")} AS negatives, coalesce(negatives / nullif(positives, 0), 1) AS positive_weight
FROM ({with_date_index("complete WHERE encode_sector IS NOT NULL")}) WHERE dates >= 10 GROUP BY split"""

ROBUST_SCALED_FEATURES = (
    f"{_WITH_SCALED} SELECT * EXCLUDE (target_return, target_signal) FROM scaled"
)

SEQUENCE_WINDOWS = f"""{_WITH_SCALED}
SELECT symbol, trading_date, split,
    list([{expand_template("#::FLOAT", STEP_INPUTS)}])
        OVER (PARTITION BY symbol ORDER BY trading_date ROWS 29 PRECEDING) AS inputs,
    target_return, (list_position(['SELL', 'HOLD', 'BUY'], target_signal) - 1)::INT AS target_label
FROM scaled QUALIFY len(inputs) = 30"""
