"""DuckDB reference queries for the ``risk`` jobs."""

from candlemill.plans.shared_sql import (
    DIMENSION_CTE,
    OUTCOMES_CTE,
    SESSIONS_CTE,
    VALUE_COLUMNS_SQL,
    count_if,
    share,
    normalize_symbol,
)

_WITH_PREDICTIONS = f"""WITH predictions AS (
    SELECT prediction_date, {normalize_symbol()} AS symbol, model_name, risk_probability,
        CASE WHEN risk_probability >= 0.6 THEN 'HIGH_RISK' ELSE 'LOW_RISK' END AS risk_label
    FROM risk_scores WHERE prediction_date IS NOT NULL AND risk_probability IS NOT NULL)"""

_SCORED_SESSION_CTES = f"{SESSIONS_CTE}, {OUTCOMES_CTE}, scored AS (SELECT *, trading_date AS prediction_date FROM outcomes)"

_RISK_AGGREGATES = f"""count(*) AS total_rows, {count_if("risk_probability >= 0.6")} AS high_risk_count,
    high_risk_count / total_rows AS high_risk_ratio, avg(risk_probability) AS avg_risk_probability,
    max(risk_probability) AS max_risk_probability"""

RISK_PREDICTION_MART = f"{_WITH_PREDICTIONS} SELECT * FROM predictions"

RISK_ALERT_MART = f"""{_WITH_PREDICTIONS}, {_SCORED_SESSION_CTES}, {DIMENSION_CTE}
SELECT prediction_date, target_date, symbol, {VALUE_COLUMNS_SQL}, company_name, return_5d, drawdown_20d, volatility_5d,
    volume_ratio_5_20, daily_range, close_position, risk_probability, risk_label, model_name
FROM predictions LEFT JOIN scored USING (symbol, prediction_date) LEFT JOIN dimension USING (symbol)"""

RISK_EVALUATION_MART = f"""{_WITH_PREDICTIONS}, {_SCORED_SESSION_CTES}
SELECT prediction_date, target_date, symbol, model_name, close, target_close, target_return AS actual_return,
    risk_probability, CASE risk_drop_label WHEN 1 THEN 'HIGH_RISK' ELSE 'LOW_RISK' END AS actual_risk_label,
    risk_label AS predicted_risk_label, (actual_risk_label = risk_label)::INT AS prediction_correct,
    100::DOUBLE * prediction_correct AS percentage_accuracy
FROM predictions JOIN scored USING (symbol, prediction_date) WHERE risk_drop_label IS NOT NULL"""

RISK_ALERT_QUALITY = f"""
SELECT prediction_date, count(*) AS total_rows, {count_if("alert")} AS alert_count,
    {count_if("fall")} AS actual_high_risk_count, {count_if("alert AND fall")} AS true_positives,
    {count_if("alert AND NOT fall")} AS false_positives, {count_if("fall AND NOT alert")} AS false_negatives,
    avg(prediction_correct) AS accuracy, {share("true_positives", "alert_count")} AS precision_high_risk,
    {share("true_positives", "actual_high_risk_count")} AS recall_high_risk,
    avg(risk_probability) AS avg_risk_probability, avg(risk_probability) FILTER (alert) AS avg_alert_probability
FROM (SELECT *, risk_probability >= 0.6 AS alert, actual_risk_label = 'HIGH_RISK' AS fall FROM ({RISK_EVALUATION_MART}))
GROUP BY prediction_date"""

RISK_LABEL_DISTRIBUTION = f"""WITH evaluations AS ({RISK_EVALUATION_MART}), given AS (
    SELECT unnest(['actual', 'predicted']) AS label_kind, unnest([actual_risk_label, predicted_risk_label]) AS label
    FROM evaluations
)
SELECT label_kind, risk_label, {count_if("label = risk_label")} AS row_count,
    {share("row_count", "count(label)")} AS row_share
FROM (
    FROM unnest(['actual', 'predicted']) AS kinds(label_kind), unnest(['HIGH_RISK', 'LOW_RISK']) AS labels(risk_label)
) LEFT JOIN given USING (label_kind)
GROUP BY label_kind, risk_label"""

RISK_DAILY = f"""{_WITH_PREDICTIONS}
SELECT coalesce(prediction_date::VARCHAR, 'ALL') AS period, min(prediction_date) AS first_date,
    max(prediction_date) AS last_date, count(DISTINCT symbol) AS symbol_count, {_RISK_AGGREGATES}
FROM predictions GROUP BY ROLLUP (prediction_date) HAVING count(*) > 0"""

RISK_BY_SECTOR = f"""{_WITH_PREDICTIONS}, {DIMENSION_CTE}
SELECT sector, row_number() OVER (ORDER BY high_risk_count DESC, avg_risk_probability DESC, sector)::INT AS rank,
    * EXCLUDE (sector)
FROM (
    SELECT coalesce(sector, 'UNKNOWN') AS sector, {_RISK_AGGREGATES} FROM predictions LEFT JOIN dimension USING (symbol)
    GROUP BY 1)
QUALIFY rank <= 30"""

RISK_BY_SYMBOL = f"""{_WITH_PREDICTIONS}
SELECT symbol, row_number() OVER (ORDER BY high_risk_count DESC, max_risk_probability DESC, symbol)::INT AS rank,
    * EXCLUDE (symbol)
FROM (SELECT symbol, {_RISK_AGGREGATES} FROM predictions GROUP BY symbol) QUALIFY rank <= 100"""

LATEST_RISK_ALERTS = f"""{_WITH_PREDICTIONS}
SELECT row_number() OVER (ORDER BY risk_probability DESC, symbol, model_name)::INT AS rank, * FROM predictions
WHERE prediction_date = (SELECT max(prediction_date) FROM predictions) QUALIFY rank <= 100"""
