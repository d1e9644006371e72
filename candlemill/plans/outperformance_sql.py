"""DuckDB reference queries for the ``outperformance`` jobs."""

from candlemill.plans.shared_sql import DIMENSION_CTE, count_if, share, normalize_symbol

_WITH_PREDICTIONS = f"""WITH predictions AS (
    SELECT {normalize_symbol()} AS symbol, trading_date, close, label, (outperform_probability > 0.5)::INT AS predicted_label,
        outperform_probability, (predicted_label = label)::INT AS prediction_correct
    FROM outperform_scores WHERE symbol IS NOT NULL AND trading_date IS NOT NULL AND close IS NOT NULL)"""

_SUMMARY_AGGREGATES = f"""count(*) AS total_symbols, {count_if("predicted_label = 1")} AS predicted_outperform,
    {count_if("label = 1")} AS actual_outperform, {count_if("prediction_correct = 1")} AS correct_predictions,
    avg(outperform_probability) AS avg_probability, predicted_outperform / total_symbols AS outperform_ratio,
    correct_predictions / total_symbols AS accuracy"""


def _highlights_sql(list_name: str, summary_query: str, group_column: str) -> str:
    return f"""SELECT '{list_name}' AS list_name, count(*) AS group_count, avg(accuracy) AS mean_accuracy,
        avg(outperform_ratio) AS mean_outperform_ratio,
        first({group_column} ORDER BY accuracy DESC, {group_column})::VARCHAR AS best_group,
        first({group_column} ORDER BY accuracy, {group_column})::VARCHAR AS worst_group
    FROM ({summary_query})"""


PUBLISH_OUTPERFORMANCE_SCORES = f"{_WITH_PREDICTIONS} SELECT * FROM predictions"

OUTPERFORMANCE_OVERVIEW = f"""{_WITH_PREDICTIONS}
SELECT count(*) AS total_rows, count(DISTINCT symbol) AS total_symbols, min(trading_date) AS first_date,
    max(trading_date) AS last_date, avg(outperform_probability) AS avg_probability,
    {count_if("predicted_label = 1")} AS predicted_outperform, 100 * avg(prediction_correct) AS accuracy_pct
FROM predictions"""

OUTPERFORMANCE_METRICS = f"""{_WITH_PREDICTIONS}, placed AS (
    SELECT *, avg(label) OVER (ORDER BY outperform_probability DESC) AS precision_from_here,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS middle_rank
    FROM predictions WINDOW upwards AS (ORDER BY outperform_probability)
), counted AS (
    SELECT {count_if("label = 1 AND predicted_label = 1")} AS true_positives,
        {count_if("label = 0 AND predicted_label = 1")} AS false_positives,
        {count_if("label = 1 AND predicted_label = 0")} AS false_negatives,
        {count_if("label = 0 AND predicted_label = 0")} AS true_negatives,
        coalesce(avg(prediction_correct), 0) AS accuracy,
        {share("true_positives", "true_positives + false_positives")} AS positive_precision,
        {share("true_positives", "true_positives + false_negatives")} AS positive_recall,
        {share("2 * positive_precision * positive_recall", "positive_precision + positive_recall")} AS positive_f1,
        (avg(middle_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc,
        CASE WHEN min(label) = 0 THEN avg(precision_from_here) FILTER (label = 1) END AS average_precision
    FROM placed
)
SELECT * FROM counted"""

OUTPERFORMANCE_ROC_CURVE = f"""{_WITH_PREDICTIONS}
SELECT DISTINCT outperform_probability AS threshold, (sum(label) OVER downwards)::BIGINT AS true_positives,
    (sum(1 - label) OVER downwards)::BIGINT AS false_positives,
    true_positives / nullif(sum(label) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(sum(1 - label) OVER (), 0) AS false_positive_rate
FROM predictions WINDOW downwards AS (ORDER BY outperform_probability DESC)"""

PROBABILITY_HISTOGRAM = f"""{_WITH_PREDICTIONS}, ranges AS (
    SELECT label, count(*) AS label_rows, (count(DISTINCT outperform_probability) = 1)::DOUBLE / 2 AS padding,
        min(outperform_probability) - padding AS lo, max(outperform_probability) + padding AS hi,
        (hi - lo) / 50 AS width
    FROM predictions GROUP BY label
), counts AS (
    SELECT label, least(floor((outperform_probability - lo) / (hi - lo) * 50) + 1, 50)::INT AS bin_no, count(*) AS n
    FROM predictions JOIN ranges USING (label) GROUP BY ALL
)
SELECT label, bin_no, lo + (bin_no - 1) * width AS lower_bound, coalesce(n, 0) AS row_count,
    row_count / (label_rows * width) AS density
FROM (SELECT *, unnest(range(1, 51))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (label, bin_no)"""

OUTPERFORMANCE_DAILY = f"""{_WITH_PREDICTIONS}
SELECT *, row_number() OVER (ORDER BY accuracy DESC, trading_date) = 1 AS is_best
FROM (SELECT trading_date, {_SUMMARY_AGGREGATES} FROM predictions GROUP BY trading_date)"""

OUTPERFORMANCE_BY_SECTOR = f"""{_WITH_PREDICTIONS}, {DIMENSION_CTE}
SELECT *, row_number() OVER (ORDER BY accuracy DESC, encode_sector) = 1 AS is_best,
    row_number() OVER (ORDER BY accuracy, encode_sector) = 1 AS is_worst
FROM (
    SELECT encode_sector, sector, {_SUMMARY_AGGREGATES} FROM predictions JOIN dimension USING (symbol)
    WHERE sector IS NOT NULL GROUP BY encode_sector, sector)"""

OUTPERFORMANCE_HIGHLIGHTS = f"""{_highlights_sql("days", OUTPERFORMANCE_DAILY, "trading_date")}
UNION ALL {_highlights_sql("sectors", OUTPERFORMANCE_BY_SECTOR, "encode_sector")}"""

TOP_OUTPERFORMERS = f"""{_WITH_PREDICTIONS}
SELECT row_number() OVER (ORDER BY outperform_probability DESC, symbol, close)::INT AS rank, symbol, trading_date,
    close, outperform_probability, predicted_label
FROM predictions WHERE trading_date = (SELECT max(trading_date) FROM predictions) QUALIFY rank <= 20"""
