"""Report tables for risk alerts, which predict a stock price drop of 5% or more."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, col, desc

from candlemill.functions.cells import normalize_symbol
from candlemill.functions.formulas import (
    to_column_map,
    to_aliased_columns,
    rows_of,
    to_sql_literals,
)
from candlemill.functions.signals import RISK_CONFIDENCE_THRESHOLD, risk_label
from candlemill.operators.binary_metrics import binary_scorecard, score_curve
from candlemill.operators.ranking import filter_latest_date, get_top_n_rows
from candlemill.operators.skew import salted_join
from candlemill.operators.symbols import join_dimension, sector_or_unknown
from candlemill.schemas import VALUE_COLUMNS, require_columns

ALERT_KEY = ("symbol", "prediction_date")

# Indicators displayed with each alert.
ALERT_INDICATORS = (
    "return_5d",
    "drawdown_20d",
    "volatility_5d",
    "volume_ratio_5_20",
    "daily_range",
    "close_position",
)

# Columns from the prediction date's session required by ``build_alert_rows`` and ``build_evaluation_rows``.
ALERT_CONTEXT = ("target_date", *VALUE_COLUMNS, *ALERT_INDICATORS)
OUTCOME_CONTEXT = (
    "close",
    "target_date",
    "target_close",
    "target_return",
    "risk_drop_label",
)

_RISK_AGG_EXPRS = {
    "total_rows": "count(*)",
    "high_risk_count": "count_if(risk_label = 'HIGH_RISK')",
    "probability_sum": "sum(risk_probability)",
    "max_risk_probability": "max(risk_probability)",
}
_RISK_METRIC_EXPRS = (
    "total_rows",
    "high_risk_count",
    "high_risk_count / total_rows AS high_risk_ratio",
    "probability_sum / total_rows AS avg_risk_probability",
    "max_risk_probability",
)


def label_predictions(
    scores_df: DataFrame, threshold: float = RISK_CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Label predictions HIGH_RISK or LOW_RISK, dropping those with a null date or probability. Duplicates are kept."""
    require_columns(
        scores_df, (*ALERT_KEY, "model_name", "risk_probability"), "the risk scores"
    )
    return (
        scores_df.filter("prediction_date IS NOT NULL AND risk_probability IS NOT NULL")
        .select("prediction_date", "symbol", "model_name", "risk_probability")
        .withColumns(
            {
                "symbol": normalize_symbol(),
                "risk_label": risk_label(threshold=threshold),
            }
        )
    )


def alert_order() -> list[Column]:
    """Return the alert sort order: latest date first, then highest risk probability, then symbol."""
    return [desc("prediction_date"), desc("risk_probability"), asc("symbol")]


def join_session_columns(
    predictions_df: DataFrame,
    outcomes_df: DataFrame,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join session ``columns`` to stored predictions on symbol and date. A join key may have any number of duplicates."""
    sessions_df = outcomes_df.selectExpr(
        "symbol", "trading_date AS prediction_date", *columns
    )
    # Predictions cover a small share of the dates, so filter out the other dates before the join's shuffle.
    scored_dates_df = broadcast(predictions_df.select("prediction_date").distinct())
    scored_sessions_df = sessions_df.join(
        scored_dates_df, "prediction_date", "left_semi"
    )
    return salted_join(predictions_df, scored_sessions_df, ALERT_KEY, how)


def build_alert_rows(predictions_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Build the alert dashboard rows from stored predictions that include the ``ALERT_CONTEXT`` columns."""
    company_names_df = companies_df.select("symbol", "company_name")
    return salted_join(predictions_df, company_names_df, ["symbol"]).select(
        "prediction_date",
        "target_date",
        "symbol",
        *VALUE_COLUMNS,
        "company_name",
        *ALERT_INDICATORS,
        "risk_probability",
        "risk_label",
        "model_name",
    )


def build_dashboard_rows(alerts_df: DataFrame) -> DataFrame:
    """Drop all OHLCV columns except ``close`` from the output of ``build_alert_rows``."""
    return alerts_df.drop("open", "high", "low", "volume")


def build_evaluation_rows(predictions_df: DataFrame) -> DataFrame:
    """Compare predictions with the actuals in their ``OUTCOME_CONTEXT`` columns, dropping unknown outcomes."""
    labeled_df = predictions_df.dropna(subset="risk_drop_label")
    return labeled_df.withColumn(
        "actual_risk_label", risk_label("risk_drop_label", threshold=1)
    ).selectExpr(
        "prediction_date",
        "target_date",
        "symbol",
        "model_name",
        "close",
        "target_close",
        "target_return AS actual_return",
        "risk_probability",
        "actual_risk_label",
        "risk_label AS predicted_risk_label",
        "int(actual_risk_label = risk_label) AS prediction_correct",
        "100 * double(actual_risk_label = risk_label) AS percentage_accuracy",
    )


def compute_risk_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row of confusion matrix counts and metrics at the alert threshold, plus exact ranking metrics."""
    return binary_scorecard(
        score_curve(scored_df, "risk_drop_label", "risk_probability"),
        RISK_CONFIDENCE_THRESHOLD,
        inclusive=True,
    )


def compute_alert_quality(
    evaluations_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute alert classification metrics from the output of ``build_evaluation_rows``, overall or per group."""
    flag_exprs = {
        "alert": "predicted_risk_label = 'HIGH_RISK'",
        "fall": "actual_risk_label = 'HIGH_RISK'",
    }
    metric_exprs = {
        "total_rows": "count(*)",
        "alert_count": "count_if(alert)",
        "actual_high_risk_count": "count_if(fall)",
        "true_positives": "count_if(alert AND fall)",
        "false_positives": "count_if(alert AND NOT fall)",
        "false_negatives": "count_if(fall AND NOT alert)",
        "accuracy": "avg(int(alert = fall))",
        "precision_high_risk": "count_if(alert AND fall) / greatest(count_if(alert), 1)",
        "recall_high_risk": "count_if(alert AND fall) / greatest(count_if(fall), 1)",
        "avg_risk_probability": "avg(risk_probability)",
        "avg_alert_probability": "avg(if(alert, risk_probability, NULL))",
    }
    return (
        evaluations_df.withColumns(to_column_map(flag_exprs))
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(metric_exprs))
    )


def compute_label_distribution(evaluations_df: DataFrame) -> DataFrame:
    """Compute the count and share of each actual and predicted risk label in the output of ``build_evaluation_rows``."""
    distribution_exprs = (
        {
            "label_kind": to_sql_literals(kind),
            "risk_label": to_sql_literals(label),
            "row_count": f"count_if({kind}_risk_label = '{label}')",
            "row_share": f"zeroifnull(avg(int({kind}_risk_label = '{label}')))",
        }
        for kind in ("actual", "predicted")
        for label in ("HIGH_RISK", "LOW_RISK")
    )
    return evaluations_df.select(rows_of(distribution_exprs))


def summarize_risk_by_day(predictions_df: DataFrame) -> DataFrame:
    """Aggregate risk metrics per day, with a grand total row whose ``period`` is ALL."""
    coverage_exprs = {
        "first_date": "min(prediction_date)",
        "last_date": "max(prediction_date)",
        "symbol_count": "count(DISTINCT symbol)",
    }
    rollup_df = (
        predictions_df.withColumn("day", col("prediction_date"))
        .rollup("day")
        .agg(*to_aliased_columns(coverage_exprs | _RISK_AGG_EXPRS))
    )
    return rollup_df.selectExpr(
        "coalesce(string(day), 'ALL') AS period", *coverage_exprs, *_RISK_METRIC_EXPRS
    )


def compute_daily_means(daily_risk_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_risk_by_day`` into one row with the day count and unweighted daily means."""
    metric_exprs = {
        "day_count": "count(*)",
        "mean_daily_alerts": "avg(high_risk_count)",
        "mean_daily_probability": "avg(avg_risk_probability)",
    }
    return daily_risk_df.filter("period != 'ALL'").agg(
        *to_aliased_columns(metric_exprs)
    )


def rank_symbols_by_risk(predictions_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top symbols by alert count, breaking ties by maximum risk probability."""
    return _rank_groups_by_risk(
        predictions_df.groupBy("symbol").agg(*to_aliased_columns(_RISK_AGG_EXPRS)),
        "symbol",
        "max_risk_probability",
        limit,
    )


def rank_sectors_by_risk(
    predictions_df: DataFrame, companies_df: DataFrame, limit: int = 30
) -> DataFrame:
    """Return the top sectors by alert count, breaking ties by mean risk probability."""
    # Pre-aggregate so the join sees one row per symbol, however often a symbol was scored.
    symbol_totals_df = join_dimension(
        predictions_df.groupBy("symbol").agg(*to_aliased_columns(_RISK_AGG_EXPRS)),
        companies_df,
        "sector",
    )
    agg_exprs = {name: f"sum({name})" for name in _RISK_AGG_EXPRS} | {
        "max_risk_probability": "max(max_risk_probability)"
    }
    sector_totals_df = symbol_totals_df.groupBy(sector_or_unknown()).agg(
        *to_aliased_columns(agg_exprs)
    )
    return _rank_groups_by_risk(
        sector_totals_df, "sector", "avg_risk_probability", limit
    )


def get_latest_alerts(predictions_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest day's top predictions ranked by risk probability, even if below the alert threshold."""
    order_by = [desc("risk_probability"), "symbol", "model_name"]
    return get_top_n_rows(
        filter_latest_date(predictions_df, "prediction_date"), order_by, limit
    ).select("rank", *predictions_df.columns)


def _rank_groups_by_risk(
    totals_df: DataFrame, group_col: str, tie_breaker: str, limit: int
) -> DataFrame:
    metrics_df = totals_df.selectExpr(group_col, *_RISK_METRIC_EXPRS)
    ranked_df = get_top_n_rows(
        metrics_df, [desc("high_risk_count"), desc(tie_breaker), group_col], limit
    )
    return ranked_df.select(group_col, "rank", *metrics_df.columns[1:])
