"""Report tables for price and return forecasts."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr

from candlemill.functions.formulas import (
    to_column_map,
    to_aliased_columns,
    rows_of,
    sql_double,
)
from candlemill.functions.signals import (
    five_band_signal,
    return_from_close,
    is_same_direction,
)
from candlemill.operators.frames import union_named_lists
from candlemill.operators.quantiles import exact_quantiles
from candlemill.operators.ranking import get_top_n_per_group, get_top_n_rows
from candlemill.schemas import SESSION_KEY, require_columns
from candlemill.sources.literals import create_local_df

RETURN_BIN_EDGES = (-0.05, -0.03, -0.01, 0.01, 0.03, 0.05)


def get_settled_price_forecasts(scores: DataFrame) -> DataFrame:
    """Keep price forecasts with a known outcome and add predicted and actual returns relative to the current close."""
    require_columns(
        scores,
        (*SESSION_KEY, "close", "target_date", "target_close", "predicted_close"),
        "the forecasts",
    )
    return_exprs = {
        "predicted_return": return_from_close("predicted_close"),
        "actual_return": return_from_close("target_close"),
    }
    return scores.filter(
        "target_close IS NOT NULL AND predicted_close IS NOT NULL"
    ).withColumns(return_exprs)


def get_settled_return_forecasts(
    scores: DataFrame, forecast_column: str = "predicted_return"
) -> DataFrame:
    """Keep return forecasts with a known outcome and add their error (actual minus predicted) and five-band signal."""
    require_columns(
        scores,
        (*SESSION_KEY, "close", "target_close", forecast_column),
        "the forecasts",
    )
    evaluation_exprs = {
        "prediction_error": "actual_return - predicted_return",
        "abs_error": "abs(actual_return - predicted_return)",
        "signal": five_band_signal(),
    }
    return (
        scores.filter(f"target_close IS NOT NULL AND {forecast_column} IS NOT NULL")
        .withColumns(
            to_column_map(
                {
                    "predicted_return": forecast_column,
                    "actual_return": return_from_close("target_close"),
                }
            )
        )
        .withColumns(to_column_map(evaluation_exprs))
    )


def build_price_forecast_rows(forecasts: DataFrame) -> DataFrame:
    """Return each settled price forecast with its outcome, directional correctness and percentage error."""
    report = forecasts.withColumn(
        "direction_correct", is_same_direction().cast("int")
    ).selectExpr(
        "trading_date AS prediction_date",
        "target_date",
        "symbol",
        "target_close AS real_close",
        "predicted_close",
        "actual_return",
        "predicted_return",
        "direction_correct",
        "predicted_close - target_close AS price_error",
        "try_divide(100 * abs(predicted_close - target_close), abs(target_close)) AS error_pct",
    )
    return report.withColumn(
        "accuracy_pct", expr("if(error_pct > 100, 0, 100 - error_pct)")
    )


def build_price_accuracy_rows(forecasts: DataFrame) -> DataFrame:
    """Return the accuracy of each settled price forecast, reported on its target date."""
    metric_columns = (
        "real_close",
        "predicted_close",
        "price_error",
        "error_pct",
        "accuracy_pct",
    )
    return build_price_forecast_rows(forecasts).selectExpr(
        "target_date AS date", "symbol", *metric_columns
    )


def build_return_forecast_rows(forecasts: DataFrame) -> DataFrame:
    """Select the published columns of settled return forecasts. The input must include ``encode_sector``."""
    metric_columns = (
        "actual_return",
        "predicted_return",
        "prediction_error",
        "abs_error",
        "signal",
    )
    return forecasts.select(
        *SESSION_KEY, "close", "volume", "encode_sector", *metric_columns
    )


def get_top_expected_returns(forecasts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` highest expected returns, even if they are negative."""
    top_forecasts = get_top_n_per_group(
        forecasts, ["trading_date"], [desc("predicted_return"), "symbol"], top_n
    )
    metric_columns = ("predicted_close", "predicted_return", "actual_return")
    return top_forecasts.selectExpr(
        "trading_date AS prediction_date",
        "rank",
        "symbol",
        "target_date",
        *metric_columns,
    )


def summarize_forecast_days(scores: DataFrame) -> DataFrame:
    """Summarize price forecasts per day: count, mean, exact median and target date (``Multiple`` if not unique)."""
    forecasts = scores.filter("predicted_close IS NOT NULL").withColumnRenamed(
        "trading_date", "prediction_date"
    )
    quantiles_by_day = exact_quantiles(
        forecasts, "prediction_date", "predicted_close", [0.5]
    )
    medians = create_local_df(
        scores.sparkSession,
        [(day, median) for day, (median,) in quantiles_by_day.items()],
        "prediction_date date, median_predicted_close double",
    )
    agg_exprs = {
        "num_symbols": "count(*)",
        "avg_predicted_close": "avg(predicted_close)",
        "target_date": "if(min(target_date) = max(target_date), string(min(target_date)), 'Multiple')",
    }
    summary = (
        forecasts.groupBy("prediction_date")
        .agg(*to_aliased_columns(agg_exprs))
        .join(medians, "prediction_date")
    )
    return summary.select(
        "prediction_date",
        "num_symbols",
        "avg_predicted_close",
        "median_predicted_close",
        "target_date",
    )


def rank_extreme_forecasts(forecasts: DataFrame, top_n: int = 10) -> DataFrame:
    """Build three ranked lists across all dates: highest predicted return, lowest, and largest absolute error."""
    candidates = forecasts.select(
        *SESSION_KEY, "predicted_return", "actual_return", "abs_error"
    )
    sort_orders = {
        "best": desc("predicted_return"),
        "worst": asc("predicted_return"),
        "largest_error": desc("abs_error"),
    }
    rankings = {
        name: get_top_n_rows(candidates, [order, *SESSION_KEY], top_n)
        for name, order in sort_orders.items()
    }
    return union_named_lists(rankings).select("list_name", "rank", *candidates.columns)


def count_by_bin(
    df: DataFrame, column: str, bin_edges: Sequence[float] = RETURN_BIN_EDGES
) -> DataFrame:
    """Count non-null values per bin. Bins are right-inclusive, the outer two are unbounded, and empty bins are kept."""

    def build_bin_exprs(bin_no: int, lower: str, upper: str) -> dict[str, str]:
        in_bin = f"coalesce({column} > {lower}, true) AND coalesce({column} <= {upper}, true)"
        return {
            "bin_no": str(bin_no),
            "lower_bound": lower,
            "upper_bound": upper,
            "row_count": f"count_if({in_bin})",
        }

    bounds = pairwise(map(sql_double, (None, *bin_edges, None)))
    return df.dropna(subset=column).select(
        rows_of(build_bin_exprs(bin_no, *pair) for bin_no, pair in enumerate(bounds, 1))
    )
