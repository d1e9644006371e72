"""Error metrics for price and return forecasts against a no-change baseline. Each function takes a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.formulas import to_column_map, to_aliased_columns
from candlemill.functions.signals import is_same_direction


def compute_price_error_metrics(
    forecasts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute price and return error metrics for price forecasts with known outcomes; ``mape`` is a percentage."""
    error_exprs = {
        "error": "predicted_close - target_close",
        "return_error": "predicted_return - actual_return",
        "move": "target_close - close",
        "agrees": is_same_direction(),
    }
    metric_exprs = {
        "row_count": "count(*)",
        "mae": "avg(abs(error))",
        "rmse": "sqrt(avg(error * error))",
        "mape": "avg(abs(try_divide(100 * error, target_close)))",
        "r2": "1 - try_divide(avg(error * error), var_pop(target_close))",
        "return_mae": "avg(abs(return_error))",
        "return_rmse": "sqrt(avg(return_error * return_error))",
        "directional_accuracy": "100 * avg(int(agrees))",
        "baseline_mae": "avg(abs(move))",
        "baseline_rmse": "sqrt(avg(move * move))",
        "baseline_mape": "avg(abs(try_divide(100 * move, target_close)))",
        "baseline_return_mae": "avg(abs(actual_return))",
        "baseline_return_rmse": "sqrt(avg(actual_return * actual_return))",
    }
    return (
        forecasts_df.withColumns(to_column_map(error_exprs))
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(metric_exprs))
    )


def compute_return_error_metrics(
    forecasts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics for return forecasts with known outcomes; ``mape`` is a fraction and skips zero actuals."""
    metric_exprs = {
        "row_count": "count(*)",
        "mae": "avg(abs_error)",
        "rmse": "sqrt(avg(abs_error * abs_error))",
        "max_abs_error": "max(abs_error)",
        "r2": "1 - try_divide(avg(abs_error * abs_error), var_pop(actual_return))",
        "mape": "avg(try_divide(abs_error, abs(actual_return)))",
        "sign_accuracy": "100 * avg(int(signum(actual_return) = signum(predicted_return)))",
        "baseline_mae": "avg(abs(actual_return))",
        "baseline_rmse": "sqrt(avg(actual_return * actual_return))",
        "avg_predicted": "avg(predicted_return)",
        "min_predicted": "min(predicted_return)",
        "max_predicted": "max(predicted_return)",
        "positive_ratio": "avg(int(predicted_return > 0))",
    }
    return forecasts_df.groupBy(*group_cols).agg(*to_aliased_columns(metric_exprs))
