"""Compare forecast models by error, daily ranking quality and backtest returns.

Inputs have one row per ``model_name``, ``trading_date`` and symbol, with ``predicted_return`` and ``actual_return``.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, desc, expr

from candlemill.functions.formulas import to_aliased_columns
from candlemill.operators.backtest import (
    backtest_top_n_holdings,
    compute_holding_metrics,
)
from candlemill.operators.forecasts import get_settled_return_forecasts
from candlemill.operators.ranking import get_top_n_per_group, with_mean_ranks
from candlemill.operators.regression_metrics import compute_return_error_metrics
from candlemill.schemas import SESSION_KEY
from candlemill.session import run_concurrently
from candlemill.sources.scratch import materialize

_MODEL_KEY = ["model_name"]
_MODEL_DAY_KEY = [*_MODEL_KEY, "trading_date"]


def get_common_forecasts(scores: DataFrame, models: Mapping[str, Column]) -> DataFrame:
    """Return each model's predicted return for the settled rows where every model has a forecast."""
    id_columns = [*SESSION_KEY, "close", "target_close"]
    complete_rows = scores.select(*id_columns, *to_aliased_columns(models)).dropna(
        subset=list(models)
    )
    return get_settled_return_forecasts(
        complete_rows.unpivot(
            id_columns, list(models), "model_name", "predicted_return"
        )
    )


def compare_models(forecasts: DataFrame, top_n: int) -> DataFrame:
    """Compute each model's error metrics, rank correlation and the performance of its daily ``top_n`` picks."""
    error_metrics = compute_return_error_metrics(forecasts, _MODEL_KEY).select(
        *_MODEL_KEY, "row_count", "mae", "sign_accuracy"
    )
    metric_dfs = run_concurrently(
        forecasts.sparkSession,
        lambda: compute_rank_correlation(forecasts),
        lambda: evaluate_top_picks(forecasts, top_n),
    )
    return _join_model_metrics(error_metrics, *metric_dfs)


def compute_rank_correlation(forecasts: DataFrame) -> DataFrame:
    """Compute ``rank_ic`` per model: the mean daily Spearman correlation of predicted and actual returns.

    Days on which either return is constant have no correlation and are excluded from ``ic_days``.
    """
    return_columns = ["predicted_return", "actual_return"]
    ranked = with_mean_ranks(
        forecasts.select(*_MODEL_DAY_KEY, "symbol", *return_columns),
        _MODEL_DAY_KEY,
        return_columns,
        ["symbol"],
    )
    predicted, actual = (f"{name}_rank" for name in return_columns)
    # Merging partial aggregates can give a constant column a tiny variance, so compare min and max instead.
    has_variance = (
        f"min({predicted}) < max({predicted}) AND min({actual}) < max({actual})"
    )
    correlation = f"try_divide(covar_pop({predicted}, {actual}), stddev_pop({predicted}) * stddev_pop({actual}))"
    daily_ic = ranked.groupBy(*_MODEL_DAY_KEY).agg(
        expr(f"if({has_variance}, {correlation}, NULL) AS ic")
    )
    return daily_ic.groupBy(*_MODEL_KEY).agg(
        *to_aliased_columns({"ic_days": "count(ic)", "rank_ic": "avg(ic)"})
    )


def evaluate_top_picks(forecasts: DataFrame, top_n: int) -> DataFrame:
    """Compute each model's mean daily precision at ``top_n`` and the backtest results of holding those picks.

    Ties are broken by symbol. Days with fewer than ``top_n`` stocks use all of them.
    """

    def get_top_n_by(column: str) -> DataFrame:
        return get_top_n_per_group(
            forecasts, _MODEL_DAY_KEY, [desc(column), "symbol"], top_n
        )

    join_keys = [*_MODEL_DAY_KEY, "symbol"]
    actual_top_n = get_top_n_by("actual_return").selectExpr(*join_keys, "true AS won")
    picks = get_top_n_by("predicted_return").select(
        *join_keys, "predicted_return", "actual_return"
    )
    picks = materialize(picks.join(actual_top_n, join_keys, "left"))
    daily_precision = picks.groupBy(*_MODEL_DAY_KEY).agg(
        expr("count(won) / count(*) AS share")
    )
    backtest_days = backtest_top_n_holdings(picks, [top_n], _MODEL_KEY)
    return _join_model_metrics(
        daily_precision.groupBy(*_MODEL_KEY).agg(
            avg("share").alias(f"precision_at_{top_n}")
        ),
        backtest_days.groupBy(*_MODEL_KEY).agg(
            expr("max_by(cumulative_return, trading_date) AS cumulative_return")
        ),
        compute_holding_metrics(backtest_days, _MODEL_KEY).select(
            *_MODEL_KEY, "max_drawdown", "sharpe_ratio"
        ),
    )


def _join_model_metrics(*metric_dfs: DataFrame) -> DataFrame:
    return reduce(lambda left, right: left.join(right, _MODEL_KEY), metric_dfs)
