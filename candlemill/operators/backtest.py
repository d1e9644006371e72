"""Backtests for strategies that buy the highest-scoring stocks each day.

Inputs have one row per symbol and ``trading_date``, with ``close`` and the future ``target_close``. That return
spans several sessions but is compounded and annualized as if it were daily. This exaggerates both gains and
losses, so use the results to compare strategies and not to estimate actual account returns.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
)

from candlemill.functions.formulas import (
    to_column_map,
    to_aliased_columns,
    rows_of,
    sql_double,
)
from candlemill.functions.signals import return_from_close
from candlemill.operators.frames import union_all
from candlemill.operators.ranking import get_top_n_per_group
from candlemill.sources.literals import create_local_df

SESSIONS_PER_YEAR = 252

_THRESHOLD_COLUMNS = ["min_volume", "min_close"]
_TIER_COLUMNS = ["volume_tier", "close_tier"]

# Maps each cumulative return column to the daily return column that it compounds.
_CUMULATIVE_RETURN_SOURCES = {
    "cumulative_return": "daily_return",
    "cumulative_return_net": "daily_return_net",
    "benchmark_cumulative_return": "benchmark_return",
}


@dataclass(frozen=True)
class Strategy:
    """A daily strategy that buys up to ``top_k`` stocks meeting the volume, price and score thresholds."""

    top_k: int
    min_volume: int = 0
    min_close: float = 0.0
    min_score: float = 0.0
    transaction_cost_rate: float = 0.001
    slippage_rate: float = 0.001

    def __post_init__(self) -> None:
        if self.top_k < 1:
            raise ValueError(f"top_k must be positive, not {self.top_k}")
        if min(self.transaction_cost_rate, self.slippage_rate) < 0:
            raise ValueError("trading costs cannot be negative")

    @property
    def round_trip_cost_rate(self) -> float:
        """The cost of entering and exiting a position, as a fraction of its value."""
        return 2 * (self.transaction_cost_rate + self.slippage_rate)

    def cost_columns(self) -> dict[str, Column]:
        """Return the cost rates as literal columns to include in results."""
        rate_names = ("transaction_cost_rate", "slippage_rate", "round_trip_cost_rate")
        return {name: lit(getattr(self, name)) for name in rate_names}

    def grid(self, **param_grid: Sequence[float]) -> list["Strategy"]:
        """Return a copy of this strategy for each combination of the given parameter values."""
        return [
            replace(self, **dict(zip(param_grid, values, strict=True)))
            for values in product(*param_grid.values())
        ]


@dataclass(frozen=True)
class TopKBacktest:
    """A joint backtest of one or more strategies over ``scored``, ranking stocks by the ``score`` column.

    Only rows matching the ``candidate`` predicate can be bought; the benchmark is the mean return of all rows meeting
    the volume and price thresholds. Scan cost is independent of the number of strategies: each row is bucketed into
    one tier by the highest thresholds it meets, and only a tier's daily totals and top rows are repeated per strategy.
    """

    scored: DataFrame
    score: str
    strategies: Sequence[Strategy]
    candidate: str = "true"

    def daily(self) -> DataFrame:
        """Return selected symbols and daily and cumulative returns for each strategy and day with eligible rows."""
        return self._curves().selectExpr(
            *(self._settings() if len(self.strategies) > 1 else ()),
            "trading_date",
            "array_join(picks.symbol, ',') AS selected_symbols",
            "selected_count",
            *_CUMULATIVE_RETURN_SOURCES.values(),
            f"{_array_mean_sql('picks.score')} AS avg_{self.score}",
            *_CUMULATIVE_RETURN_SOURCES,
        )

    def metrics(self) -> DataFrame:
        """Return metrics per strategy with eligible rows, sorted by net return and then net Sharpe ratio, descending.

        Days without trades are included in the averages and the hit rate.
        """
        tier_df = self._eligible().select("symbol", *_TIER_COLUMNS).distinct()
        symbol_counts_df = (
            self._per_floor(tier_df)
            .groupBy(*_THRESHOLD_COLUMNS)
            .agg(count_distinct("symbol").alias("symbols"))
        )
        agg_exprs = {
            "eligible_rows": "sum(eligible_rows)",
            "eligible_symbols": "max(symbols)",
            "backtest_days": "count(*)",
            "trade_days": "count_if(selected_count > 0)",
            "avg_daily_return": "avg(daily_return)",
            "avg_daily_return_net": "avg(daily_return_net)",
            **{
                name: f"max_by({name}, trading_date)"
                for name in _CUMULATIVE_RETURN_SOURCES
            },
            "hit_rate": "100 * avg(int(daily_return > 0))",
            "sharpe_ratio": _annualized_sharpe_sql("daily_return"),
            "sharpe_ratio_net": _annualized_sharpe_sql("daily_return_net"),
        }
        metrics_df = (
            self._curves()
            .join(broadcast(symbol_counts_df), _THRESHOLD_COLUMNS)
            .groupBy("strategy_no", "top_k", *_THRESHOLD_COLUMNS, "min_score")
            .agg(*to_aliased_columns(agg_exprs))
            .selectExpr(*self._settings(), *agg_exprs)
        )
        sort_order = [desc("cumulative_return_net"), desc("sharpe_ratio_net")]
        return metrics_df.repartition(1).sortWithinPartitions(*sort_order)

    def _settings(self) -> list[str]:
        return ["top_k", *_THRESHOLD_COLUMNS, f"min_score AS min_{self.score}"]

    def _eligible(self) -> DataFrame:
        min_volumes = sorted({strategy.min_volume for strategy in self.strategies})
        min_closes = sorted({strategy.min_close for strategy in self.strategies})

        def build_tier_sql(column: str, thresholds: list[float]) -> str:
            cases = (
                f"WHEN {column} >= {value} THEN {value}"
                for value in map(sql_double, reversed(thresholds))
            )
            return f"CASE {' '.join(cases)} END"

        tier_exprs = {
            "volume_tier": build_tier_sql("volume", min_volumes),
            "close_tier": build_tier_sql("close", min_closes),
        }
        return (
            self.scored.filter(f"target_close IS NOT NULL AND {self.score} IS NOT NULL")
            .filter(
                f"volume >= {sql_double(min_volumes[0])} AND close >= {sql_double(min_closes[0])}"
            )
            .withColumns(
                to_column_map(
                    {**tier_exprs, "outcome": return_from_close("target_close")}
                )
            )
        )

    def _per_floor(self, tier_df: DataFrame) -> DataFrame:
        """Replicate each row once per pair of volume and price thresholds that its tier meets."""
        pairs = sorted(
            {(strategy.min_volume, strategy.min_close) for strategy in self.strategies}
        )
        thresholds = rows_of(
            {"min_volume": f"bigint({volume})", "min_close": sql_double(close)}
            for volume, close in pairs
        )
        return tier_df.select("*", thresholds).filter(
            "volume_tier >= min_volume AND close_tier >= min_close"
        )

    def _days(self) -> DataFrame:
        """Aggregate the eligible row count, mean return and ranked top candidates per day and threshold pair."""
        eligible_df = self._eligible()
        group_cols = ["trading_date", *_TIER_COLUMNS]
        max_top_k = max(strategy.top_k for strategy in self.strategies)
        top_df = get_top_n_per_group(
            eligible_df.filter(self.candidate),
            group_cols,
            [desc(self.score), "symbol"],
            max_top_k,
        )
        pick_sql = f"struct(-{self.score} AS place, symbol, {self.score} AS score, outcome) AS pick"
        totals_df = eligible_df.groupBy(*group_cols).agg(
            *to_aliased_columns({"tier_rows": "count(*)", "outcomes": "sum(outcome)"})
        )
        agg_exprs = {
            "eligible_rows": "sum(tier_rows)",
            "benchmark_return": "sum(outcomes) / sum(tier_rows)",
            # The collected list is bounded by ``max_top_k`` entries per tier.
            "ranked": "sort_array(collect_list(pick))",
        }
        tier_df = union_all([top_df.selectExpr(*group_cols, pick_sql), totals_df])
        return (
            self._per_floor(tier_df)
            .groupBy("trading_date", *_THRESHOLD_COLUMNS)
            .agg(*to_aliased_columns(agg_exprs))
        )

    def _curves(self) -> DataFrame:
        strategies_df = create_local_df(
            self.scored.sparkSession,
            [
                (
                    i,
                    strategy.top_k,
                    strategy.min_volume,
                    strategy.min_close,
                    strategy.min_score,
                    strategy.round_trip_cost_rate,
                )
                for i, strategy in enumerate(self.strategies)
            ],
            "strategy_no int, top_k int, min_volume bigint, min_close double, min_score double, cost double",
        )
        portfolio_exprs = {
            "selected_count": "bigint(size(picks))",
            "daily_return": _array_mean_sql("picks.outcome"),
        }
        return (
            self._days()
            .join(broadcast(strategies_df), _THRESHOLD_COLUMNS)
            .withColumn(
                "picks",
                expr(
                    "filter(slice(ranked, 1, top_k), pick -> pick.score >= min_score)"
                ),
            )
            .withColumns(to_column_map(portfolio_exprs))
            .withColumn(
                "daily_return_net",
                expr("daily_return - if(selected_count > 0, cost, 0)"),
            )
            .withColumns(
                {
                    name: _equity_curve(return_col, "strategy_no") - 1
                    for name, return_col in _CUMULATIVE_RETURN_SOURCES.items()
                }
            )
        )


def backtest_top_n_holdings(
    forecasts_df: DataFrame, sizes: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return daily results of holding the ``top_n`` stocks by ``predicted_return``, without thresholds or costs.

    Drawdown is measured from the running equity peak, which starts at the first day's equity rather than at 1.
    Each ``by`` group is a separate portfolio.
    """
    if min(sizes) < 1:
        raise ValueError(f"portfolio sizes must be positive, not {sizes}")
    agg_exprs = {
        "selected_count": "count(*)",
        "avg_predicted_return": "avg(predicted_return)",
        "avg_actual_return": "avg(actual_return)",
        "win_rate": "avg(int(actual_return > 0))",
    }
    return (
        get_top_n_per_group(
            forecasts_df,
            [*by, "trading_date"],
            [desc("predicted_return"), "symbol"],
            max(sizes),
        )
        .withColumn("top_n", explode(lit(sorted(set(sizes)))))
        .filter("rank <= top_n")
        .groupBy(*by, "top_n", "trading_date")
        .agg(*to_aliased_columns(agg_exprs))
        .withColumn("equity", _equity_curve("avg_actual_return", *by, "top_n"))
        .withColumn("peak", F.max("equity").over(_so_far(*by, "top_n")))
        .withColumns(
            to_column_map(
                {
                    "cumulative_return": "equity - 1",
                    "drawdown": "try_divide(equity, peak) - 1",
                }
            )
        )
        .drop("equity", "peak")
    )


def compute_holding_metrics(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize ``backtest_top_n_holdings`` per size: mean return, win rate, max drawdown and unannualized Sharpe."""
    agg_exprs = {
        "avg_return": "avg(avg_actual_return)",
        "win_rate": "avg(int(avg_actual_return > 0))",
        "max_drawdown": "min(drawdown)",
        "sharpe_ratio": f"if(count(*) > 1, {_sharpe_sql('avg_actual_return')}, NULL)",
    }
    return daily_df.groupBy(*by, "top_n").agg(*to_aliased_columns(agg_exprs))


def backtest_best_buy_signal(buy_signals_df: DataFrame) -> DataFrame:
    """Backtest buying only the BUY signal with the largest margin each day. Days without a signal are omitted."""
    columns = {
        "score": "buy_sell_margin",
        "strategy_return": return_from_close("target_close"),
    }
    scored_df = buy_signals_df.select(
        "trading_date", "symbol", *to_aliased_columns(columns)
    )
    top_df = get_top_n_per_group(
        scored_df, ["trading_date"], [desc("score"), "symbol"], 1
    ).drop("rank")
    return top_df.withColumn("cumulative_return", _equity_curve("strategy_return") - 1)


def summarize_best_signal_backtest(
    daily_df: DataFrame, buy_signals_df: DataFrame
) -> DataFrame:
    """Summarize ``backtest_best_buy_signal`` in one row. All metrics are zero if there were no trades."""
    agg_exprs = {
        "trade_days": "count(*)",
        "hit_rate": "zeroifnull(avg(int(strategy_return > 0)))",
        "average_return": "zeroifnull(avg(strategy_return))",
        "cumulative_return": "zeroifnull(max_by(cumulative_return, trading_date))",
        "sharpe_ratio": _annualized_sharpe_sql("strategy_return"),
    }
    return daily_df.agg(*to_aliased_columns(agg_exprs)).select(
        buy_signals_df.agg(count("*")).scalar().alias("buy_signal_rows"), "*"
    )


def _array_mean_sql(array_expr: str) -> str:
    """Build a SQL expression for the mean of an array, or 0 if it is empty."""
    return f"aggregate({array_expr}, double(0), (total, value) -> total + value) / greatest(size({array_expr}), 1)"


def _so_far(*partition_cols: str) -> WindowSpec:
    """Build a cumulative window. Each partition has one row per day, so the date range bounds its size."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("trading_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _equity_curve(return_col: str, *partition_cols: str) -> Column:
    return F.product(expr(f"1 + {return_col}")).over(_so_far(*partition_cols))


def _sharpe_sql(return_col: str) -> str:
    return f"zeroifnull(try_divide(avg({return_col}), stddev_samp({return_col})))"


def _annualized_sharpe_sql(return_col: str) -> str:
    return f"{_sharpe_sql(return_col)} * sqrt({SESSIONS_PER_YEAR})"
