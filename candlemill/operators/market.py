"""Market views for dashboards: dataset size and quality, daily totals, leaderboards and sector rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc

from candlemill.functions import bar_rules
from candlemill.functions.formulas import to_aliased_columns, sql_name
from candlemill.operators.browse import tidy_symbols
from candlemill.operators.frames import union_named_lists
from candlemill.operators.ranking import get_top_n_rows
from candlemill.operators.sessions import DAY_BIT_EXPR, MONTH_EXPR
from candlemill.operators.symbols import join_dimension, sector_or_unknown
from candlemill.schemas import VALUE_COLUMNS


def compute_price_quality_metrics(prices: DataFrame) -> DataFrame:
    """Summarize ``to_price_rows`` output in one row: size, date range, rule violations, duplicates and sessions.

    All counts come from one scan. Daily bars are pre-aggregated to one row per symbol and month before the shuffle.
    """
    violations = {
        "non_positive_prices": bar_rules.non_positive_price(),
        "negative_volume": bar_rules.negative_volume(),
        "invalid_ohlc": bar_rules.outside_range(),
    }
    is_complete = " AND ".join(
        [
            "symbol != ''",
            *(f"nanvl({name}, NULL) IS NOT NULL" for name in VALUE_COLUMNS),
        ]
    )
    time_of_day_exprs = {
        "total_rows": "count(*)",
        "min_date": "min(trading_date)",
        "max_date": "max(trading_date)",
        **{name: count_if(condition) for name, condition in violations.items()},
        "duplicate_keys": f"count(*) - bit_count(bit_or({DAY_BIT_EXPR}))",
        "session_days": f"bit_or(if({is_complete}, {DAY_BIT_EXPR}, 0))",
    }
    rollup_exprs = {
        "total_rows": "zeroifnull(sum(total_rows))",
        "min_date": "min(min_date)",
        "max_date": "max(max_date)",
        **{
            name: f"zeroifnull(sum({name}))" for name in (*violations, "duplicate_keys")
        },
    }
    return (
        prices.groupBy(
            "symbol",
            *to_aliased_columns(
                {
                    "month": MONTH_EXPR,
                    "time": "date - cast(trading_date AS timestamp_ntz)",
                }
            ),
        )
        .agg(*to_aliased_columns(time_of_day_exprs))
        .groupBy("symbol", "month")
        .agg(
            *to_aliased_columns(
                {**rollup_exprs, "sessions": "bit_count(bit_or(session_days))"}
            )
        )
        .agg(
            *to_aliased_columns(
                {
                    **rollup_exprs,
                    "total_symbols": "count(DISTINCT symbol)",
                    "sessions": "zeroifnull(sum(sessions))",
                }
            )
        )
        .select("total_rows", "total_symbols", *list(rollup_exprs)[1:], "sessions")
    )


def compute_daily_totals(prices: DataFrame, days: int = 180) -> DataFrame:
    """Compute total volume and mean close over all price rows for each of the latest ``days`` trading dates."""
    totals = prices.groupBy("trading_date").agg(
        *to_aliased_columns({"total_volume": "sum(volume)", "avg_close": "avg(close)"})
    )
    return totals.orderBy(desc("trading_date")).limit(days)


def rank_sectors_by_return(
    features: DataFrame, companies: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the ``top_n`` sectors by mean five-session return, given one day's feature rows."""
    sectors = (
        join_dimension(features.dropna(subset="return_5d"), companies, "sector")
        .groupBy(sector_or_unknown(), "trading_date")
        .agg(
            *to_aliased_columns(
                {"avg_return_5d": "avg(return_5d)", "stock_count": "count(*)"}
            )
        )
    )
    ranked = get_top_n_rows(sectors, [desc("avg_return_5d"), "sector"], top_n)
    return ranked.select(
        "sector", "rank", "trading_date", "avg_return_5d", "stock_count"
    )


def build_leaderboards(
    features: DataFrame,
    prices: DataFrame,
    top_n: int = 10,
    total_volume_top_n: int = 15,
) -> DataFrame:
    """Build five leaderboards from one day's feature rows and price rows.

    ``volume`` ranks by the session bar only, while ``total_volume`` sums all of the day's bars.
    """

    def build_leaderboard(
        df: DataFrame, metric: str, order_by: Sequence[Column], limit: int = top_n
    ) -> DataFrame:
        ranked = get_top_n_rows(df, [*order_by, "symbol"], limit)
        return ranked.selectExpr("rank", "symbol", "close", f"{metric} AS metric_value")

    movers = features.dropna(subset="return_5d")
    symbol_totals = prices.groupBy("symbol").agg(
        *to_aliased_columns({"volume": "sum(volume)", "close": "avg(close)"})
    )
    return union_named_lists(
        {
            "gainers": build_leaderboard(movers, "return_5d", [desc("return_5d")]),
            "losers": build_leaderboard(movers, "return_5d", [asc("return_5d")]),
            "volume": build_leaderboard(features, "volume", [desc("volume")]),
            "volatility": build_leaderboard(
                features,
                "volatility_20d",
                [desc("volatility_20d"), F.abs("return_5d").desc()],
            ),
            "total_volume": build_leaderboard(
                symbol_totals, "volume", [desc("volume")], total_volume_top_n
            ),
        }
    )


def pivot_prices_by_symbol(prices: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Pivot prices to one row per day with ``close_<symbol>`` (last close) and ``volume_<symbol>`` (total volume)."""
    selected_symbols = tidy_symbols(symbols)
    sort_key = "struct(date, row_seq)" if "row_seq" in prices.columns else "date"
    agg_exprs = {
        "close": f"max_by(close, if(close IS NULL, NULL, {sort_key}))",
        "volume": "zeroifnull(sum(volume))",
    }
    daily = (
        prices.filter(col("symbol").isin(selected_symbols))
        .groupBy("trading_date", "symbol")
        .agg(*to_aliased_columns(agg_exprs))
    )
    pivoted = (
        daily.groupBy("trading_date")
        .pivot("symbol", selected_symbols)
        .agg(*to_aliased_columns({name: f"max({name})" for name in agg_exprs}))
    )
    columns = {
        f"{name}_{symbol.lower()}": sql_name(f"{symbol}_{name}")
        for name in agg_exprs
        for symbol in selected_symbols
    }
    return pivoted.select("trading_date", *to_aliased_columns(columns))
