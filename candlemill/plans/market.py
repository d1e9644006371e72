"""Read-only market dashboard views, using the warehouse's prices and features when available."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from candlemill.operators import browse, market
from candlemill.plans.market_data import FEATURES_TABLE, MarketData
from candlemill.sources.scratch import materialize

COMPARED_SYMBOLS = ("DSKW00", "LTCL00", "MKTX9")


def market_overview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row with the price table's size, date range and quality metrics, plus feature row and sector counts."""
    data = MarketData(spark, data_dir, warehouse_dir)
    count_columns = {
        "sector_count": data.companies.agg(count_distinct("sector")).scalar()
    }
    if data.warehouse.exists(FEATURES_TABLE):
        count_columns["feature_rows"] = data.features().agg(count("*")).scalar()
    return (
        market.compute_price_quality_metrics(data.prices)
        .withColumnRenamed("sessions", "feature_rows")
        .withColumns(count_columns)
    )


def market_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: int = 180,
) -> DataFrame:
    """Return the total volume and mean close for each of the latest ``days`` trading days."""
    return market.compute_daily_totals(
        MarketData(spark, data_dir, warehouse_dir).latest_prices(days), days
    )


def sector_performance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Rank sectors by mean five-session return on ``day`` (default: latest)."""
    data = MarketData(spark, data_dir, warehouse_dir)
    return market.rank_sectors_by_return(
        data.indicators_on(day, lookback=6), data.companies
    )


def market_leaders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the top gainers, top losers, most volatile and most traded stocks on ``day`` (default: latest)."""
    data = MarketData(spark, data_dir, warehouse_dir)
    return market.build_leaderboards(
        materialize(data.indicators_on(day, lookback=21)), data.prices_on(day)
    )


def symbol_price_matrix(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    symbols: Sequence[str] = COMPARED_SYMBOLS,
) -> DataFrame:
    """Pivot the daily close and volume of the given symbols into per-symbol columns."""
    return market.pivot_prices_by_symbol(
        MarketData(spark, data_dir, warehouse_dir).prices, symbols
    )


def distinct_symbols_and_dates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    symbol: str | None = None,
) -> DataFrame:
    """Return the distinct symbols and latest trading dates as filter options, optionally for a single symbol."""
    return browse.filter_choices(
        browse.slice_table(
            MarketData(spark, data_dir, warehouse_dir).session_keys, symbol
        )
    )


JOBS = (
    market_overview,
    market_daily,
    sector_performance,
    market_leaders,
    symbol_price_matrix,
    distinct_symbols_and_dates,
)
