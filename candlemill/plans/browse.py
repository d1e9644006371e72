"""Jobs to browse, profile and export any warehouse table, defaulting to the price table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import browse
from candlemill.operators.skew import scan_position
from candlemill.plans.market_data import PRICES_TABLE, MarketData
from candlemill.schemas import PRICE_TABLE_SCHEMA


def table_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = PRICES_TABLE,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Filter a table by symbols and date range, keeping only the latest ``limit`` rows if a limit is given."""
    df = _read_table(MarketData(spark, data_dir, warehouse_dir), table)
    return browse.slice_table(df, symbols, start, end, limit=limit)


def table_extent(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = PRICES_TABLE,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the row count, symbol count and date range of a table or slice, as a preview before fetching rows."""
    return browse.table_extent(
        table_rows(spark, data_dir, warehouse_dir, table, symbols, start, end)
    )


def table_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = PRICES_TABLE,
    symbols: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Profile a table or slice: most frequent strings, value ranges, and the riskiest and most promising symbols."""
    return browse.profile_table(
        table_rows(spark, data_dir, warehouse_dir, table, symbols, start, end)
    )


def export_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    table: str = PRICES_TABLE,
    file_format: str = "csv",
) -> DataFrame:
    """Export a table to CSV or JSON in key order, for tools without Parquet support, and read the export back."""
    market = MarketData(spark, data_dir, warehouse_dir)
    df = _read_table(market, table)
    sort_keys = [*browse.key_columns(df), scan_position()]
    return market.warehouse.replace(
        f"exports/{table.replace('/', '_')}", df, sort_keys, file_format=file_format
    )


def _read_table(market: MarketData, table: str) -> DataFrame:
    return (
        market.prices.select(*PRICE_TABLE_SCHEMA)
        if table == PRICES_TABLE
        else market.warehouse.read(table)
    )


JOBS = (table_rows, table_extent, table_profile, export_table)
