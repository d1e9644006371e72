"""Convert typed bars to price rows and sessions. A session is one bar per symbol and day, the grain of all analysis."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from candlemill.functions.cells import normalize_symbol
from candlemill.functions.formulas import to_column_map, to_aliased_columns
from candlemill.operators.ranking import deduplicate_keep_last, get_top_n_per_group
from candlemill.schemas import (
    PRICE_TABLE_SCHEMA,
    SESSION_KEY,
    VALUE_COLUMNS,
    require_columns,
)

# Window spec over a symbol's sessions. Offsets and frames count sessions, not calendar days.
SESSION_WINDOW_SPEC = "PARTITION BY symbol ORDER BY trading_date"

# Encode the days of a month as a bitmask to count distinct days without shuffling one row per day.
MONTH_EXPR = "trunc(trading_date, 'month')"
DAY_BIT_EXPR = "shiftleft(1L, day(trading_date))"


def to_price_rows(bars_df: DataFrame) -> DataFrame:
    """Drop bars with a null symbol or date, normalize symbols and add ``trading_date``. Duplicates and invalid values are kept."""
    require_columns(bars_df, PRICE_TABLE_SCHEMA, "the price input")
    keyed_df = bars_df.filter("symbol IS NOT NULL AND date IS NOT NULL")
    return keyed_df.withColumns(
        to_column_map({"symbol": normalize_symbol(), "trading_date": "date(date)"})
    )


def filter_complete_bars(bars_df: DataFrame) -> DataFrame:
    """Return the price rows that have all five OHLCV values and a non-blank symbol."""
    return (
        to_price_rows(bars_df).dropna(subset=list(VALUE_COLUMNS)).filter("symbol != ''")
    )


def get_latest_bar_per_day(bars_df: DataFrame) -> DataFrame:
    """Keep the latest bar per symbol and day from ``filter_complete_bars`` output; ``row_seq``, if present, breaks ties."""
    return deduplicate_keep_last(
        bars_df,
        SESSION_KEY,
        ["date", "row_seq"] if "row_seq" in bars_df.columns else ["date"],
    )


def sessions(bars_df: DataFrame) -> DataFrame:
    """Return one OHLCV row per symbol and ``trading_date``.

    This removes the skew from frequently polled symbols: downstream, each symbol has at most one row per calendar
    day, so windows partitioned by symbol are safe at any scale.
    """
    return get_latest_bar_per_day(filter_complete_bars(bars_df)).select(
        *SESSION_KEY, *VALUE_COLUMNS
    )


def get_latest_sessions(sessions_df: DataFrame, num_sessions: int) -> DataFrame:
    """Return each symbol's last ``num_sessions`` sessions; ``age`` is 1 for the latest."""
    return get_top_n_per_group(
        sessions_df, ["symbol"], [desc("trading_date")], num_sessions, "age"
    )


def get_sessions_with_padding(
    sessions_df: DataFrame,
    start_date: date,
    end_date: date,
    lookback: int,
    lookahead: int,
) -> DataFrame:
    """Return the sessions in the date range, plus at least ``lookback`` earlier and ``lookahead`` later ones per symbol.

    Padding is counted in sessions, so it spans trading halts of any length.
    """
    start_condition = f"lead(trading_date >= DATE '{start_date}', {lookback}, true) OVER ({SESSION_WINDOW_SPEC})"
    end_condition = f"lag(trading_date <= DATE '{end_date}', {lookahead}, true) OVER ({SESSION_WINDOW_SPEC})"
    return (
        sessions_df.withColumn("_near", expr(f"{start_condition} AND {end_condition}"))
        .filter("_near")
        .drop("_near")
    )


def get_recent_date_ranges(bars_df: DataFrame, num_sessions: int) -> DataFrame:
    """Return the ``first_day`` and ``last_day`` of a range covering each symbol's last ``num_sessions`` sessions.

    Expects the output of ``filter_complete_bars``. Ranges cover whole months, so they may include extra sessions.
    """
    monthly_exprs = {
        "days": f"bit_count(bit_or({DAY_BIT_EXPR}))",
        "first": "min(trading_date)",
        "last": "max(trading_date)",
    }
    monthly_df = bars_df.groupBy("symbol", expr(MONTH_EXPR)).agg(
        *to_aliased_columns(monthly_exprs)
    )
    later_days = expr("sum(days) OVER (PARTITION BY symbol ORDER BY first DESC) - days")
    recent_months_df = monthly_df.withColumn("later_days", later_days).filter(
        col("later_days") < num_sessions
    )
    return recent_months_df.groupBy("symbol").agg(
        *to_aliased_columns({"first_day": "min(first)", "last_day": "max(last)"})
    )


def trailing_window_sql(window_size: int) -> str:
    """Return the SQL spec for a trailing window of ``window_size`` sessions, including the current one."""
    return f"({SESSION_WINDOW_SPEC} ROWS {window_size - 1} PRECEDING)"
