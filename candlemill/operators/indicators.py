"""Technical indicators over sessions. All windows share the same partitioning and sort order."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from candlemill.functions.formulas import to_column_map
from candlemill.operators.sessions import (
    SESSION_WINDOW_SPEC,
    trailing_window_sql,
    get_latest_sessions,
)
from candlemill.operators.symbols import join_dimension
from candlemill.schemas import (
    FEATURE_TABLE_SCHEMA,
    INDICATOR_COLUMNS,
    SESSION_KEY,
    VALUE_COLUMNS,
    require_columns,
)

SESSIONS_PER_WEEK = 5

# Lookback required by the longest indicator, the 50-session moving average.
LOOKBACK_SESSIONS = 50

# Indicators derived from other columns in the same row.
RATIO_EXPRS = {
    "price_vs_ma20": "try_divide(close, ma_20) - 1",
    "ma5_vs_ma20": "try_divide(ma_5, ma_20) - 1",
    "volatility_change": "try_divide(volatility_5d, volatility_20d) - 1",
    "drawdown_20d": "try_divide(close, rolling_max_20d) - 1",
    "volume_ratio_5_20": "try_divide(volume_ma_5, volume_ma_20)",
    "daily_range": "try_divide(high - low, close)",
    "body_ratio": "if(high = low, 0.0, abs(close - open) / (high - low))",
    "close_position": "if(high = low, 0.5, (close - low) / (high - low))",
}


def with_indicators(daily: DataFrame) -> DataFrame:
    """Add the 22 indicators to each session. An indicator is null until its window is full, or on division by zero.

    Spark recomputes a sliding window aggregate for every row, so the long moving averages and the rolling maximum
    are built from weekly aggregates: ten lookups instead of fifty additions for the 50-session moving average.
    """
    require_columns(daily, (*SESSION_KEY, *VALUE_COLUMNS), "the session table")
    base_exprs = {
        **{
            f"return_{span}d": f"try_divide(close, {_lag_sql('close', span)}) - 1"
            for span in (1, 3, 5, 10, 20)
        },
        "volume_change_1d": f"try_divide(volume, {_lag_sql('volume', 1)}) - 1",
        "week_closes": _rolling_sql("sum", "close", SESSIONS_PER_WEEK),
        "week_volume": _rolling_sql("sum", "volume", SESSIONS_PER_WEEK),
        "week_high": _rolling_sql("max", "close", SESSIONS_PER_WEEK),
    }
    weekly_highs = _weekly_lag_exprs("week_high", 20)
    rolling_exprs = {
        **{
            f"ma_{span}": _moving_average_sql("week_closes", span)
            for span in (5, 20, LOOKBACK_SESSIONS)
        },
        **{
            f"volume_ma_{span}": _moving_average_sql("week_volume", span)
            for span in (5, 20)
        },
        **{
            f"volatility_{span}d": _rolling_sql("stddev_samp", "return_1d", span)
            for span in (5, 20)
        },
        "rolling_max_20d": f"if({weekly_highs[-1]} IS NULL, NULL, greatest({', '.join(weekly_highs)}))",
    }
    derived = daily.withColumns(to_column_map(base_exprs)).withColumns(
        to_column_map(rolling_exprs)
    )
    return derived.withColumns(to_column_map(RATIO_EXPRS)).select(
        *daily.columns, *INDICATOR_COLUMNS
    )


def get_derivable_ratios(columns: Sequence[str]) -> dict[str, str]:
    """Return the ``RATIO_EXPRS`` entries whose output and input columns are all in ``columns``."""
    missing = {*VALUE_COLUMNS, *INDICATOR_COLUMNS} - {*columns}
    return {
        name: sql
        for name, sql in RATIO_EXPRS.items()
        if missing.isdisjoint([name, *re.findall(r"\w+", sql)])
    }


def latest_indicators(daily: DataFrame, lookback: int = LOOKBACK_SESSIONS) -> DataFrame:
    """Return each symbol's latest session with indicators. Those needing more than ``lookback`` sessions are null."""
    return (
        with_indicators(get_latest_sessions(daily, lookback))
        .filter("age = 1")
        .drop("age")
    )


def with_sector_code(daily: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Add ``encode_sector``, which is null in every row if no dimension table is given."""
    if dimension is None:
        return daily.withColumn("encode_sector", lit(None).cast("int"))
    return join_dimension(daily, dimension, "encode_sector")


def build_features(
    daily: DataFrame, dimension: DataFrame | None = None, num_buckets: int | None = None
) -> DataFrame:
    """Build the feature table shared by all models: sessions with their sector code and indicators.

    If ``num_buckets`` is set, the window shuffle uses exactly that many partitions, so the result can be written
    to as many symbol buckets without a second shuffle of the wide rows.
    """
    enriched = with_sector_code(daily, dimension)
    return with_indicators(
        enriched.repartition(num_buckets, "symbol") if num_buckets else enriched
    ).select(*FEATURE_TABLE_SCHEMA)


def _lag_sql(column: str, offset: int) -> str:
    return f"lag({column}, {offset}) OVER ({SESSION_WINDOW_SPEC})" if offset else column


def _rolling_sql(aggregate: str, column: str, span: int) -> str:
    """Build SQL for a rolling aggregate that is null unless the window has ``span`` non-null values.

    Counting rows is not enough, because a zero close produces a null return.
    """
    window = trailing_window_sql(span)
    return f"if(count({column}) OVER {window} = {span}, {aggregate}({column}) OVER {window}, NULL)"


def _weekly_lag_exprs(column: str, span: int) -> list[str]:
    """Return a lag expression on a weekly aggregate for each week of the last ``span`` sessions, latest first."""
    return [_lag_sql(column, offset) for offset in range(0, span, SESSIONS_PER_WEEK)]


def _moving_average_sql(weekly_sum: str, span: int) -> str:
    return f"({' + '.join(_weekly_lag_exprs(weekly_sum, span))}) / {span}"
