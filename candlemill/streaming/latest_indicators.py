"""Streaming job that updates each symbol's latest indicators as bars arrive, without rebuilding the feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, min_by, struct

from candlemill.operators.indicators import LOOKBACK_SESSIONS, with_indicators
from candlemill.operators.sessions import (
    filter_complete_bars,
    get_latest_bar_per_day,
    get_latest_sessions,
)
from candlemill.schemas import INDICATOR_COLUMNS, VALUE_COLUMNS
from candlemill.session import get_shuffle_partitions
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import stream_table
from candlemill.sources.upserts import UpsertTable
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.runner import run_stream

LATEST_INDICATORS_TABLE = "warehouse/latest_indicators"

_SESSION_FIELDS = ("trading_date", "date", "row_seq", *VALUE_COLUMNS)


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Upsert each symbol's latest trading session and indicators from incoming bars, and return the table.

    Each row also stores the sessions in the indicator lookback window. Late or corrected bars are merged into that
    window; bars older than the window cannot affect the latest row. Only symbols with new bars are recomputed, and
    only their shards are read. ``shards`` applies to a new table and defaults to the number of shuffle partitions.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = UpsertTable(
        warehouse,
        LATEST_INDICATORS_TABLE,
        key=["symbol"],
        shards=shards or get_shuffle_partitions(spark),
    )

    def compute_updates(bars_df: DataFrame) -> DataFrame:
        daily_df = get_latest_bar_per_day(filter_complete_bars(bars_df)).select(
            "symbol", *_SESSION_FIELDS
        )
        if table.exists():
            incoming_df = materialize(daily_df)
            existing_df = table.read_keys(incoming_df).select(
                "symbol", inline("recent_sessions")
            )
            daily_df = get_latest_bar_per_day(incoming_df.unionByName(existing_df))
        latest_session = min_by(
            struct("trading_date", *VALUE_COLUMNS, *INDICATOR_COLUMNS), "age"
        )
        return (
            with_indicators(get_latest_sessions(daily_df, LOOKBACK_SESSIONS))
            .groupBy("symbol")
            .agg(
                latest_session.alias("newest"),
                collect_list(struct(*_SESSION_FIELDS)).alias("recent_sessions"),
            )
            .select("symbol", "newest.*", "recent_sessions")
        )

    input_stream = stream_table(spark, data_dir, "trusted_bars", files_per_batch)
    run_stream(input_stream, table, compute_updates, poll_seconds)
    return table.read().drop("recent_sessions")


JOBS = (stream_latest_indicators,)
