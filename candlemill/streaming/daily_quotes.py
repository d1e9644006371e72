"""Streaming job that maintains the latest quote per symbol and day from quote service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlemill.operators.quotes import (
    get_latest_quote_per_day,
    explode_quotes,
    parse_responses,
)
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import stream_table
from candlemill.sources.upserts import UpsertTable
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.runner import run_stream

DAILY_QUOTES_TABLE = "warehouse/daily_quotes"


def stream_daily_quotes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert incoming quotes into a table with one row per symbol and day, and return that table.

    A late-arriving response increments the day's ``quote_count`` but never overwrites a more recent quote.
    """
    table = UpsertTable(
        Warehouse(spark, warehouse_dir), DAILY_QUOTES_TABLE, key=["symbol", "date"]
    )

    def compute_updates(payloads_df: DataFrame) -> DataFrame:
        incoming_df = get_latest_quote_per_day(
            explode_quotes(parse_responses(payloads_df)).withColumn(
                "quote_count", lit(1)
            )
        )
        if not table.exists():
            return incoming_df
        incoming_df = materialize(incoming_df)
        affected_days = [
            row.date for row in incoming_df.select("date").distinct().collect()
        ]
        existing_df = table.read(col("date").isin(affected_days)).join(
            incoming_df, table.key, "left_semi"
        )
        return get_latest_quote_per_day(incoming_df.unionByName(existing_df))

    input_stream = stream_table(spark, data_dir, "quote_payloads", files_per_batch)
    run_stream(input_stream, table, compute_updates, poll_seconds)
    return table.read().drop("payload_id", "item_index")


JOBS = (stream_daily_quotes,)
