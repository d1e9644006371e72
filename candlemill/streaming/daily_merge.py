"""Streaming job that merges incoming daily files into the raw history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.operators import ingest
from candlemill.session import run_concurrently
from candlemill.sources.history import History
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import stream_table
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.runner import run_stream


def stream_daily_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest incoming daily lines for days missing from the history, and return all rows added by the stream.

    Each day is loaded from its first file in name order. If that file arrives late, it replaces the day's rows
    atomically, so the result matches a batch merge of all files regardless of micro-batch boundaries.
    """
    history = History(Warehouse(spark, warehouse_dir), data_dir)
    # Summarise the batch-loaded history once to avoid scanning it in every micro-batch.
    _, extent = run_concurrently(spark, history.start, history.extent)
    loaded_days = history.settled_days(extent)

    def compute_updates(lines_df: DataFrame) -> DataFrame:
        bars_df = materialize(
            ingest.bars_of_new_days(ingest.daily_records(lines_df), loaded_days)
        )
        if history.streamed.exists():
            affected_days = [
                row.day for row in bars_df.select("day").distinct().collect()
            ]
            existing_df = ingest.read_bar_cells(
                history.streamed.read(col("day").isin(affected_days))
            )
            bars_df = bars_df.unionByName(existing_df.select(*bars_df.columns))
        return ingest.as_history_rows(
            ingest.first_file_per_day(bars_df), history.last_seq(extent)
        )

    input_stream = stream_table(spark, data_dir, "daily_lines", files_per_batch)
    run_stream(input_stream, history.streamed, compute_updates, poll_seconds)
    return ingest.read_bar_cells(history.streamed.read()).select(
        *ingest.BAR_COLUMNS, "source_file"
    )


JOBS = (stream_daily_merge,)
