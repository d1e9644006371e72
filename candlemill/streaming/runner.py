"""Write a stream to an upsert table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from candlemill.sources.files import FileSystemClient
from candlemill.sources.literals import create_local_df
from candlemill.sources.scratch import scratch_scope
from candlemill.sources.tables import InputStream
from candlemill.sources.upserts import Batch, UpsertTable


class CheckpointMismatchError(RuntimeError):
    """Raised when the checkpoint does not match the target table, so resuming would skip or reprocess input."""


def run_stream(
    input_stream: InputStream,
    table: UpsertTable,
    compute_updates: Callable[[DataFrame], DataFrame],
    poll_seconds: int | None = None,
) -> None:
    """Upsert the result of ``compute_updates`` for each micro-batch of input received since the last run.

    If ``poll_seconds`` is set, keep polling for new input until the stream is stopped.

    All state is stored in the target table, so none accumulates in executor memory and no watermark is needed to drop
    late data. Each batch is committed with its ID and skipped if Spark replays it after a crash. If the checkpoint was
    lost, replaced or rolled back, the batch IDs are no longer valid and the stream fails instead.
    """
    stream_df = input_stream.stream
    checkpoint_dir = f"{table.warehouse.root}/checkpoints/{table.name}"
    fs = FileSystemClient(stream_df.sparkSession)
    mismatch_message = f"{checkpoint_dir} does not match {table.name}; restore it, or rebuild the table in a new warehouse"

    def read_stream_id() -> str | None:
        return (
            fs.read_json(path)["id"]
            if fs.exists(path := f"{checkpoint_dir}/metadata")
            else None
        )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_batch = table.last_batch()
        if committed_batch is None or batch_id > committed_batch.batch_id:
            table.upsert(
                compute_updates(input_stream.rows_of(batch_df)),
                Batch(read_stream_id(), batch_id),
            )
        elif batch_id < committed_batch.batch_id:
            raise CheckpointMismatchError(mismatch_message)

    if (last_batch := table.last_batch()) and last_batch.stream_id != read_stream_id():
        raise CheckpointMismatchError(mismatch_message)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()
    if not table.exists():
        process_batch(create_local_df(stream_df.sparkSession, [], stream_df.schema), -1)
