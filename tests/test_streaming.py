"""Tests that streams converge to the batch result regardless of micro-batching, input order, restarts and replays."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from candlemill.streaming.daily_merge import stream_daily_merge
from candlemill.streaming.daily_quotes import stream_daily_quotes
from candlemill.streaming.latest_indicators import (
    LATEST_INDICATORS_TABLE,
    stream_latest_indicators,
)
from candlemill.streaming.runner import CheckpointMismatchError
from tests.samples import make_flat_bars, with_sequence_numbers
from tests.support import assert_rows, column

STREAM_JOBS = {
    "daily_lines": stream_daily_merge,
    "quote_payloads": stream_daily_quotes,
    "trusted_bars": stream_latest_indicators,
}


def test_stream_rejects_table_with_missing_checkpoint(spark, data, warehouse, tmp_path):
    bars = with_sequence_numbers(make_flat_bars("AAA", [10, 11]))
    stream_latest_indicators(
        spark, data.add("trusted_bars", bars[:1]).path, warehouse.root
    )
    restored_root = shutil.copytree(
        warehouse.root,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    with pytest.raises(CheckpointMismatchError, match="restore it"):
        stream_latest_indicators(
            spark, data.add("trusted_bars", bars[1:]).path, str(restored_root)
        )

    shutil.copytree(f"{warehouse.root}/checkpoints", restored_root / "checkpoints")
    assert column(
        stream_latest_indicators(spark, data.path, str(restored_root)), "close"
    ) == [11.0]


def test_polling_stream_processes_new_files_until_stopped(spark, data, warehouse):
    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(warehouse.versions(LATEST_INDICATORS_TABLE)) < count:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    bars = with_sequence_numbers(make_flat_bars("AAA", [10, 11]))
    data.add("trusted_bars", bars[1:])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_latest_indicators, spark, data.path, warehouse.root, poll_seconds=1
        )
        try:
            wait_for_batches(1)
            data.add("trusted_bars", bars[:1])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(stream_future.result().select("close", "return_1d"), [(11.0, 0.1)])


def test_stream_rejects_csv_for_sources_other_than_daily_files(spark, data):
    with pytest.raises(ValueError, match="Parquet"):
        stream_latest_indicators(spark, data.write("trusted_bars.csv", "symbol\n").path)
