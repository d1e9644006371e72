"""Text file scans with deterministic partitioning, plus chunking and checksums for files of any size."""

import codecs
import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from candlemill.session import rebind_to_session, clone_session
from candlemill.sources.scratch import materialize

# Large enough that no file is ever split.
_WHOLE_FILE_BLOCK_SIZE = "16t"
_BLOCK_SIZE_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"


def scan_in_blocks(
    spark: SparkSession,
    read_fn: Callable[[DataFrameReader], DataFrame],
    block_size: str | None = None,
) -> DataFrame:
    """Apply ``read_fn`` with one file block per task. ``block_size`` defaults to the session's ``maxPartitionBytes``.

    By default, Spark splits and combines files based on the number of cores currently available. A scan retains the
    configuration of the session that created it, so it is built in an isolated session.
    """
    scan_session = clone_session(spark)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    for key in (_BLOCK_SIZE_CONFIG_KEY, "spark.sql.files.openCostInBytes"):
        scan_session.conf.set(key, block_size or spark.conf.get(_BLOCK_SIZE_CONFIG_KEY))
    return rebind_to_session(spark, read_fn(scan_session.read))


def position_in_file() -> Column:
    """Return the block's byte offset plus the row's 1-based index in it, for use in a ``scan_in_blocks`` callback.

    Each line takes more than one byte, so positions increase monotonically within a file. They are stable across reads.
    """
    return col("_metadata.file_block_start") + _row_index_in_partition() + 1


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def read_record_chunks(
    spark: SparkSession,
    paths: str | list[str],
    chunk_size: int,
    threshold_bytes: int = 0,
) -> DataFrame:
    """Split text files over ``threshold_bytes`` into chunks: ``uri``, ``first_row``, ``content`` (header and records).

    Empty lines are skipped, and the first remaining line is the header. A first pass counts the lines per block. Each
    task then groups its records into chunks of ``chunk_size``, so individual lines are never materialized or shuffled.
    """

    def read(reader: DataFrameReader) -> DataFrame:
        text_df = (
            reader.text(paths)
            .filter(col("_metadata.file_size") > threshold_bytes)
            .filter("value != ''")
        )
        return text_df.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block",
            "value AS line",
        )

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        block_key = {name: first_batch[name][0].as_py() for name in ("uri", "block")}
        block_lines = chain.from_iterable(
            batch["line"].to_numpy(zero_copy_only=False)
            for batch in chain([first_batch], batches)
        )
        for chunk_index, records in enumerate(
            batched(islice(block_lines, int(block_key["block"] == 0), None), chunk_size)
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    block_key
                    | {
                        "skipped": chunk_index * chunk_size,
                        "records": b"\n".join(records),
                    }
                ]
            )

    lines_df = scan_in_blocks(spark, read)
    line_counts_df = lines_df.groupBy("uri", "block").agg(count("*").alias("lines"))
    # This window sees only one row per block, no more than Spark already lists when planning the scan.
    row_offset = expr(
        "greatest(sum(lines) OVER (PARTITION BY uri ORDER BY block) - lines - 1, 0) AS before"
    )
    headers_df = (
        lines_df.filter("block = 0")
        .withColumn("number", _row_index_in_partition())
        .filter("number = 0")
    )
    blocks_df = materialize(
        line_counts_df.select("uri", "block", row_offset).join(
            headers_df.select("uri", "line"), "uri"
        )
    )
    binary_lines_df = lines_df.withColumn("line", col("line").cast("binary"))
    chunks_df = binary_lines_df.mapInArrow(
        build_chunks, "uri string, block bigint, skipped bigint, records binary"
    )
    return chunks_df.join(blocks_df, ["uri", "block"], "left").selectExpr(
        "uri",
        "before + skipped AS first_row",
        r"concat_ws('\n', line, string(records)) AS content",
    )


def compute_file_checksums(
    spark: SparkSession, paths: str | list[str], threshold_bytes: int = 0
) -> DataFrame:
    """Return the ``uri`` and MD5 ``file_checksum`` of each uncompressed text file over ``threshold_bytes``.

    MD5 is sequential, so each file is streamed through a single task in batches, without a shuffle. Spark's reader
    strips only the byte-order mark and the trailing newline, so their presence is inferred from the file size.
    """

    def read(reader: DataFrameReader) -> DataFrame:
        lines_df = reader.text(paths, lineSep="\n").filter(
            col("_metadata.file_size") > threshold_bytes
        )
        return lines_df.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_size AS size",
            "binary(value) AS line",
        )

    def compute_checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        uri = first_batch["uri"][0].as_py()
        remaining_bytes = first_batch["size"][0].as_py()
        hashers_by_bom_length = {
            len(bom): hashlib.md5(bom, usedforsecurity=False)
            for bom in (b"", codecs.BOM_UTF8)
        }
        for batch_index, batch in enumerate(chain([first_batch], batches)):
            joined = pc.binary_join(
                pa.ListArray.from_arrays(
                    [0, len(batch)], batch["line"].cast(pa.binary())
                ),
                b"\n",
            )
            data = (b"\n" if batch_index else b"") + joined[0].as_py()
            remaining_bytes -= len(data)
            for candidate in hashers_by_bom_length.values():
                candidate.update(data)
        trailing_newline = b"" if remaining_bytes in hashers_by_bom_length else b"\n"
        if (
            hasher := hashers_by_bom_length.get(remaining_bytes - len(trailing_newline))
        ) is None:
            raise OSError(f"{uri} changed while it was read")
        hasher.update(trailing_newline)
        yield pa.RecordBatch.from_pydict(
            {"uri": [uri], "file_checksum": [hasher.hexdigest()]}
        )

    return scan_in_blocks(spark, read, _WHOLE_FILE_BLOCK_SIZE).mapInArrow(
        compute_checksum, "uri string, file_checksum string"
    )
