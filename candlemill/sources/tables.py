"""Batch and streaming readers for the input tables in a data directory.

Each table is read from ``<name>.parquet``, falling back to ``<name>.csv``; either may be a file or a directory.
For CSV input, ``daily_lines.csv`` is the crawler's directory of daily files, and ``upload_files.csv`` is a tree of
``<layer>/<table_name>/*.csv``.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from candlemill.schemas import INPUT_SCHEMAS, conform_to_schema, to_ddl
from candlemill.sources import csv_files
from candlemill.sources.files import FileSystemClient

# Columns that record ingestion order. CSV files do not contain them, so they are derived from line order.
ORDER_COLUMNS = ("ingest_seq", "row_seq")

# Each micro-batch collects its CSV paths to the driver, so a larger backlog is processed in multiple batches.
MAX_CSV_FILES_PER_BATCH = 10_000

_FORMATS = ("parquet", "csv")
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class InputStream(NamedTuple):
    """A streaming file source and a function that converts each micro-batch to input table rows."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame]


def open_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, leaving its columns as the Parquet or CSV reader returns them."""
    path = _locate(spark, data_dir, table_name)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if table_name == "daily_lines":
        return csv_files.read_csv_lines(spark, path)
    order_column = next(
        (column for column in ORDER_COLUMNS if column in INPUT_SCHEMAS[table_name]),
        None,
    )
    return csv_files.read_csv_table(
        spark, path, INPUT_SCHEMAS[table_name], order_column
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema. Raises ``ValueError`` if a column is missing."""
    return conform_to_schema(
        open_table(spark, data_dir, table_name), INPUT_SCHEMAS[table_name], table_name
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``upload_files`` as chunks, in the format described by ``csv_files.read_upload_folder``."""
    path = _locate(spark, data_dir, "upload_files")
    if path.endswith(".parquet"):
        return csv_files.to_single_chunks(read_table(spark, data_dir, "upload_files"))
    return csv_files.read_upload_folder(spark, path)


def compute_input_fingerprint(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> int:
    """Hash the tables' file metadata to detect added, removed or rewritten files without opening them."""
    fs = FileSystemClient(spark)
    paths = [
        path
        for name in table_names
        for extension in _FORMATS
        if fs.exists(path := f"{data_dir}/{name}.{extension}")
    ]
    if not paths:
        return 0
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return listing_df.agg(
        expr("zeroifnull(bit_xor(xxhash64(path, length, modificationTime)))")
    ).first()[0]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> InputStream:
    """Stream a Parquet input table, or the directory of daily CSV files, using the table's declared schema."""
    path = _locate(spark, data_dir, table_name)
    # The streaming file source accepts a directory or a glob pattern, but not a single file path.
    pattern = (
        path if FileSystemClient(spark).is_folder(path) else f"{path[:-1]}[{path[-1]}]"
    )
    # Files copied in with an old modification time must not be skipped as expired.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        return InputStream(
            reader.schema(to_ddl(INPUT_SCHEMAS[table_name])).parquet(pattern),
            lambda batch_df: batch_df,
        )
    if table_name != "daily_lines":
        raise ValueError(f"{table_name} can only be streamed from Parquet files")

    # The stream is only used for file discovery. Each file is then read in parallel blocks with its own header.
    reader = reader.option(
        "maxFilesPerTrigger", files_per_batch or MAX_CSV_FILES_PER_BATCH
    )
    listing_df = (
        reader.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .load(pattern)
        .select("path")
    )
    return InputStream(
        listing_df,
        lambda batch_df: csv_files.read_csv_lines(
            spark, csv_files.collect_escaped_paths(batch_df)
        ),
    )


def _locate(spark: SparkSession, data_dir: str, table_name: str) -> str:
    fs = FileSystemClient(spark)
    for extension in _FORMATS:
        if fs.exists(path := f"{data_dir}/{table_name}.{extension}"):
            return path
    raise FileNotFoundError(
        f"{data_dir} has neither {table_name}.parquet nor {table_name}.csv"
    )
