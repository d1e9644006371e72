"""CSV readers that resolve columns by name, so files in the same directory can have different headers."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, md5, split

from candlemill.functions.cells import parse_as_type
from candlemill.functions.csv_text import parse_header_names, lower_names
from candlemill.functions.formulas import to_aliased_columns
from candlemill.operators.frames import union_all
from candlemill.schemas import Schema, to_ddl
from candlemill.sources.file_scans import (
    compute_file_checksums,
    position_in_file,
    read_record_chunks,
    scan_in_blocks,
)
from candlemill.sources.files import FileSystemClient
from candlemill.sources.literals import create_local_df
from candlemill.sources.scratch import materialize

# Alternative header names accepted for each column.
COLUMN_ALIASES: Mapping[str, tuple[str, ...]] = {
    "time": ("date", "trading_date"),
    "date": ("time", "trading_date"),
}

# Uploads above this size are read line by line in parallel and split into chunks.
MAX_WHOLE_FILE_BYTES = 32 << 20
LINES_PER_CHUNK = 10_000

# Size of the sequence ID range reserved for each file. A file's size in bytes must not exceed it.
SEQUENCE_IDS_PER_FILE = 10**12

# Each scan broadcasts its numbered file list, so larger groups with the same header are split across scans.
MAX_FILES_PER_SCAN = 50_000

_LINES_SCHEMA = "line_seq bigint, file_name string, header string, line string"
_URI_TO_PATH_EXPR = "url_decode(replace(uri, '+', '%2B'))"


class _CsvFile(NamedTuple):
    number: int
    uri: str
    header_place: int
    header: str

    @property
    def path(self) -> str:
        return unquote(self.uri)


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Return one row per CSV record, with columns ``line_seq``, ``file_name``, ``header`` and ``line``.

    ``line_seq`` increases by file path, then position, and has gaps. Only headers are read eagerly; the lines are
    scanned in parallel blocks without being copied. The first non-blank line of each file is its header.
    """
    scans = [
        _scan_lines(spark, batch)
        for batch in batched(_list_files_with_headers(spark, paths), MAX_FILES_PER_SCAN)
    ]
    return union_all(scans) if scans else create_local_df(spark, [], _LINES_SCHEMA)


def read_csv_table(
    spark: SparkSession, path: str, schema: Schema, order_column: str | None = None
) -> DataFrame:
    """Read CSV files into a typed DataFrame. ``order_column`` increases by file path, then position, and has gaps.

    Only headers are read eagerly. Files with the same column layout share a native Spark CSV scan, which parses
    only the columns a query uses.

    Header case, padding and column order are ignored. Only empty cells are read as null, so string columns keep a
    literal ``NULL``. Blank lines are skipped. Raises ``ValueError`` if a file is missing a column in ``schema``.
    """
    columns = [name for name in schema if name != order_column]
    files = _list_files_with_headers(spark, path)
    headers_df = create_local_df(
        spark, {(file.header,) for file in files}, "header string"
    )
    parsed_headers = dict(
        headers_df.select("header", lower_names(parse_header_names("header"))).collect()
    )
    files_by_layout = defaultdict(list)
    for file in files:
        files_by_layout[
            _find_column_indices(columns, parsed_headers[file.header], file.path),
            len(parsed_headers[file.header]),
        ].append(file)

    scans = [
        _scan_cells(
            spark, batch, dict(zip(columns, indices)), num_columns, order_column
        )
        for (indices, num_columns), group in files_by_layout.items()
        for batch in batched(group, MAX_FILES_PER_SCAN)
    ]
    if not scans:
        return create_local_df(spark, [], to_ddl(schema))
    return (
        union_all(scans)
        .withColumns({name: parse_as_type(name, schema[name]) for name in columns})
        .select(*schema)
    )


def read_upload_folder(
    spark: SparkSession, root: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read ``<root>/<layer>/<table_name>/*.csv`` as chunks, each with a header and records starting at ``first_row``.

    ``file_id`` hashes the path and the file's MD5 checksum, so changed content at the same path counts as a new file.
    A small file becomes a single chunk. Large files are never copied or fully loaded into memory by any task.
    """
    pattern = f"{root}/*/*/*.csv"
    files_df = spark.read.format("binaryFile").load(pattern)
    is_small = col("length") <= max_whole_file_bytes
    chunks_df = to_single_chunks(
        files_df.filter(is_small).selectExpr("path", "string(content) AS content")
    )
    if not files_df.filter(~is_small).isEmpty():
        checksums_df = materialize(
            compute_file_checksums(spark, pattern, max_whole_file_bytes)
        )
        large_files_df = read_record_chunks(
            spark, pattern, LINES_PER_CHUNK, max_whole_file_bytes
        ).join(checksums_df, "uri", "left")
        chunks_df = chunks_df.unionByName(
            large_files_df.withColumn("path", expr(_URI_TO_PATH_EXPR)).drop("uri")
        )
    return chunks_df.withColumn("parts", split("path", "/")).selectExpr(
        "xxhash64(slice(parts, -3, 3), file_checksum) AS file_id",
        "element_at(parts, -3) AS layer",
        "element_at(parts, -2) AS table_name",
        "element_at(parts, -1) AS file_name",
        "content",
        "first_row",
        "file_checksum",
    )


def to_single_chunks(files_df: DataFrame) -> DataFrame:
    """Treat each file's full ``content`` as a single chunk by adding ``first_row`` and ``file_checksum``."""
    return files_df.withColumns(
        {"first_row": lit(0).cast("bigint"), "file_checksum": md5("content")}
    )


def collect_escaped_paths(listing_df: DataFrame) -> list[str]:
    """Collect the paths of a small file listing to the driver, escaping glob characters."""
    return [_escape_glob(row.path) for row in listing_df.select("path").collect()]


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _list_files_with_headers(
    spark: SparkSession, paths: str | list[str]
) -> list[_CsvFile]:
    """List the files that have a header, numbered in path order."""
    # Local file URIs have one slash after the scheme in scan metadata, but three in inputFiles().
    uris = sorted(
        (uri.replace(":///", ":/", 1) for uri in spark.read.text(paths).inputFiles()),
        key=unquote,
    )
    headers = FileSystemClient(spark).first_lines(list(map(unquote, uris)))
    return [
        _CsvFile(index, uri, *header)
        for index, (uri, header) in enumerate(zip(uris, headers))
        if header
    ]


def _find_column_indices(
    columns: Sequence[str], header: list[str], path: str
) -> tuple[int, ...]:
    """Return the index of each column in the header, matching by name or alias."""
    matches = {
        name: [
            alias for alias in (name, *COLUMN_ALIASES.get(name, ())) if alias in header
        ]
        for name in columns
    }
    if missing_columns := [name for name, aliases in matches.items() if not aliases]:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing_columns)}")
    return tuple(header.index(aliases[0]) for aliases in matches.values())


def _scan_cells(
    spark: SparkSession,
    files: Sequence[_CsvFile],
    column_indices: Mapping[str, int],
    num_columns: int,
    order_column: str | None,
) -> DataFrame:
    """Read the columns at ``column_indices`` as strings from files that have ``num_columns`` columns."""

    def read(reader: DataFrameReader) -> DataFrame:
        schema_ddl = to_ddl({f"cell_{index}": "string" for index in range(num_columns)})
        records_df = reader.csv(
            [_escape_glob(file.path) for file in files],
            schema_ddl,
            header=True,
            escape='"',
        )
        metadata_columns = (
            {"_uri": "_metadata.file_path", "_place": position_in_file()}
            if order_column
            else {}
        )
        return records_df.select(
            *to_aliased_columns(
                {name: f"cell_{index}" for name, index in column_indices.items()}
                | metadata_columns
            )
        )

    cells_df = scan_in_blocks(spark, read)
    if not order_column:
        return cells_df
    sequence_offsets = [
        (file.uri, file.number * SEQUENCE_IDS_PER_FILE) for file in files
    ]
    joined_df = cells_df.join(
        broadcast(
            create_local_df(spark, sequence_offsets, "_uri string, _first bigint")
        ),
        "_uri",
        "left",
    )
    return joined_df.select(
        *column_indices, expr("_first + _place").alias(order_column)
    )


def _scan_lines(spark: SparkSession, files: Sequence[_CsvFile]) -> DataFrame:
    """Read records and join each to its file name and header. Spark broadcasts this metadata if it is small enough."""

    def read(reader: DataFrameReader) -> DataFrame:
        lines_df = reader.text([_escape_glob(file.path) for file in files])
        return lines_df.select(
            *to_aliased_columns(
                {
                    "uri": "_metadata.file_path",
                    "place": position_in_file(),
                    "line": "value",
                }
            )
        )

    file_metadata = [(*file, file.path.rpartition("/")[2]) for file in files]
    schema = "number bigint, uri string, header_place bigint, header string, file_name string"
    lines_df = scan_in_blocks(spark, read).join(
        create_local_df(spark, file_metadata, schema), "uri", "left"
    )
    records_df = lines_df.filter("place > header_place AND line != ''")
    return records_df.selectExpr(
        f"number * {SEQUENCE_IDS_PER_FILE} + place AS line_seq",
        "file_name",
        "header",
        "line",
    )
