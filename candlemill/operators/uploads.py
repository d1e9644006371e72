"""Parse CSV files with differing headers into typed tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    get,
    posexplode_outer,
    when,
)

from candlemill.functions import csv_text
from candlemill.functions.cells import parse_as_type, parse_double
from candlemill.functions.formulas import to_aliased_columns, to_sql_literals
from candlemill.functions.json_text import to_json_object
from candlemill.operators.frames import filter_without_pushdown
from candlemill.schemas import VALUE_COLUMNS, Schema

FILE_ORDER = ("source_file", "row_index")
HEADER_INDEX = -1
LINES_PER_CHUNK = 1024
MIN_NUMBER_PERCENT = 80

# Columns that stay strings even when every value looks numeric.
TEXT_COLUMNS = ("symbol", "company_name", "sector", "model_name")

# Maps each inferred column type to its Spark storage type.
STORED_TYPES = {
    "timestamp": "timestamp_ntz",
    "date": "date",
    "boolean": "boolean",
    "integer": "bigint",
    "double": "double",
    "string": "string",
}


def file_lines(
    files: DataFrame,
    naming: Callable[[Column], Column] = csv_text.identifier_names,
    in_file_order: bool = False,
) -> DataFrame:
    """Explode the output of ``read_uploads`` into one row per line, with ``cells``, header ``names`` and lineage.

    Header names are normalized by ``naming``. ``row_index`` is the zero-based record index within a file. Each file
    also gets a row without cells at ``HEADER_INDEX``, so files with no records still expose their columns. That row's
    ``names`` is null if the file was not found.

    Lines are shuffled before parsing to spread large files across tasks. With ``in_file_order``, the same shuffle
    sorts them by ``FILE_ORDER``.
    """
    files_with_headers = files.withColumns(
        {
            "source_file": col("file_name"),
            "names": naming(
                csv_text.parse_header_names(csv_text.extract_header_line("content"))
            ),
        }
    )
    metadata_columns = (
        "file_id",
        "layer",
        "table_name",
        "source_file",
        "file_checksum",
        "names",
    )
    explode_lines = posexplode_outer(csv_text.split_lines("content")).alias(
        "line_no", "line"
    )
    lines = (
        files_with_headers.select(*metadata_columns, "first_row", explode_lines)
        .withColumn("row_index", expr("first_row + zeroifnull(line_no) - 1"))
        .filter(f"row_index = {HEADER_INDEX} OR (line_no > 0 AND line != '')")
    )
    chunk_id = expr(f"row_index DIV {LINES_PER_CHUNK}")
    shuffled_df = (
        lines.orderBy(*FILE_ORDER, "file_id")
        if in_file_order
        else lines.repartition("file_id", chunk_id)
    )
    return shuffled_df.select(
        *metadata_columns,
        "row_index",
        when(is_record(), csv_text.split_cells("line")).alias("cells"),
    )


def column_names(files: DataFrame) -> list[str]:
    """Return the sorted, distinct column names across all file headers, normalized by ``identifier_names``."""
    names = csv_text.identifier_names(csv_text.parse_header_names("header"))
    headers = files.select(
        csv_text.extract_header_line("content").alias("header")
    ).distinct()
    return sorted(
        headers.select(explode(names).alias("name")).agg(collect_set("name")).first()[0]
    )


def is_record() -> Column:
    """Return a predicate that matches the non-header rows of ``file_lines``."""
    return col("row_index") > HEADER_INDEX


def parse_typed_records(
    lines: DataFrame, schema: Schema, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse ``file_lines`` records into ``schema``, matching columns by name and passing ``keep`` columns through.

    Unparseable or missing cells become null, or the empty string in string columns.
    """
    names = [name for name in schema if name not in keep]
    raw_df = lines.filter(is_record()).select(
        *keep, *(csv_text.get_cell_by_name(name).alias(name) for name in names)
    )
    typed_df = raw_df.withColumns(
        {name: parse_as_type(name, schema[name]) for name in names}
    )
    return typed_df.fillna("", [name for name in names if schema[name] == "string"])


def infer_types(
    lines: DataFrame, table_key: tuple[str, ...] = ("table_name",)
) -> DataFrame:
    """Infer each table's column types from the column names, falling back to the values across all files.

    ``place`` is the column's lowest zero-based position in any header.
    """
    aggregations = {
        "place": "min(place)",
        "value_count": "count_if(cell != '')",
        "number_count": "count(number)",
    }
    column_type = f"""CASE WHEN column_name RLIKE '^time$|_at$' THEN 'timestamp'
        WHEN column_name RLIKE '^date$|_date$' THEN 'date'
        WHEN column_name RLIKE '^is_|_correct$' THEN 'boolean'
        WHEN column_name RLIKE '_count$|_rows$' THEN 'integer'
        WHEN column_name IN ({to_sql_literals(*TEXT_COLUMNS)}) OR value_count = 0 THEN 'string'
        WHEN number_count * 100 >= value_count * {MIN_NUMBER_PERCENT} THEN 'double'
        ELSE 'string' END"""
    return (
        lines.selectExpr(
            *table_key, "cells", "posexplode(names) AS (place, column_name)"
        )
        .withColumn("cell", get("cells", "place"))
        .withColumn("number", parse_double("cell"))
        .groupBy(*table_key, "column_name")
        .agg(*to_aliased_columns(aggregations))
        .withColumn("column_type", expr(column_type))
    )


def symbol_history(files: DataFrame) -> DataFrame:
    """Combine per-symbol quote files into one typed table with lineage, dropping records without a valid date."""
    lines = file_lines(files, csv_text.lower_names)
    lineage_columns = ("source_file", "file_checksum", "layer")
    schema = {
        "date": "date",
        "symbol": "string",
        **dict.fromkeys(VALUE_COLUMNS, "double"),
    }
    records = parse_typed_records(
        lines, schema, keep=("file_id", "row_index", *lineage_columns)
    )
    valid_df = filter_without_pushdown(records, "date IS NOT NULL").select(
        "file_id", "row_index", *schema, *lineage_columns
    )
    return valid_df.withColumnsRenamed(
        {"date": "trading_date", "layer": "source_system"}
    )


def build_audit_rows(lines: DataFrame) -> DataFrame:
    """Serialize each ``file_lines(files, member_names)`` record to JSON, so logs with any schema can share a table."""
    row_json = to_json_object("names", "cells").alias("row_json")
    return lines.filter(is_record()).select(
        "file_id", "row_index", "table_name", "source_file", row_json
    )
