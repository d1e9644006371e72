"""Test helpers for building small input folders and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from candlemill.catalog import Job, get_reference_sql
from candlemill.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class DataFolder:
    """A folder of input tables that tests can add files to."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        folder.mkdir(parents=True, exist_ok=True)

    def add(self, table: str, rows: Iterable[Sequence] | pa.Table) -> "DataFolder":
        """Append the rows as one Parquet part file. Values must follow the schema's column order."""
        schema = pa.schema(
            [
                (name, ARROW_TYPES[data_type])
                for name, data_type in INPUT_SCHEMAS[table].items()
            ]
        )
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(rows, table_dir / "_pending")
        (table_dir / "_pending").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        )
        return self

    def write(self, name: str, text: str) -> "DataFolder":
        """Write a text file verbatim, without newline translation."""
        path = self.folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return self


def run_sql(data_dir: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    spark: SparkSession, job: Job, data_dir: str | Path, **job_kwargs
) -> None:
    """Assert that the job's columns and rows match its reference SQL and its plan has no cross joins or Python UDFs."""
    result_df = job(spark, str(data_dir), **job_kwargs)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        get_physical_plan(result_df),
    )
    expected_columns, expected_rows = run_sql(data_dir, get_reference_sql(job))
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row == expected_row or _values_match(
            row, expected_row, tolerance
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values sorted by ``order_by``, which defaults to the column itself."""
    return [row[name] for row in df.orderBy(*(order_by or (name,))).collect()]


def read_in_file_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Read the given columns from the DataFrame's input files, in file name order."""
    tables = [
        pq.read_table(urlparse(uri).path, columns=list(columns))
        for uri in sorted(df.inputFiles())
    ]
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def double_columns_ddl(*names: str) -> str:
    """Return a DDL schema string declaring each column as a double."""
    return ", ".join(f"{name} double" for name in names)


def plain_number(text: str | None) -> float | None:
    """Parse the trimmed text as a finite decimal with optional sign and exponent, or return None if invalid."""
    trimmed = (text or "").strip(" \t\r\n")
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trimmed, re.ASCII
    ) and math.isfinite(float(trimmed)):
        return float(trimmed)
    return None


def get_physical_plan(df: DataFrame, mode: str = "FORMATTED") -> str:
    """Return the physical plan as a string."""
    return (
        df.sparkSession.sql(f"EXPLAIN {mode} SELECT * FROM {{rows}}", rows=df)
        .first()
        .plan
    )


def count_table_scans(df: DataFrame, table: str) -> int:
    """Count the scans of an input table in the physical plan."""
    return len(re.findall(rf"Location: .*/{table}\.parquet", get_physical_plan(df)))


@contextmanager
def started[K, T](actions: Mapping[K, Callable[[], T]]) -> Iterator[dict[K, Future[T]]]:
    """Run slow actions concurrently and yield their futures. A single small job leaves most cores idle."""
    pool = ThreadPoolExecutor(5)
    try:
        yield {key: pool.submit(action) for key, action in actions.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return (
        exact_values,
        [value is None for value in row],
        [float(f"{value:.8g}") for value in row if isinstance(value, float)],
    )


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        # Lists hold 32-bit floats, so they need a looser tolerance.
        element_tolerance = (
            max(tolerance, 1e-6) if isinstance(left, list) else tolerance
        )
        return len(left) == len(right) and all(
            _values_match(a, b, element_tolerance)
            for a, b in zip(left, right, strict=True)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
