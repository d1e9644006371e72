"""Bucketed Parquet directories, which avoid a shuffle for windows, aggregations and joins on the bucket column.

Spark only gets bucketing metadata from its catalog. Each directory is registered as an external table just long enough
to write it or plan a read, so the warehouse needs no metastore and leaves no entries behind.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from candlemill.functions.formulas import sql_name, to_sql_literals
from candlemill.schemas import to_ddl
from candlemill.sources.files import FileSystemClient

# A single task sorts an entire bucket, both on write and when evaluating window functions.
MAX_BUCKET_ROWS = 500_000


class Buckets(NamedTuple):
    """Bucketing spec: ``count`` buckets, hashed on the first ``order`` column and sorted by all ``order`` columns.

    Input that is already partitioned this way produces one file per bucket.
    """

    count: int
    order: Sequence[str]

    @classmethod
    def holding(
        cls, row_count: int, sort_columns: Sequence[str], min_buckets: int
    ) -> "Buckets":
        """Create a spec with at least ``min_buckets`` buckets, averaging at most ``MAX_BUCKET_ROWS`` rows each."""
        return cls(
            max(min_buckets, math.ceil(row_count / MAX_BUCKET_ROWS)), sort_columns
        )

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed data to a new directory."""
        with _temp_table_name(spark) as table_name:
            bucketed_writer = writer.bucketBy(self.count, self.order[0]).sortBy(
                *self.order
            )
            bucketed_writer.saveAsTable(
                table_name, path=FileSystemClient(spark).qualified(path)
            )

    def scan(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory written by ``save``. Filters on the bucket column benefit from bucket pruning."""
        columns_ddl = to_ddl(
            {field.name: field.dataType.simpleString() for field in schema}
        )
        sort_columns = list(map(sql_name, self.order))
        with _temp_table_name(spark) as table_name:
            spark.sql(f"""CREATE TABLE {table_name} ({columns_ddl}) USING parquet
                CLUSTERED BY ({sort_columns[0]}) SORTED BY ({", ".join(sort_columns)}) INTO {self.count} BUCKETS
                LOCATION {to_sql_literals(FileSystemClient(spark).qualified(path))}""")
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table preserves its files."""
    table_name = f"spark_catalog.default.candlemill_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
