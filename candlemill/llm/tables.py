"""Staging helpers and common column expressions for the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    unhex,
    xxhash64,
)

from candlemill.functions.formulas import ColumnOrName
from candlemill.sources.scratch import materialize, scratch_scope

# Once a table is written to shared storage, its shuffle files are no longer needed. By default, Spark keeps them
# until the next garbage collection, so shuffle files from several steps accumulate on the executors' disks.
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up its shuffle files."""
    with _settings(rows.sparkSession, _STAGING_SETTINGS):
        return materialize(rows, partition_by)


def stage_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build_df``, then delete any intermediate tables it staged."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stage, build_df())


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def document_bytes() -> Column:
    """Return the raw bytes of the ``text`` column, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash of the columns; 64 bits would collide across the billions of rows in a large corpus."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return unhex(concat(*hex_hashes))


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
