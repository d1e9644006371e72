"""Helpers for running vectorised Python in Spark tasks on Arrow chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.arrays import run_start_mask

# Intermediate arrays use many times the memory of the input text, so chunks are much smaller than partitions.
CHUNK_BYTES = 2 << 20

ColumnBatch = Mapping[str, Any] | pa.RecordBatch
ChunkFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]]


def with_computed_columns(
    df: DataFrame, inputs: Mapping[str, Column], func: ChunkFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``inputs``, with one output row per input row.

    Other columns never leave the JVM. Existing columns with the same name as an output column are replaced.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(
            _split_batches(map(pa.RecordBatch.from_struct_array, batches))
        ):
            yield _to_record_batch(columns, arrow_schema).to_struct_array()

    results = compute_columns(
        struct(*(column.alias(name) for name, column in inputs.items()))
    )
    # The inline generator is an optimizer barrier: a later filter on the new columns cannot evaluate the UDF twice.
    return df.drop(*spark_schema.names).select("*", inline(array(results)))


def map_chunks(
    df: DataFrame, func: ChunkFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to the chunks of each partition. It may yield any number of rows."""
    return _map_arrow_batches(
        df, lambda batches: func(_split_batches(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Group rows by ``key_cols`` and call ``func`` with each chunk of complete groups and its group offsets.

    Each call processes many small groups. The caller must bound the group size, and keys must not be null.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in _align_batches_to_groups(batches, key_cols):
            yield from func(
                chunk, np.append(_find_group_starts(chunk, key_cols), len(chunk))
            )

    return _map_arrow_batches(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols),
        apply_to_groups,
        schema,
    )


def values(chunk: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return chunk[name].to_numpy(zero_copy_only=False)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with the classes it needs from this package. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def _map_arrow_batches(df: DataFrame, func: ChunkFunction, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``. A row that exceeds the limit gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from _split_batches([batch[:midpoint], batch[midpoint:]], max_bytes)
        elif len(batch):
            yield batch


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted rows on group boundaries, carrying each chunk's last, possibly incomplete, group into the next."""
    pending = None
    for chunk in _split_batches(batches):
        if pending is not None:
            last_group_start = _find_group_starts(pending, key_cols)[-1]
            if last_group_start:
                yield pending[:last_group_start]
            chunk = pa.concat_batches([pending[last_group_start:], chunk])
        pending = chunk
    if pending is not None:
        yield pending


def _find_group_starts(chunk: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*(values(chunk, name) for name in key_cols)))
