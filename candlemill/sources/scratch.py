"""Materialization and caching of reused intermediate results, resilient to executor loss."""

import gc
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.buckets import Buckets
from candlemill.sources.files import FileSystemClient

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)
_scratch_dir_lock = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Falls back to a temp directory only in local mode."""
    sc = spark.sparkContext
    with _scratch_dir_lock:
        scratch_dir = (
            spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
        )
        if not scratch_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors can reach"
                )
            local_root = Path(tempfile.gettempdir()).as_uri()
            sc.setCheckpointDir(
                FileSystemClient(spark).new_folder(local_root, "candlemill")
            )
            scratch_dir = sc.getCheckpointDir()
    return scratch_dir.rstrip("/")


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), buckets: Buckets | None = None
) -> DataFrame:
    """Write ``rows`` to the shared scratch directory, optionally either partitioned or bucketed, and read it back.

    Downstream queries get column pruning, and the planner gets accurate size statistics for broadcast decisions. The
    table is deleted when the enclosing ``scratch_scope`` exits or, if there is none, when the application exits.
    """
    spark = rows.sparkSession
    fs = FileSystemClient(spark)
    scratch_dir = shared_folder(spark)
    scope = _current_scope.get()
    if scope is None:
        output_dir = fs.new_folder(scratch_dir, "scratch")
    else:
        output_dir = scope.enter_context(fs.temporary_folder(scratch_dir, "scratch"))
    # Dictionary encoding of computed doubles takes half the write time and saves little space.
    write_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, data_type in rows.dtypes
        if data_type == "double"
    }
    if buckets:
        writer = (
            rows.repartition(buckets.count, buckets.order[0])
            .write.format("parquet")
            .options(**write_options)
        )
        buckets.save(spark, writer, f"{output_dir}/rows")
        return buckets.scan(spark, f"{output_dir}/rows", rows.schema)
    rows.write.options(**write_options).partitionBy(*partition_by).parquet(
        f"{output_dir}/rows"
    )
    return spark.read.schema(rows.schema).parquet(f"{output_dir}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all tables materialized in this context on exit. Results must be written elsewhere before then.

    Can also decorate a function that returns data read back from the warehouse.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def shuffled_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` with the same partitioning and order, reusing its shuffle output across downstream queries.

    Shuffle files are removed when the context exits. Lineage is preserved, so lost partitions are recomputed.
    """
    spark = rows.sparkSession
    # Use the JVM RDD directly, since ``rows.rdd`` would serialize every row through Python.
    jvm_rdd = rows._jdf.rdd()
    try:
        yield DataFrame(
            spark._jsparkSession.createDataFrame(jvm_rdd, rows._jdf.schema()), spark
        )
    finally:
        jvm_rdd.cleanShuffleDependencies(True)


def cleanup_unused_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files that are no longer referenced by any DataFrame.

    Spark only removes them after garbage collection on the driver, which may otherwise not run for 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def rolling_table() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes and caches each iteration's state, then releases the previous state."""
    with ExitStack() as latest_scope:

        def checkpoint_state(rows: DataFrame) -> DataFrame:
            with latest_scope.pop_all() as previous_scope:
                previous_scope.callback(
                    _current_scope.reset, _current_scope.set(latest_scope)
                )
                return latest_scope.enter_context(cached(materialize(rows)))

        yield checkpoint_state
