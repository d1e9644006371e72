"""Tests for warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr

from candlemill.plans.market import market_daily
from candlemill.session import run_concurrently
from candlemill.sources.buckets import Buckets
from candlemill.sources.files import FileSystemClient
from candlemill.sources.scratch import (
    cached,
    materialize,
    rolling_table,
    scratch_scope,
    shared_folder,
)
from candlemill.sources.warehouse import Warehouse
from tests.support import assert_rows, column

TABLE = "mart/numbers"


def test_replace_can_read_from_target_table(spark, warehouse):
    original_df = warehouse.replace(TABLE, spark.range(3))
    warehouse.replace(TABLE, warehouse.read(TABLE).selectExpr("id + 10 AS id"))
    assert column(warehouse.read(TABLE), "id") == [10, 11, 12]
    assert column(original_df, "id") == [0, 1, 2]
    assert len(warehouse.superseded(TABLE)) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(TABLE, spark.range(3))
    with pytest.raises(PySparkException, match="made-up failure"):
        warehouse.append(
            TABLE,
            spark.range(100).filter(expr("id < 99 OR raise_error('made-up failure')")),
        )
    warehouse.append(TABLE, spark.range(3, 4))
    assert column(warehouse.read(TABLE), "id") == [0, 1, 2, 3]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.append(TABLE, spark.range(1).selectExpr("id", "'old' AS note"))
    warehouse.append(TABLE, spark.range(1, 2).selectExpr("id", "0.5D AS beta"))
    assert_rows(warehouse.read(TABLE), [(0, "old", None), (1, None, 0.5)])
    with pytest.raises(ValueError, match="beta is double"):
        warehouse.append(TABLE, spark.range(1).selectExpr("'text' AS beta"))


def test_appended_in_run_returns_only_current_run_appends(spark, warehouse):
    warehouse.replace(TABLE, spark.range(1))
    warehouse.append(TABLE, spark.range(1, 2))
    Warehouse(spark, warehouse.root).append(TABLE, spark.range(2, 3))
    assert column(warehouse.appended_in_run(TABLE), "id") == [1]


def test_publish_adds_run_metadata_only_to_stored_table(spark, warehouse):
    assert warehouse.publish(TABLE, spark.range(2), "price").columns == ["id"]
    metadata_df = (
        warehouse.read(TABLE)
        .selectExpr("model_run_id", "model_name", "string(created_at)")
        .distinct()
    )
    assert_rows(
        metadata_df, [(warehouse.run.run_id, "price", warehouse.run.started_at)]
    )
    assert warehouse.tables("mart") == [TABLE]


def test_missing_table_and_report_are_not_found(warehouse):
    assert not warehouse.exists(TABLE) and warehouse.last_report("anything") is None
    with pytest.raises(FileNotFoundError, match=TABLE):
        warehouse.read(TABLE)


def test_write_metrics_count_rows_once_for_sorted_and_bucketed_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a b's"))
    df = spark.range(1000).selectExpr("id % 7 AS key", "id")
    for layout in ({"order_by": ["key"]}, {"buckets": Buckets(3, ["key", "id"])}):
        stored_df = warehouse.replace(
            TABLE, df, measures={"rows": "count(*)", "top": "max(id)"}, **layout
        )
        assert (
            warehouse.last_note(TABLE)["measures"] == {"rows": 1000, "top": 999}
            and stored_df.count() == 1000
        )
    with pytest.raises(ValueError, match="bucketed table is stored as Parquet"):
        warehouse.replace(TABLE, df, file_format="csv", buckets=Buckets(3, ["key"]))


def test_classifier_works_after_collecting_write_metrics(spark, warehouse):
    stored_df = warehouse.replace(TABLE, spark.range(2), measures={"rows": "count(*)"})
    df = stored_df.select(
        array_to_vector(expr("array(double(id))")).alias("features"),
        col("id").alias("label"),
    )
    assert column(
        LogisticRegression(maxIter=2).fit(df).transform(df), "prediction", "label"
    ) == [0, 1]


def test_rolling_table_retains_only_latest_version(spark):
    with rolling_table() as store:
        first_df = store(spark.range(1, numPartitions=1))
        second_df = store(first_df.selectExpr("id + 1 AS id"))
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (first_df, second_df.unpersist())
        ]
        assert [file.exists() for file in files] == [False, True] and column(
            second_df, "id"
        ) == [1]
    assert not files[1].exists()


def test_millionth_commit_is_readable_without_extra_exists_calls(
    spark, warehouse, monkeypatch
):
    def count_exists_calls_on_append(table: str) -> int:
        calls.clear()
        warehouse.append(table, spark.range(1))
        return len(calls)

    def fake_exists(fs: FileSystemClient, path: str) -> bool:
        """Record the call and simulate 999,998 existing entries for the ``old`` table and report."""
        calls.append(path)
        return ("/old/" in path and int(Path(path).stem) < 999_999) or Path(
            path
        ).exists()

    calls = []
    monkeypatch.setattr(FileSystemClient, "exists", fake_exists)
    monkeypatch.delattr(FileSystemClient, "names")
    for table in ("mart/old", "mart/new"):
        warehouse.replace(table, spark.range(1))
        warehouse.append(table, spark.range(5))
        warehouse.report("old", {"table": table})
    assert count_exists_calls_on_append("mart/old") == count_exists_calls_on_append(
        "mart/new"
    )
    assert (
        "/1000000-append" in warehouse.versions("mart/old")[1]
        and warehouse.read("mart/old").count() == 7
    )
    assert Warehouse(spark, warehouse.root).last_report("old")["table"] == "mart/new"


def test_read_only_job_does_not_require_shared_folder(spark, odd_data, monkeypatch):
    monkeypatch.delattr("candlemill.sources.warehouse.shared_folder")
    assert not market_daily(spark, odd_data).isEmpty()


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(urlparse(file).path).is_relative_to(urlparse(shared_folder(spark)).path)


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    def write_scratch_file() -> Path:
        return Path(
            urlparse(materialize(spark.range(1, numPartitions=1)).inputFiles()[0]).path
        )

    unscoped_file = write_scratch_file()
    with scratch_scope():
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert (
        unscoped_file.exists()
        and write_scratch_file().exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(1)) as cached_df:
        assert cached_df.is_cached
    assert not cached_df.is_cached


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
