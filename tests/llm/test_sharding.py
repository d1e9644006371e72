"""Tests for the external shuffle and sharded output."""

import re
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from candlemill.llm.sharding import (
    with_fisher_yates_permutation,
    shuffle_into_shards,
    swap_index,
    write_shards,
)
from candlemill.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    with_conflicting_columns,
)
from tests.llm.plain import assert_shards_balanced_and_contiguous
from tests.support import assert_rows, get_physical_plan


def collect_doc_order(docs, **options) -> list[int]:
    rows = shuffle_into_shards(docs, 7, **options).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    return [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]


def test_permutation_matches_sequential_fisher_yates(spark):
    buckets = create_local_df(
        spark, enumerate([1, 2, 5, 3000]), "bucket int, rows long"
    )
    steps = buckets.withColumn("step", expr("explode(sequence(0, int(rows) - 1))"))
    swaps = sorted(steps.select("bucket", "step", swap_index(3)).collect())
    positions = {
        row.bucket: row.places
        for row in with_fisher_yates_permutation(buckets, 3).collect()
    }
    for bucket, bucket_swaps in groupby(swaps, lambda swap: swap.bucket):
        items = list(range(len(positions[bucket])))
        for _, i, j in bucket_swaps:
            items[i], items[j] = items[j], items[i]
        assert positions[bucket] == np.argsort(items).tolist()


def test_bucket_permutations_are_uniformly_distributed(spark):
    counts_df = (
        with_fisher_yates_permutation(
            spark.range(12_000).selectExpr("id AS bucket", "4 AS rows"), 0
        )
        .groupBy("places")
        .count()
    )
    assert [count for _, count in counts_df.collect()] == pytest.approx(
        [500] * 24, abs=90
    )


def test_order_depends_on_seed_not_partitioning(spark):
    docs = documents(
        spark,
        [
            (doc_id, "a third is this" if doc_id % 3 else str(doc_id))
            for doc_id in range(2000)
        ],
    )
    order = collect_doc_order(docs, bucket_rows=100)
    with as_if_large(spark):
        assert (
            collect_doc_order(docs.repartition(5), bucket_rows=100)
            == order
            != collect_doc_order(docs, seed=1, bucket_rows=100)
        )
    assert (
        sorted(order) == list(range(2000))
        and abs(np.corrcoef(order, range(2000))[0, 1]) < 0.1
    )


def test_heavily_duplicated_row_does_not_skew_buckets(spark):
    rows = [(doc_id if doc_id % 2 else None, None) for doc_id in range(3000)]
    shuffled = (
        shuffle_into_shards(documents(spark, rows), 12)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_shards_balanced_and_contiguous(shuffled, 12)
    assert_rows([row[:2] for row in shuffled], rows)
    assert max(Counter(row.task for row in shuffled).values()) < 350


@pytest.mark.parametrize("copies", [2, 1500])
def test_duplicate_row_order_is_independent_of_partitioning(spark, copies):
    rows = [(-1, "again")] * copies + [(doc_id, str(doc_id)) for doc_id in range(500)]
    order = collect_doc_order(documents(spark, rows))
    with as_if_large(spark):
        assert collect_doc_order(documents(spark, rows[::-1]).repartition(5)) == order
    assert Counter(order) == Counter(doc_id for doc_id, _ in rows)


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id")]]
)
def test_written_shards_contain_every_row_in_slot_order(spark, tmp_path, rows):
    written = write_shards(
        with_conflicting_columns(documents(spark, rows)), 4, str(tmp_path / "shards")
    ).collect()
    assert_shards_balanced_and_contiguous(written, 4)
    assert_rows([row[:2] for row in written], rows)
    assert all(row.record == {"own": "record"} for row in written)
    for file in Path(tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))


def test_plan_shuffles_records_once_without_python_udfs(spark):
    plan = get_physical_plan(shuffle_into_shards(documents(spark, enumerate("abc")), 2))
    assert not re.search("Python|Pandas|InArrow", plan)
    assert len(re.findall(r"\) Exchange\nInput .*record", plan)) == 1
