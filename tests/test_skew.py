"""Tests that hot keys (a third of the rows or more) are spread across tasks without changing results."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from candlemill.operators.sessions import sessions
from candlemill.operators.skew import (
    find_hot_keys,
    salted_join,
    sample_for_skew,
    with_key_aggregates,
)
from candlemill.sources.tables import read_table
from tests.samples import at_market_open, make_flat_bars, with_sequence_numbers
from tests.support import DataFolder, get_physical_plan, settings

ROWS = 450_000
HOT_KEY_ROWS = 40_000


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id DIV 9 END")
    return spark.range(ROWS, numPartitions=8).withColumn("k", key)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    bars = make_flat_bars("AAA", range(10, 40)) + make_flat_bars("BBB", range(20, 50))
    raw_bars = [(str(ts), *map(str, values), symbol) for symbol, ts, *values in bars]
    raw_bars += [raw_bars[3]] * HOT_KEY_ROWS + [
        ("never", str(i), "1", "1", "1", "1", "BBB") for i in range(HOT_KEY_ROWS)
    ]
    scores = [
        (date(2024, 1, 4), "AAA", "trees", 0.7, at_market_open(date(2024, 1, 5)))
    ] * HOT_KEY_ROWS
    folder = (
        DataFolder(tmp_path_factory.mktemp("crowded"))
        .add("raw_bars", with_sequence_numbers(raw_bars))
        .add("risk_scores", scores)
    )
    folder.add(
        "trusted_bars",
        with_sequence_numbers(bars + make_flat_bars("CCC", [9]) * HOT_KEY_ROWS),
    )
    return folder.add(
        "company_listings", [(0, "AAA", "Example Holdings", None, "Banks", None)]
    ).path


def max_partition_share(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def compute_fingerprint(df: DataFrame) -> tuple:
    return tuple(df.agg(count("*"), F.sum(F.hash(*sorted(df.columns)))).first())


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    hot_keys, hot_ids = find_hot_keys(sample_for_skew(skewed), ["k"], ["id"])
    assert len(hot_keys.hashes) == 2 and hot_keys.salts > 4
    assert not hot_ids


def test_key_within_average_partition_size_is_not_hot(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        assert not find_hot_keys(sample_for_skew(skewed), ["k"])[0]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, ROWS, 7).selectExpr("id AS k", "-id AS found")
    assert compute_fingerprint(
        salted_join(skewed, lookup_df, ["k"], how)
    ) == compute_fingerprint(skewed.join(lookup_df, "k", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = salted_join(
        skewed,
        spark.range(10).selectExpr("id AS k", "id AS found"),
        ["k"],
        spread_by=["id"],
    )
    partition_ids_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("found = 7")
        .select("task")
        .distinct()
    )
    assert partition_ids_df.count() > 2


def test_key_aggregates_match_window_without_partition_skew(skewed):
    aggregated_df = with_key_aggregates(
        skewed,
        ["k"],
        {"last": "max(id)"},
        *find_hot_keys(sample_for_skew(skewed), ["k"]),
    )
    assert compute_fingerprint(aggregated_df) == compute_fingerprint(
        skewed.withColumn("last", F.max("id").over(Window.partitionBy("k")))
    )
    assert max_partition_share(aggregated_df.filter("last >= 0")) < 0.2


def test_sessions_partially_deduplicate_bars_before_shuffle(spark, crowded_data):
    assert "Partial" in get_physical_plan(
        sessions(read_table(spark, crowded_data, "trusted_bars"))
    )
