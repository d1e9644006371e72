"""Tests for the disk usage of running jobs, and that storage optimizations preserve results."""

from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from time import sleep

import pytest
from pyspark.sql.functions import col, expr

from candlemill.models.examples import (
    FEATURES,
    cached_examples,
    repartition_deterministically,
    build_trainable_examples,
)
from candlemill.models.specs import RISK_MODEL, SIGNAL_MODEL, RandomForestParams
from candlemill.models.trees import TreeModel
from candlemill.operators.splits import Period
from candlemill.plans import training
from candlemill.plans.market_data import MarketData
from candlemill.schemas import SESSION_KEY
from tests.samples import make_flat_bars, with_sequence_numbers, write_trending_market
from tests.support import DataFolder, assert_rows, count_table_scans, settings

SMALL_FOREST = RandomForestParams(trees=2, depth=2)


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    return write_trending_market(DataFolder(tmp_path_factory.mktemp("market"))).path


def capture_before_each_fit(monkeypatch, callback, model_cls=TreeModel) -> list:
    """Patch ``model_cls.fit`` and return a list that records the result of ``callback`` before each fit."""
    captured, original_fit = [], model_cls.fit

    def fit_spy(*args, **kwargs):
        captured.append(callback())
        return original_fit(*args, **kwargs)

    monkeypatch.setattr(model_cls, "fit", fit_spy)
    return captured


def get_shuffle_file_sizes(spark) -> dict[str, int]:
    """Return the size in bytes of each shuffle file in the local Spark session, keyed by file name."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file.name] = file.stat().st_size
    return sizes


def shuffle_bytes_since(spark, baseline_sizes: dict[str, int]) -> int:
    return sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in baseline_sizes
    )


def force_large_fit(monkeypatch) -> None:
    """Force every fit onto the large-dataset code path while keeping the partition count of a small fit."""
    monkeypatch.setattr("candlemill.models.examples.VALUES_PER_PARTITION", 1)
    monkeypatch.setattr("candlemill.models.examples.partitions_for", lambda *_: 8)


def test_period_outcomes_match_full_history_across_trading_halts(spark, data):
    closes = [100 + i * 7 % 13 / 3 for i in range(260)]
    halted_bars = make_flat_bars("HALT", closes)
    delisted_bars = make_flat_bars("END", closes[:100])
    bars = [
        *make_flat_bars("ALL", closes),
        *halted_bars[:70],
        *halted_bars[130:150],
        *halted_bars[230:],
        *delisted_bars,
    ]
    data.add("trusted_bars", with_sequence_numbers(bars)).add(
        "company_listings", [(0, "ALL", None, None, "Banks", None)]
    )
    market_data = MarketData(spark, data.path)
    history_df = market_data.outcomes(with_sector=True, horizon=3)
    get_period_outcomes = market_data.outcomes_by_period(True, 3)
    trading_dates = sorted(
        row.trading_date for row in history_df.filter("symbol = 'ALL'").collect()
    )
    assert_rows(get_period_outcomes(), history_df.collect(), tolerance=0)
    for start, end in ((0, 20), (135, 160), (250, 259)):
        period = Period(trading_dates[start], trading_dates[end], 0)
        assert_rows(
            get_period_outcomes(period), period.of(history_df).collect(), tolerance=0
        )


@pytest.mark.parametrize(
    "inputs", [SIGNAL_MODEL.inputs, RISK_MODEL.inputs, ("body_ratio", "volume")]
)
def test_repartition_preserves_features_when_ratio_differs_from_formula(
    spark, market, inputs
):
    modified_ratio = expr("if(day(trading_date) = 3, 7, price_vs_ma20)")
    outcomes_df = (
        MarketData(spark, market)
        .outcomes(with_sector=True)
        .withColumns({"ma5_vs_ma20": modified_ratio})
    )
    examples_df = build_trainable_examples(
        replace(SIGNAL_MODEL, inputs=inputs), outcomes_df.filter("symbol < 'T02'")
    )
    expected_df = (
        examples_df.repartition(8, *SESSION_KEY)
        .sortWithinPartitions(*SESSION_KEY)
        .select(FEATURES, "target_label")
    )
    assert (
        repartition_deterministically(
            examples_df, 1, inputs, col("target_label")
        ).collect()
        == expected_df.collect()
        != []
    )


def test_forest_repartition_excludes_derived_ratios_from_shuffle(spark, market):
    def measure_shuffle_bytes(df) -> int:
        baseline_sizes = get_shuffle_file_sizes(spark)
        df.collect()
        return shuffle_bytes_since(spark, baseline_sizes)

    with cached_examples(
        SIGNAL_MODEL, MarketData(spark, market).outcomes(), ()
    ) as examples_df:
        baseline_df = examples_df.select(*SESSION_KEY, FEATURES).repartition(
            8, *SESSION_KEY
        )
        optimized_df = repartition_deterministically(
            examples_df, examples_df.count(), SIGNAL_MODEL.inputs
        )
        assert (
            0
            < measure_shuffle_bytes(optimized_df)
            < 0.8 * measure_shuffle_bytes(baseline_df)
        )


def test_market_mean_and_labels_reuse_deduplicated_bars(spark, market, monkeypatch):
    scan_counts = []
    add_labels = training.with_outperformance

    def outperformance_spy(outcomes_df):
        scan_counts.append(count_table_scans(add_labels(outcomes_df), "trusted_bars"))
        return add_labels(outcomes_df)

    monkeypatch.setattr(training, "with_outperformance", outperformance_spy)
    spec = replace(training.OUTPERFORMANCE_MODEL, ensemble=SMALL_FOREST)
    assert not training.train_outperformance_model(
        spark, market, spec=spec
    ).isEmpty() and scan_counts == [0]
