"""Tests for model training, persistence, determinism and data leakage."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, signum, udf, when

from candlemill.models.examples import cached_examples
from candlemill.models.specs import (
    PRICE_MOVE_MODEL,
    RETURN_MODEL,
    SIGNAL_MODEL,
    RandomForestParams,
    ModelSpec,
)
from candlemill.models.trees import TreeModel
from candlemill.operators.splits import Calendar
from candlemill.plans.market_data import MarketData
from candlemill.plans.training import train_outperformance_model, train_return_model
from candlemill.schemas import SESSION_KEY
from candlemill.sources.scratch import materialize
from tests.samples import make_flat_bars, with_sequence_numbers, write_trending_market
from tests.support import DataFolder, assert_rows, settings

SMALL_FOREST_SPEC = replace(RETURN_MODEL, ensemble=RandomForestParams(trees=4, depth=3))


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    return write_trending_market(DataFolder(tmp_path_factory.mktemp("market"))).path


@pytest.fixture(scope="module")
def outcomes(spark, market) -> DataFrame:
    return materialize(MarketData(spark, market).outcomes(with_sector=True))


@pytest.fixture(scope="module")
def model(outcomes) -> TreeModel:
    return fit(SMALL_FOREST_SPEC, outcomes)


def fit(spec: ModelSpec, outcomes: DataFrame) -> TreeModel:
    with cached_examples(spec, outcomes) as examples_df:
        return TreeModel.fit(
            spec, examples_df, Calendar.of(examples_df).split(*spec.splits)
        )


def scores(model: TreeModel, df: DataFrame) -> list:
    return model.score(df).select(*SESSION_KEY, *model.outputs).collect()


def write_uptrend_data(data: DataFolder, num_sessions: int) -> str:
    closes = [100 + i + i % 3 / 4 for i in range(num_sessions)]
    data.add("trusted_bars", with_sequence_numbers(make_flat_bars("AAA", closes)))
    return data.add("company_listings", [(0, "AAA", None, None, "Banks", None)]).path


def test_save_and_load_preserves_predictions(model, outcomes, warehouse):
    model.save(warehouse)
    reloaded = TreeModel.load(warehouse, model.name)
    assert (tuple(reloaded.inputs), reloaded.horizon) == (SMALL_FOREST_SPEC.inputs, 5)
    assert_rows(scores(reloaded, outcomes), scores(model, outcomes), tolerance=0)


def test_fit_is_independent_of_test_rows_and_partitioning(spark, model, outcomes):
    is_test = col("trading_date") >= SMALL_FOREST_SPEC.splits[0]
    modified_df = outcomes.where(~is_test | (col("symbol") < "T05")).repartition(3)
    modified_df = modified_df.withColumn(
        "target_return", when(is_test, 9.0).otherwise(col("target_return"))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        refitted = fit(SMALL_FOREST_SPEC, modified_df)
    assert_rows(scores(refitted, outcomes), scores(model, outcomes), tolerance=0)


def test_random_forest_reads_training_rows_once(spark, outcomes):
    spec = replace(SIGNAL_MODEL, ensemble=SMALL_FOREST_SPEC.ensemble)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("double")
    def counting_weight_udf(_):
        rows_read.add(1)
        return 1.0

    with cached_examples(spec, outcomes) as examples_df:
        fold = Calendar.of(examples_df).split(*spec.splits)
        TreeModel.fit(
            spec,
            examples_df.withColumn("counted", counting_weight_udf("symbol")),
            fold,
            col("counted"),
        )
    assert rows_read.value == fold.train.rows


def test_score_drops_or_fills_rows_with_missing_features(model, outcomes):
    assert (
        model.score(outcomes).count()
        < model.score(outcomes, fill_value=0.0).count()
        == outcomes.count()
    )
    with pytest.raises(ValueError, match="ma_50"):
        model.score(outcomes.drop("ma_50"))


def test_boosting_learns_three_classes_with_shared_trees(outcomes, warehouse):
    fit(SIGNAL_MODEL.boosted(trees=3, learning_rate=0.5), outcomes).save(warehouse)
    boosted_model = TreeModel.load(warehouse, SIGNAL_MODEL.name)
    holdout_pdf = (
        boosted_model.score(outcomes.where("trading_date >= '2025-01-01'").dropna())
        .toArrow()
        .to_pandas()
    )
    probabilities = holdout_pdf[list(boosted_model.outputs)].to_numpy()
    assert [len(tree.values) for tree in boosted_model.ensemble.trees] == [
        3,
        3,
        3,
    ] and np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == holdout_pdf.target_label).mean() > 0.5


def test_boosting_stops_early_when_validation_loss_stops_improving(outcomes):
    spec = replace(RETURN_MODEL, splits=(0.7, 0.85)).boosted(
        trees=200, learning_rate=0.9
    )
    assert 1 <= len(fit(spec, outcomes).ensemble.trees) < 20


def test_early_stopping_tolerates_loss_increases_and_keeps_best_iteration(outcomes):
    spec = replace(RETURN_MODEL, splits=(0.7, 0.85)).boosted(
        trees=16, depth=1, learning_rate=0.5, sampling=0.03
    )
    with cached_examples(spec, outcomes) as examples_df:
        fold = Calendar.of(examples_df).split(*spec.splits)
        stopped_ensemble = TreeModel.fit(spec, examples_df, fold).ensemble
        full_ensemble = TreeModel.fit(
            replace(spec, ensemble=replace(spec.ensemble, patience=None)),
            examples_df,
            fold,
        ).ensemble
    stopped_losses, full_losses = (
        [loss for _, loss in ensemble.losses[1 : len(ensemble.trees) + 1]]
        for ensemble in (stopped_ensemble, full_ensemble)
    )
    assert stopped_losses == pytest.approx(
        full_losses[: np.argmin(full_losses) + 1], rel=1e-9
    )
    assert (np.diff(stopped_losses) > 0).any()


def test_low_gain_tree_contributes_little_to_feature_importance(
    spark, outcomes, warehouse
):
    step_target = expr("if(return_1d > 0, 10D, 0) + if(body_ratio > 0.5, 0.5D, 0)")
    synthetic_df = outcomes.withColumns(
        {"return_1d": signum("return_1d"), "target_return": step_target}
    )
    spec = replace(RETURN_MODEL, inputs=("return_1d", "body_ratio", "volume"))
    boosted_model = fit(
        spec.boosted(trees=2, depth=1, sampling=1.0, learning_rate=1.0), synthetic_df
    )
    first, second, unused = (
        boosted_model.importances(spark, boosted_model.save(warehouse))
        .orderBy("rank")
        .collect()
    )
    assert (first.feature, second.feature, unused.importance) == (
        "return_1d",
        "body_ratio",
        0,
    )
    assert (
        0 < second.importance < 0.02
        and first.importance + second.importance == pytest.approx(1)
    )


def test_price_move_model_beats_naive_baseline(outcomes, warehouse):
    fit(PRICE_MOVE_MODEL, outcomes).save(warehouse)
    holdout_df = TreeModel.load(warehouse, "price").score(
        outcomes.where("trading_date >= '2025-01-01'")
    )
    errors = holdout_df.selectExpr(
        "avg(abs(predicted_close - target_close))", "avg(abs(close - target_close))"
    ).first()
    assert errors[0] < 0.9 * errors[1]


@pytest.mark.parametrize(
    ("job", "sessions"), [(train_return_model, 90), (train_outperformance_model, 30)]
)
def test_training_raises_on_empty_split(spark, data, job, sessions):
    with pytest.raises(ValueError, match="a split is empty"):
        job(spark, write_uptrend_data(data, sessions))
