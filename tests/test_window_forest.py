"""Tests for the random forest that reads sliding windows in place, checked against materialized windows."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, flatten, when

from candlemill.models import trees, window_forest
from candlemill.models.examples import to_examples
from candlemill.models.specs import RandomForestParams, ModelSpec
from candlemill.models.trees import TreeModel
from candlemill.operators.sequences import with_sliding_windows
from candlemill.operators.splits import Calendar, Fold
from candlemill.plans.sequence_training import train_sequence_signal_model
from candlemill.sources.literals import create_local_df
from tests.samples import generate_weekdays
from tests.support import assert_rows

FEATURE_COLUMNS = tuple(f"{name}_{lag}" for lag in (2, 1, 0) for name in "ab")
REGRESSOR_SPEC = ModelSpec(
    "level",
    FEATURE_COLUMNS,
    "level",
    ("answer",),
    splits=(0.8,),
    ensemble=RandomForestParams(3, 3, min_leaf_rows=20),
)
CLASSIFIER_SPEC = replace(
    REGRESSOR_SPEC, target="grade", outputs=("low", "middle", "high"), classes=3
)


@pytest.fixture(scope="module")
def steps(spark) -> DataFrame:
    """Build time series whose targets depend on ``a`` at lag 2 and ``b`` at lag 0. Two symbols have no full window."""
    rng, rows = np.random.default_rng(0), []
    for symbol, count in zip("ABCDEF", (200, 1, 150, 2, 200, 3)):
        a, b = rng.integers(0, 6, (2, count)).astype(float)
        level = np.roll(a, 2) + b + rng.normal(0, 0.3, count)
        columns = (a, b, level, np.digitize(level, [3.5, 6.5]))
        rows += zip(
            [symbol] * count,
            generate_weekdays(date(2023, 1, 2), count),
            *(values.tolist() for values in columns),
        )
    return create_local_df(
        spark,
        rows,
        "symbol string, trading_date date, a double, b double, level double, grade int",
    )


@pytest.fixture(autouse=True)
def in_place(monkeypatch) -> None:
    monkeypatch.setattr(trees, "MAX_COPIED_WINDOW_VALUES", 0)


def fit(spec: ModelSpec, steps: DataFrame) -> tuple[TreeModel, DataFrame, Fold]:
    windows_df = to_examples(
        spec, with_sliding_windows(steps, ["a", "b"], 3), flatten("inputs"), ()
    )
    fold = Calendar.of(windows_df).split(*spec.splits)
    return (
        TreeModel.fit(
            spec, windows_df, fold, steps=to_examples(spec, steps, ["a", "b"], ())
        ),
        windows_df,
        fold,
    )


def reference_tree_predictions(
    inputs: np.ndarray, targets: np.ndarray, tree_id: int, node_id: int = 1
) -> np.ndarray:
    """Return per-row predictions from a depth-3 tree that tries every split on each node's sampled features."""
    feature_indices = np.sort(
        np.random.default_rng([42, tree_id, node_id]).permutation(6)[:2]
    )
    split_masks = [
        inputs[:, idx] > threshold
        for idx in feature_indices
        for threshold in np.unique(inputs[:, idx])
    ]
    valid_splits = [
        right for right in split_masks if min(right.sum(), (~right).sum()) >= 20
    ]
    predictions = np.tile(targets.mean(axis=0), (len(targets), 1))
    if node_id < 8 and valid_splits:
        right = min(
            valid_splits,
            key=lambda split: sum(
                targets[mask].var(axis=0).sum() * mask.sum() for mask in (split, ~split)
            ),
        )
        for child_id, mask in enumerate((~right, right), start=2 * node_id):
            predictions[mask] = reference_tree_predictions(
                inputs[mask], targets[mask], tree_id, child_id
            )
    return predictions


@pytest.mark.parametrize(
    "spec", [REGRESSOR_SPEC, CLASSIFIER_SPEC], ids=["regressor", "classifier"]
)
def test_forest_without_bootstrap_matches_exhaustive_split_search(
    steps, spec, monkeypatch
):
    monkeypatch.setattr(window_forest, "_AT_MOST", np.array([-1.0]))
    model, windows_df, fold = fit(spec, steps)
    train_df = fold.train.of(windows_df)
    scored = model.predict(
        train_df.withColumn("written_out", col("features"))
    ).collect()
    inputs = np.array([row.written_out for row in scored])
    labels = np.array([row[spec.target] for row in scored])
    targets = np.eye(3)[labels] if spec.classes else labels[:, None]
    expected = np.mean(
        [reference_tree_predictions(inputs, targets, tree_id) for tree_id in range(3)],
        axis=0,
    )
    np.testing.assert_allclose(
        [[row[name] for name in spec.outputs] for row in scored], expected, atol=1e-9
    )


def test_predictions_are_unaffected_by_test_labels_partitioning_and_save_load(
    steps, warehouse, monkeypatch
):
    model, windows_df, fold = fit(REGRESSOR_SPEC, steps)
    monkeypatch.setattr(window_forest, "MAX_TASK_STEPS", 40)
    corrupted_target = when(col("trading_date") >= fold.test.start, 99.0).otherwise(
        col("level")
    )
    fit(REGRESSOR_SPEC, steps.withColumn("level", corrupted_target).repartition(3))[
        0
    ].save(warehouse)
    test_df = fold.test.of(windows_df)
    assert_rows(
        TreeModel.load(warehouse, "level").predict(test_df),
        model.predict(test_df).collect(),
        tolerance=0,
    )
    assert model.predict(test_df).corr("answer", "level") > 0.6
