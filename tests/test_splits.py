"""Tests for time-based splits, and for feature scaling and windowing for sequence models."""

from datetime import date, timedelta

import pytest

from candlemill.functions.formulas import to_aliased_columns
from candlemill.operators import sequences
from candlemill.operators.splits import Calendar
from candlemill.sources.literals import create_local_df
from tests.support import assert_rows


def make_calendar(num_days: int, rows_per_day: int = 1) -> Calendar:
    return Calendar(
        [date(2024, 1, 1) + timedelta(offset) for offset in range(num_days)],
        [rows_per_day] * num_days,
    )


def test_splits_are_contiguous_and_chronological():
    fold = make_calendar(10, rows_per_day=3).split(0.6, 0.8)
    assert (fold.train.rows, fold.validation.rows, fold.test.rows) == (18, 6, 6)
    assert (fold.validation.start, fold.test.start) == (
        date(2024, 1, 7),
        date(2024, 1, 9),
    )


def test_split_boundaries_use_double_precision():
    assert make_calendar(90).split(0.7, 0.85).train.rows == 62


def test_cutoff_date_belongs_to_later_split():
    fold = make_calendar(10).split(date(2024, 1, 4))
    assert (fold.train.end, fold.validation, fold.test.start) == (
        date(2024, 1, 3),
        None,
        date(2024, 1, 4),
    )


@pytest.mark.parametrize(
    "starts", [(0.8, 0.7), (0.0,), (0.5, 1.0), (0.7, 0.75), (date(2030, 1, 1),)]
)
def test_rejects_invalid_or_empty_splits(starts):
    with pytest.raises(ValueError, match="split"):
        make_calendar(10).split(*starts)


def test_expanding_folds_grow_training_window_and_drop_incomplete_fold():
    folds = make_calendar(10).expanding_folds(
        train=0.4, validation=0.2, test=0.2, step=0.2
    )
    assert [(fold.fold_id, fold.train.rows, fold.test.start.day) for fold in folds] == [
        (1, 4, 7),
        (2, 6, 9),
    ]
    with pytest.raises(ValueError, match="window empty"):
        make_calendar(9).expanding_folds()
    with pytest.raises(ValueError, match="no walk-forward fold fits"):
        make_calendar(10).expanding_folds(train=0.9)


def test_sliding_folds_have_fixed_window_size():
    folds = make_calendar(12).sliding_folds(train_days=5, test_days=3)
    assert [
        (fold.train.start.day, fold.train.rows, fold.test.end.day) for fold in folds
    ] == [(1, 5, 8), (4, 5, 11)]
    assert make_calendar(7).sliding_folds(train_days=5, test_days=3) == []


def test_scaling_uses_only_training_statistics(spark):
    train_df = create_local_df(
        spark,
        [(float(value), 7.0) for value in (1, 2, 3, 4, 100)],
        "x double, constant double",
    )
    scaler = sequences.RobustScaling.fit(train_df, ["x", "constant"])
    assert_rows(
        scaler.apply(create_local_df(spark, [(1003.0, 9.0)], train_df.schema)),
        [(500.0, 2.0)],
    )


def test_sliding_window_is_ordered_and_unaffected_by_earlier_outlier(spark):
    feature_exprs = {
        name: f"if(id = 0, 1e17, id + {i / 32})"
        for i, name in enumerate(sequences.STEP_INPUTS)
    }
    steps_df = spark.range(100).select(
        *to_aliased_columns(
            {
                "symbol": "'AAA'",
                "trading_date": "date_from_unix_date(id)",
                **feature_exprs,
            }
        )
    )
    last_row = (
        sequences.with_sliding_windows(steps_df).orderBy("trading_date").tail(1)[0]
    )
    features = dict(zip(sequences.WINDOW_INPUTS, sum(last_row.inputs, []), strict=True))
    assert (
        features["open_rel_29_back"],
        features["high_rel_1_back"],
        max(features.values()),
    ) == (70, 98 + 1 / 32, 99.625)
