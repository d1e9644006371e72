"""Chronological train, validation and test splits of labeled data. All rows of a date stay in the same split."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from candlemill.functions.formulas import to_aliased_columns
from candlemill.operators.binary_metrics import label_counts
from candlemill.sources.literals import create_local_df

SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class Period:
    """An inclusive range of trading dates and its row count."""

    start: date
    end: date
    rows: int

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the dates in this period."""
        return df.filter(col("trading_date").between(self.start, self.end))


@dataclass(frozen=True)
class Fold:
    """The train, optional validation and test periods for one model fit."""

    fold_id: int
    train: Period
    validation: Period | None
    test: Period

    def split_name(self) -> Column:
        """Return a column with the name of each row's split."""
        return assign_split_by_date(
            self.test.start, self.validation.start if self.validation else None
        )


@dataclass(frozen=True)
class Calendar:
    """A table's distinct dates and their row counts; only a few thousand entries regardless of table size."""

    dates: Sequence[date]
    row_counts: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Build a calendar by counting the rows per ``trading_date``."""
        daily_counts = sorted(df.groupBy("trading_date").count().collect())
        return cls(
            [day for day, _ in daily_counts],
            [row_count for _, row_count in daily_counts],
        )

    def __len__(self) -> int:
        return len(self.dates)

    def period(self, start: int, stop: int) -> Period:
        """Return the period for date indices ``[start, stop)``. Raise ``ValueError`` if empty or out of bounds."""
        if not 0 <= start < stop <= len(self):
            raise ValueError(
                f"a split is empty: the rows have only {len(self)} distinct dates"
            )
        return Period(
            self.dates[start], self.dates[stop - 1], sum(self.row_counts[start:stop])
        )

    def split(self, *cutoffs: float | date) -> Fold:
        """Split at the start of the test period, or at the starts of the validation and test periods.

        Each cutoff is a date or a fraction of the distinct dates.
        """
        validate_split_fractions(
            *(cutoff for cutoff in cutoffs if not isinstance(cutoff, date))
        )
        boundaries = [
            (
                bisect_left(self.dates, cutoff)
                if isinstance(cutoff, date)
                else int(len(self) * cutoff)
            )
            for cutoff in cutoffs
        ]
        return self._fold(1, 0, *boundaries, len(self))

    def expanding_folds(
        self,
        train: float = 0.5,
        validation: float = 0.1,
        test: float = 0.1,
        step: float = 0.1,
        max_folds: int | None = 4,
    ) -> list[Fold]:
        """Build walk-forward folds whose training window expands by ``step``. Sizes are fractions of the dates."""
        sizes = [
            int(len(self) * fraction) for fraction in (train, validation, test, step)
        ]
        if min(sizes) < 1:
            raise ValueError(
                f"{len(self)} distinct dates leave a walk-forward window empty"
            )
        train_days, validation_days, test_days, step_days = sizes
        train_stops = range(
            train_days, len(self) - validation_days - test_days + 1, step_days
        )[:max_folds]
        if not train_stops:
            raise ValueError(
                f"no walk-forward fold fits into {len(self)} distinct dates"
            )
        return [
            self._fold(
                fold_id,
                0,
                stop,
                stop + validation_days,
                stop + validation_days + test_days,
            )
            for fold_id, stop in enumerate(train_stops, start=1)
        ]

    def sliding_folds(self, train_days: int = 500, test_days: int = 50) -> list[Fold]:
        """Build fixed-length folds that slide by one test period, or an empty list if there are too few dates."""
        if min(train_days, test_days) < 1:
            raise ValueError("sliding windows need at least one date each")
        starts = range(0, len(self) - train_days - test_days + 1, test_days)
        return [
            self._fold(
                fold_id, start, start + train_days, start + train_days + test_days
            )
            for fold_id, start in enumerate(starts, start=1)
        ]

    def _fold(self, fold_id: int, *boundaries: int) -> Fold:
        train, *validation, test = (
            self.period(start, stop) for start, stop in pairwise(boundaries)
        )
        return Fold(fold_id, train, validation[0] if validation else None, test)


def validate_split_fractions(*fractions: float) -> None:
    """Raise ``ValueError`` unless the fractions are strictly increasing and between 0 and 1, exclusive."""
    if not all(lower < upper for lower, upper in pairwise((0, *fractions, 1))):
        raise ValueError(
            f"split fractions must rise strictly between 0 and 1, not {fractions}"
        )


def assign_split_by_date(
    test_start: date, validation_start: date | None = None
) -> Column:
    """Assign each row to ``train``, ``validation`` or ``test`` by date. Start dates are inclusive."""
    trading_date = col("trading_date")
    is_train = trading_date < (validation_start or test_start)
    return (
        when(is_train, "train")
        .when(trading_date < test_start, "validation")
        .otherwise("test")
    )


def build_fold_table(
    spark: SparkSession, folds: Sequence[Fold], splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return one row per fold with the start date, end date and row count of each of its ``splits``."""
    column_defs = [
        f"{name}_start_date date, {name}_end_date date, {name}_rows bigint"
        for name in splits
    ]

    def to_row(fold: Fold) -> list:
        periods = [getattr(fold, name) for name in splits]
        return [
            fold.fold_id,
            *(
                value
                for period in periods
                for value in (period.start, period.end, period.rows)
            ),
        ]

    return create_local_df(
        spark, map(to_row, folds), ", ".join(["fold_id int", *column_defs])
    )


def count_labels_by_day(df: DataFrame, label_col: str) -> DataFrame:
    """Count the ``positives`` and ``negatives`` of a 0/1 label per date."""
    return df.groupBy("trading_date").agg(*to_aliased_columns(label_counts(label_col)))


def compute_class_balance(daily_counts_df: DataFrame, fold: Fold | None) -> DataFrame:
    """Compute each split's row count, date range, class counts and balancing weight for the positive class.

    Expects the output of ``count_labels_by_day``. The result is empty if ``fold`` is None.
    """
    metric_exprs = {
        "row_count": "sum(positives + negatives)",
        "start_date": "min(trading_date)",
        "end_date": "max(trading_date)",
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "positive_weight": "coalesce(try_divide(sum(negatives), sum(positives)), 1)",
    }
    split_df = (
        daily_counts_df.withColumn("split", fold.split_name())
        if fold
        else daily_counts_df.withColumn("split", lit("")).limit(0)
    )
    return split_df.groupBy("split").agg(*to_aliased_columns(metric_exprs))
