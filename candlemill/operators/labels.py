"""Forward-looking labels for each session, used to train models and evaluate forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, expr

from candlemill.functions.formulas import to_column_map
from candlemill.functions.signals import (
    RISK_RETURN_THRESHOLD,
    SIGNAL_RETURN_THRESHOLD,
    classify_return,
    return_from_close,
    encode_signal_label,
)
from candlemill.operators.sessions import SESSION_WINDOW_SPEC
from candlemill.schemas import require_columns

HORIZON = 5
MAX_TARGET_RETURN = 0.2

# Returns this close to the benchmark count as equal, allowing for floating-point error in the distributed mean.
BENCHMARK_TOLERANCE = 1e-12


def with_outcomes(
    daily: DataFrame,
    horizon: int = HORIZON,
    signal_threshold: float = SIGNAL_RETURN_THRESHOLD,
) -> DataFrame:
    """Add the symbol's date, open, close, return, signal class and price-drop label ``horizon`` sessions ahead.

    These are null if that session does not exist. Apply this before filtering rows, or the lead offsets will shift.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one session, not {horizon}")
    source_columns = {
        "target_date": "trading_date",
        "future_open": "open",
        "target_close": "close",
    }
    lead_exprs = {
        name: f"lead({source}, {horizon}) OVER ({SESSION_WINDOW_SPEC})"
        for name, source in source_columns.items()
    }
    return (
        daily.withColumns(to_column_map(lead_exprs))
        .withColumn("target_return", return_from_close("target_close"))
        .withColumn(
            "target_signal",
            classify_return("target_return", -signal_threshold, signal_threshold),
        )
        .withColumn("target_label", encode_signal_label("target_signal"))
        .withColumn(
            "risk_drop_label", expr(f"int(target_return <= {RISK_RETURN_THRESHOLD})")
        )
    )


def with_outperformance(
    outcomes: DataFrame, relative_to_future: bool = True
) -> DataFrame:
    """Keep rows with a known outcome and label them 1 if they beat that date's equal-weight benchmark.

    By default the return is relative to the future close, so 100 to 110 is 0.0909; published labels are
    defined that way. ``relative_to_future=False`` gives the conventional return.
    """
    future_return = (
        expr("1 - try_divide(close, target_close)")
        if relative_to_future
        else return_from_close("target_close")
    )
    settled = outcomes.withColumn("future_return", future_return).filter(
        "future_return IS NOT NULL"
    )
    # One row per date is small enough to broadcast, which avoids shuffling all of a date's rows to one task.
    benchmark = settled.groupBy("trading_date").agg(
        avg("future_return").alias("benchmark_return")
    )
    label = expr(f"int(future_return - benchmark_return >= {BENCHMARK_TOLERANCE})")
    return settled.join(broadcast(benchmark), "trading_date").withColumn("label", label)


def filter_trainable_rows(
    outcomes: DataFrame,
    feature_columns: Sequence[str],
    max_abs_return: float | None = MAX_TARGET_RETURN,
) -> DataFrame:
    """Keep rows with all features and an absolute target return of at most ``max_abs_return`` (``None``: no cap).

    The cap excludes stock splits and bad ticks from training. It filters on the outcome, so metrics on the
    remaining rows are somewhat optimistic compared with live trading.
    """
    require_columns(outcomes, feature_columns, "the feature table")
    complete_rows = outcomes.dropna(subset=[*feature_columns, "target_return"])
    return (
        complete_rows
        if max_abs_return is None
        else complete_rows.filter(F.abs("target_return") <= max_abs_return)
    )
