"""Report tables for trading signals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from candlemill.functions.formulas import to_column_map, to_aliased_columns
from candlemill.functions.signals import (
    SIGNAL_CONFIDENCE_THRESHOLD,
    SIGNALS,
    gated_signal,
    most_likely_signal,
    classify_return,
    return_from_close,
)
from candlemill.operators.frames import union_named_lists
from candlemill.operators.ranking import filter_latest_date, get_top_n_rows
from candlemill.schemas import PROBABILITY_COLUMNS, SESSION_KEY, require_columns


def with_signals(
    scores_df: DataFrame,
    min_probability: float = SIGNAL_CONFIDENCE_THRESHOLD,
    min_margin: float = 0.0,
) -> DataFrame:
    """Add the predicted signal, confidence-gated signal, confidence and buy/sell margin from class probabilities."""
    require_columns(scores_df, PROBABILITY_COLUMNS, "the signal scores")
    signal_exprs = {
        "predicted_signal": most_likely_signal(),
        "adjusted_signal": gated_signal(min_probability, min_margin),
        "signal_confidence": "greatest(sell_probability, hold_probability, buy_probability)",
        "buy_sell_margin": "buy_probability - sell_probability",
    }
    return scores_df.withColumns(to_column_map(signal_exprs))


def with_signal_outcomes(signals_df: DataFrame) -> DataFrame:
    """Add the realized return, its class and whether the ungated signal was correct; null until the outcome is known."""
    require_columns(signals_df, ("close", "target_close"), "the signal scores")
    return (
        signals_df.withColumn("target_return", return_from_close("target_close"))
        .withColumn("target_signal", classify_return("target_return"))
        .withColumn("is_correct", expr("predicted_signal = target_signal"))
    )


def build_trading_signal_rows(signals_df: DataFrame) -> DataFrame:
    """Select the published columns from signals enriched with their outcome and sector."""
    return signals_df.select(
        "trading_date",
        "symbol",
        "target_date",
        "close",
        "volume",
        *PROBABILITY_COLUMNS,
        "predicted_signal",
        "adjusted_signal",
        "signal_confidence",
        "buy_sell_margin",
        "target_return",
        "target_signal",
        "is_correct",
        "encode_sector",
        "sector",
    )


def build_signal_accuracy_rows(signals_df: DataFrame) -> DataFrame:
    """Return the actual and ungated predicted signals by target date, dropping unknown outcomes."""
    return signals_df.dropna(subset="target_signal").selectExpr(
        "target_date AS date",
        "symbol",
        "target_signal AS real_signal",
        "predicted_signal",
        "is_correct",
    )


def count_by_sector(signals_df: DataFrame) -> DataFrame:
    """Count gated signals per day and sector. Symbols with a null sector form their own group."""
    count_exprs = {
        f"{signal.lower()}_count": f"count_if(adjusted_signal = '{signal}')"
        for signal in SIGNALS
    }
    grouped = signals_df.groupBy("trading_date", "sector", "encode_sector")
    return grouped.agg(
        *to_aliased_columns({**count_exprs, "total_symbols": "count(*)"})
    )


def build_watchlists(signals_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest day's top BUY and SELL candidates, and the all-time strongest gated signal for each side.

    A candidate's ``status`` is its side if the gated signal matches that side, otherwise WATCH.
    """

    def rank_candidates(
        df: DataFrame, side: str, score_col: str, top_n: int
    ) -> DataFrame:
        status_expr = f"if(adjusted_signal = '{side}', '{side}', 'WATCH') AS status"
        display_cols = (
            "close",
            "volume",
            "buy_probability",
            "sell_probability",
            "buy_sell_margin",
        )
        top_df = get_top_n_rows(df, [desc(score_col), *SESSION_KEY], top_n)
        return top_df.selectExpr(
            "rank", "trading_date", "symbol", status_expr, *display_cols
        )

    latest_df = filter_latest_date(signals_df, "trading_date")
    return union_named_lists(
        {
            "latest_buy": rank_candidates(
                latest_df.filter("buy_sell_margin >= 0"),
                "BUY",
                "buy_probability",
                limit,
            ),
            "latest_sell": rank_candidates(
                latest_df.filter("buy_sell_margin <= 0"),
                "SELL",
                "sell_probability",
                limit,
            ),
            "strongest_buy": rank_candidates(
                signals_df.filter("adjusted_signal = 'BUY'"),
                "BUY",
                "buy_sell_margin",
                1,
            ),
            "strongest_sell": rank_candidates(
                signals_df.filter("adjusted_signal = 'SELL'"),
                "SELL",
                "sell_probability",
                1,
            ),
        }
    )
