"""Derive trading signals and risk labels from prices, returns and class probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from candlemill.functions.formulas import sql_double, to_sql_literals

# Signal classes, indexed by numeric label. Ties resolve to the lowest index.
SIGNALS = ("SELL", "HOLD", "BUY")

SIGNAL_RETURN_THRESHOLD = 0.025
SIGNAL_CONFIDENCE_THRESHOLD = 0.6
RISK_RETURN_THRESHOLD = -0.05
RISK_CONFIDENCE_THRESHOLD = 0.6
OUTPERFORM_CONFIDENCE_THRESHOLD = 0.5


def return_from_close(price_col: str) -> Column:
    """Compute the return from the current close to a future or predicted price, or null if the close is 0."""
    return expr(f"try_divide({price_col}, close) - 1")


def is_same_direction() -> Column:
    """Check whether the predicted and actual closes are both strictly above the current close, or neither is."""
    return expr("(predicted_close > close) = (target_close > close)")


def classify_return(
    return_col: str,
    sell: float = -SIGNAL_RETURN_THRESHOLD,
    buy: float = SIGNAL_RETURN_THRESHOLD,
) -> Column:
    """Classify a realized return as SELL, HOLD or BUY using the ``sell`` and ``buy`` thresholds. Nulls stay null."""
    return expr(f"""CASE WHEN {return_col} <= {sql_double(sell)} THEN 'SELL'
            WHEN {return_col} >= {sql_double(buy)} THEN 'BUY'
            WHEN {return_col} IS NOT NULL THEN 'HOLD' END""")


def most_likely_signal() -> Column:
    """Return the signal class with the highest probability."""
    return expr(
        """CASE WHEN sell_probability >= greatest(hold_probability, buy_probability) THEN 'SELL'
            WHEN hold_probability >= buy_probability THEN 'HOLD'
            ELSE 'BUY' END"""
    )


def gated_signal(
    min_probability: float = SIGNAL_CONFIDENCE_THRESHOLD, min_margin: float = 0.0
) -> Column:
    """Return SELL or BUY if it meets the confidence thresholds, otherwise HOLD.

    A side qualifies if its probability is at least ``min_probability``, is at least the HOLD probability and exceeds
    the opposite side's by at least ``min_margin``. SELL takes precedence if both qualify.
    """
    cutoff = f"greatest({sql_double(min_probability)}, hold_probability)"
    margin = sql_double(min_margin)
    return expr(
        f"""CASE WHEN sell_probability >= {cutoff} AND sell_probability - buy_probability >= {margin} THEN 'SELL'
            WHEN buy_probability >= {cutoff} AND buy_probability - sell_probability >= {margin} THEN 'BUY'
            ELSE 'HOLD' END"""
    )


def encode_signal_label(signal_col: str) -> Column:
    """Encode SELL, HOLD and BUY as 0, 1 and 2."""
    return expr(
        f"int(array_position(array({to_sql_literals(*SIGNALS)}), {signal_col}) - 1)"
    )


def five_band_signal() -> Column:
    """Bucket ``predicted_return`` into five signals at +/-1% and +/-3%. Boundary values get the stronger signal."""
    return expr("""CASE WHEN predicted_return >= 0.03 THEN 'STRONG_BUY'
            WHEN predicted_return >= 0.01 THEN 'BUY'
            WHEN predicted_return > -0.01 THEN 'HOLD'
            WHEN predicted_return > -0.03 THEN 'SELL'
            WHEN predicted_return IS NOT NULL THEN 'STRONG_SELL' END""")


def four_band_signal() -> Column:
    """Bucket ``predicted_return`` into four signals, omitting HOLD for consumers that always need a direction."""
    return expr("""CASE WHEN predicted_return > 0.03 THEN 'STRONG_BUY'
            WHEN predicted_return > 0 THEN 'BUY'
            WHEN predicted_return > -0.03 THEN 'SELL'
            WHEN predicted_return IS NOT NULL THEN 'STRONG_SELL' END""")


def risk_label(
    prob_col: str = "risk_probability", threshold: float = RISK_CONFIDENCE_THRESHOLD
) -> Column:
    """Return HIGH_RISK if the probability is at least ``threshold``, otherwise LOW_RISK. Nulls stay null."""
    return expr(
        f"CASE {prob_col} >= {sql_double(threshold)} WHEN true THEN 'HIGH_RISK' WHEN false THEN 'LOW_RISK' END"
    )
