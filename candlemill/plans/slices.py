"""Profile mart slices filtered by symbol and date range."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.specs import PRICE_MODEL
from candlemill.operators import browse, forecasts, risk
from candlemill.operators.frames import union_named_lists
from candlemill.plans.market_data import MarketData
from candlemill.plans.marts import mart_table_name
from candlemill.plans.risk import ALERTS_MART
from candlemill.sources.scratch import materialize

# Default filters, used when no mart is specified.
DEFAULT_SYMBOL = "DSKW00"
DEFAULT_PERIOD = (date(2025, 2, 3), date(2025, 3, 31))


class _MartSpec(NamedTuple):
    """A mart's table name, its builder function, and the columns to profile in addition to symbol and dates."""

    table: str
    derive: Callable[[MarketData], DataFrame]
    described: tuple[str, ...]


def mart_slice_insights(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mart: str | None = None,
    symbol: str | None = None,
    day: date | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Profile a slice of the ``risk`` or ``forecast`` mart and report its top symbol by risk or predicted return.

    Optionally filter by ``symbol`` (ignoring case and surrounding whitespace) and by prediction date, using either
    a single ``day`` or a range from ``start`` to ``end``. With no mart or filters, profile three slices of the default
    period: both marts, and the risk mart for the default symbol. A mart that is not stored yet is derived from the inputs.
    """
    if day and (start or end):
        raise ValueError("choose either a day or a range of dates")
    market = MarketData(spark, data_dir, warehouse_dir)
    if all(arg is None for arg in (mart, symbol, day, start, end)):
        slices = {
            name: _load_slice(market, name, None, *DEFAULT_PERIOD)
            for name in _MART_SPECS
        }
        slices["risk_symbol"] = browse.slice_table(slices["risk"], DEFAULT_SYMBOL)
    else:
        name = mart if symbol is None else f"{mart}_symbol"
        slices = {name: _load_slice(market, mart, symbol, day or start, day or end)}
    profiles_df = union_named_lists(
        {name: browse.describe_slice(slice_df) for name, slice_df in slices.items()}
    )
    return profiles_df.withColumnRenamed("list_name", "slice_name")


def _load_slice(
    market: MarketData,
    mart_name: str | None,
    symbol: str | None,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Load the slice's columns to profile, materialized once for reuse across all statistics."""
    if mart_name not in _MART_SPECS:
        raise ValueError(
            f"the mart must be {' or '.join(_MART_SPECS)}, not {mart_name}"
        )
    spec = _MART_SPECS[mart_name]
    mart_df = market.stored_or(spec.table, lambda: spec.derive(market))
    return materialize(
        browse.slice_table(
            mart_df, symbol, start, end, ["target_date", *spec.described]
        )
    )


def _build_risk_alerts(market: MarketData) -> DataFrame:
    predictions = risk.label_predictions(market.input("risk_scores"))
    return risk.join_session_columns(predictions, market.outcomes(), risk.ALERT_CONTEXT)


def _build_price_forecasts(market: MarketData) -> DataFrame:
    return forecasts.build_price_forecast_rows(
        forecasts.get_settled_price_forecasts(market.input("forecast_scores"))
    )


_MART_SPECS = {
    "risk": _MartSpec(
        ALERTS_MART,
        _build_risk_alerts,
        (
            "risk_label",
            "risk_probability",
            "return_5d",
            "close",
            "volume",
            "open",
            "high",
        ),
    ),
    "forecast": _MartSpec(
        mart_table_name(PRICE_MODEL.name, "forecast"),
        _build_price_forecasts,
        (
            "predicted_return",
            "actual_return",
            "real_close",
            "predicted_close",
            "direction_correct",
        ),
    ),
}

JOBS = (mart_slice_insights,)
