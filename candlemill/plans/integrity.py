"""Check the referential integrity of fact tables and marts against the company dimension."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.specs import (
    OUTPERFORMANCE_MODEL,
    PRICE_MODEL,
    RETURN_MODEL,
    SIGNAL_MODEL,
)
from candlemill.operators import integrity
from candlemill.operators.forecasts import (
    get_settled_price_forecasts,
    get_settled_return_forecasts,
)
from candlemill.operators.outperformance import valid_predictions
from candlemill.operators.risk import label_predictions
from candlemill.plans.market_data import MarketData
from candlemill.plans.marts import mart_table_name
from candlemill.plans.risk import ALERTS_MART
from candlemill.session import run_concurrently
from candlemill.sources.scratch import materialize, scratch_scope

ORPHANS_TABLE = "audit/orphan_symbols"
SUMMARY_TABLE = "audit/symbol_links"


@scratch_scope()
def warehouse_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows and symbols in each fact table and mart that have no match in the company dimension.

    Each orphan symbol is recorded with its table and row count. Orphans are only reported: they are not removed and
    do not fail the job. Tables that have not been written yet are derived from the inputs for the check.
    """
    market = MarketData(spark, data_dir, warehouse_dir)
    tables = _get_referencing_tables(market)
    reference_counts = materialize(
        integrity.count_symbol_references(tables, market.companies)
    )
    summary, _ = run_concurrently(
        spark,
        lambda: market.warehouse.replace(
            SUMMARY_TABLE,
            integrity.summarize_referential_integrity(reference_counts, tables),
        ),
        lambda: market.warehouse.replace(
            ORPHANS_TABLE, integrity.orphan_symbols(reference_counts)
        ),
    )
    return summary


def _get_referencing_tables(market: MarketData) -> dict[str, DataFrame]:
    """Return the tables that reference the company dimension, keyed by name.

    A mart has one row per valid prediction, so a missing mart falls back to its predictions without enrichment.
    """
    return {
        "prices": market.prices,
        "features": market.features(),
        "price_forecasts": market.stored_or(
            mart_table_name(PRICE_MODEL.name, "forecast"),
            lambda: get_settled_price_forecasts(market.input("forecast_scores")),
        ),
        "return_forecasts": market.stored_or(
            mart_table_name(RETURN_MODEL.name, "forecast"),
            lambda: get_settled_return_forecasts(
                market.input("forecast_scores"), "predicted_return_5d"
            ),
        ),
        "trading_signals": market.stored_or(
            mart_table_name(SIGNAL_MODEL.name, "trading"),
            lambda: market.input("signal_scores"),
        ),
        "outperformance": market.stored_or(
            mart_table_name(OUTPERFORMANCE_MODEL.name, "predictions"),
            lambda: valid_predictions(market.input("outperform_scores")),
        ),
        "risk_alerts": market.stored_or(
            ALERTS_MART, lambda: label_predictions(market.input("risk_scores"))
        ),
    }


JOBS = (warehouse_integrity,)
