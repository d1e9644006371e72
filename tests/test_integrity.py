"""Tests for the referential integrity of fact tables and marts against the company dimension."""

from datetime import date, datetime
from candlemill.plans.integrity import ORPHANS_TABLE, warehouse_integrity
from candlemill.plans.integrity_sql import WAREHOUSE_INTEGRITY
from tests.samples import with_sequence_numbers
from tests.support import assert_rows

DAY = date(2025, 1, 2)
TIME = datetime(2025, 1, 2, 7)


def test_reports_orphan_keys_and_row_counts_including_duplicates(
    spark, data, warehouse
):
    data.add(
        "company_listings",
        with_sequence_numbers(
            [(symbol, None, None, None, None) for symbol in ("AAA", " aaa", "")]
        ),
    )
    data.add(
        "trusted_bars",
        with_sequence_numbers(
            [(symbol, TIME, *[1.0] * 5) for symbol in ("aaa", "BBB", "BBB", " ", None)]
        ),
    )
    predicted_returns = {"AAA": None, "CCC": 0.0}
    data.add(
        "forecast_scores",
        [
            (DAY, symbol, 1.0, 1.0, DAY, 1.0, 1.0, value)
            for symbol, value in predicted_returns.items()
        ],
    )
    data.add("signal_scores", [])
    data.add(
        "outperform_scores", [("aaa ", DAY, 1.0, 1, 0.5), ("DDD", None, 1.0, 1, 0.5)]
    )
    data.add("risk_scores", [(DAY, "eee", "forest", 0.5, TIME)] * 3)
    expected_summary = [
        ("prices", 4, 3, 3, 2, 0.75),
        ("features", 2, 1, 2, 1, 0.5),
        ("price_forecasts", 2, 1, 2, 1, 0.5),
        ("return_forecasts", 1, 1, 1, 1, 1.0),
        ("trading_signals", 0, 0, 0, 0, None),
        ("outperformance", 1, 0, 1, 0, 0.0),
        ("risk_alerts", 3, 3, 1, 1, 1.0),
    ]
    expected_orphans = [
        ("prices", "BBB", 2),
        ("prices", "", 1),
        ("features", "BBB", 1),
        ("risk_alerts", "EEE", 3),
    ]
    expected_orphans += [("price_forecasts", "CCC", 1), ("return_forecasts", "CCC", 1)]
    for _ in range(2):
        assert_rows(
            warehouse_integrity(spark, data.path, warehouse.root), expected_summary
        )
        assert_rows(warehouse.read(ORPHANS_TABLE), expected_orphans)
