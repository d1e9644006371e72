"""Tests for summary statistics over a filtered slice of a mart."""

from datetime import date, datetime

import pytest
from candlemill.plans.slices import mart_slice_insights
from tests.samples import with_sequence_numbers
from tests.support import assert_rows

FIRST, LAST = date(2025, 2, 3), date(2025, 3, 31)
RISK_ROWS = [
    (date(2025, 2, 2), "AAA", 1.0),
    *[(FIRST, " dskw00", 0.25)] * 2,
    (LAST, "CCC", 0.75),
    (LAST, "BBB", 0.75),
    (LAST, "AAA", None),
    (date(2025, 4, 1), "AAA", 1.0),
]


@pytest.fixture
def inputs(data) -> str:
    data.add(
        "risk_scores",
        [
            (day, symbol, "forest", probability, datetime(2025, 5, 1))
            for day, symbol, probability in RISK_ROWS
        ],
    )
    data.add(
        "trusted_bars",
        with_sequence_numbers(
            [("BBB", datetime(2025, 3, 31, 7), 2.0, 4.0, 1.0, 3.0, 50.0)]
        ),
    )
    return data.add(
        "forecast_scores",
        [(date(2025, 1, 2), "AAA", 8.0, 1.0, date(2025, 1, 9), 10.0, 12.0, None)],
    ).path


def test_default_slices_use_inclusive_date_bounds_and_skip_nulls(spark, inputs):
    insights = mart_slice_insights(spark, inputs).collect()

    def get_slice_stats(slice_name: str) -> list[tuple]:
        return [row[1:] for row in insights if row.slice_name == slice_name]

    assert_rows(
        get_slice_stats("forecast"),
        [("symbol", "rows", None, 0.0), ("symbol", "distinct", None, 0.0)],
    )
    expected = [("symbol", "rows", None, 2.0), ("symbol", "distinct", None, 1.0)]
    expected += [
        ("risk_label", "top_1", "LOW_RISK", 2.0),
        ("risk_probability", "top_symbol", "DSKW00", 0.25),
    ]
    expected += [
        ("prediction_date", statistic, "2025-02-03", None)
        for statistic in ("min", "max")
    ]
    expected += [
        ("risk_probability", statistic, None, 0.25)
        for statistic in ("mean", "min", "max")
    ]
    assert_rows(get_slice_stats("risk_symbol"), expected)
    assert set(get_slice_stats("risk")) >= {
        ("symbol", "rows", None, 4.0),
        ("symbol", "distinct", None, 3.0),
        ("risk_label", "top_1", "HIGH_RISK", 2.0),
        ("risk_label", "top_2", "LOW_RISK", 2.0),
        ("prediction_date", "max", "2025-03-31", None),
        ("risk_probability", "top_symbol", "BBB", 0.75),
        ("close", "mean", None, 3.0),
    }


@pytest.mark.parametrize(
    ("choice", "name", "rows"),
    [
        ({}, "risk", 6),
        ({"day": LAST}, "risk", 2),
        ({"symbol": " aaa ", "start": FIRST}, "risk_symbol", 1),
    ],
)
def test_symbol_and_date_filters_are_optional(spark, inputs, choice, name, rows):
    insights_df = mart_slice_insights(spark, inputs, mart="risk", **choice)
    assert_rows(
        insights_df.filter("statistic = 'rows'"),
        [(name, "symbol", "rows", None, float(rows))],
    )


@pytest.mark.parametrize(
    "choice",
    [{"mart": "sales"}, {"symbol": "AAA"}, {"mart": "risk", "day": LAST, "end": LAST}],
)
def test_rejects_invalid_or_ambiguous_filters(spark, data, choice):
    with pytest.raises(ValueError, match="must be risk or forecast|either a day"):
        mart_slice_insights(spark, data.path, **choice)
