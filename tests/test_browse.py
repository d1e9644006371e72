"""Tests for filtering, profiling and exporting stored tables."""

from datetime import date, datetime

import pytest

from candlemill.plans.browse import (
    export_table,
    table_extent,
    table_profile,
    table_rows,
)
from candlemill.sources.literals import create_local_df
from tests.samples import with_sequence_numbers
from tests.support import assert_rows

MART_TABLE = "mart/notes"
NOTE_ROWS = [
    (date(2024, 1, 2), "AAA", 'a "quoted", two-line\nnote', 0.1 + 0.2, True),
    (date(2024, 1, 3), "AAA", "", None, True),
    (date(2024, 1, 4), "AAA", None, -1e300, False),
    (date(2024, 1, 3), "BBB", " padded \\ ", 3.0, None),
]


@pytest.fixture
def place(spark, data, warehouse) -> tuple:
    """Write a small mart table and return the job arguments needed to read it."""
    schema = (
        "prediction_date date, symbol string, note string, score double, is_new boolean"
    )
    warehouse.replace(MART_TABLE, create_local_df(spark, NOTE_ROWS, schema))
    return spark, data.path, warehouse.root, MART_TABLE


def test_date_filters_use_table_specific_date_column(place):
    assert_rows(
        table_rows(*place, symbols=[" aaa"], end=date(2024, 1, 3), limit=1),
        [NOTE_ROWS[1]],
    )
    assert_rows(
        table_extent(*place, start=date(2024, 1, 3)),
        [(3, 2, date(2024, 1, 3), date(2024, 1, 4))],
    )


def test_browses_table_without_symbol_or_date_columns(spark, data, warehouse):
    warehouse.replace(MART_TABLE, spark.range(5))
    assert_rows(table_extent(spark, data.path, warehouse.root, MART_TABLE), [(5,)])
    assert (
        table_rows(spark, data.path, warehouse.root, MART_TABLE, limit=2).count() == 2
    )


def test_profiles_columns_by_data_type(place):
    profile = {
        (row.column_name, row.statistic): row[2:]
        for row in table_profile(*place).collect()
    }
    assert profile["is_new", "top_1"] == ("true", 2)
    assert profile["prediction_date", "max"] == ("2024-01-04", None)
    assert profile["score", "min"] == (None, -1e300)


def test_filtered_profile_reports_top_symbols_by_risk_and_predicted_return(
    spark, data, warehouse
):
    rows = [
        (1, "OLD", 0.9, 0.9),
        (2, "CCC", 0.7, None),
        (2, "BBB", 0.7, -0.2),
        (3, "AAA", None, -0.1),
    ]
    schema = "trading_date date, symbol string, risk_probability double, predicted_return double"
    warehouse.replace(
        MART_TABLE,
        create_local_df(
            spark, [(date(2024, 1, day), *rest) for day, *rest in rows], schema
        ),
    )
    profile_df = table_profile(
        spark, data.path, warehouse.root, MART_TABLE, start=date(2024, 1, 2)
    )
    expected = [
        ("risk_probability", "top_symbol", "BBB", 0.7),
        ("predicted_return", "top_symbol", "AAA", -0.1),
    ]
    assert_rows(profile_df.filter("statistic = 'top_symbol'"), expected)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_preserves_microseconds(spark, data, file_format):
    bars = [
        ("AAA", datetime(2024, 1, 2, 7, 0, 0, micros), *[1.0] * 5)
        for micros in (0, 250_123, 750_456)
    ]
    data.add("trusted_bars", with_sequence_numbers(bars))
    assert_rows(export_table(spark, data.path, file_format=file_format), bars)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trips_exactly(place, file_format):
    assert_rows(export_table(*place, file_format=file_format), NOTE_ROWS, tolerance=0)
