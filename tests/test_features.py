"""Tests for sessions, indicators, labels and the company dimension."""

import re
from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from candlemill.operators.indicators import latest_indicators, with_indicators
from candlemill.operators.labels import (
    filter_trainable_rows,
    with_outcomes,
    with_outperformance,
)
from candlemill.operators.sessions import sessions
from candlemill.operators.symbols import SectorCodes, companies
from candlemill.plans.market import (
    market_daily,
    market_leaders,
    market_overview,
    sector_performance,
    symbol_price_matrix,
)
from candlemill.schemas import INPUT_SCHEMAS, to_ddl
from candlemill.sources.literals import create_local_df
from candlemill.sources.tables import read_table
from tests.samples import (
    make_flat_bars,
    with_sequence_numbers,
    make_trending_bars,
    generate_weekdays,
)
from tests.support import assert_rows, column, get_physical_plan

TRENDING_BARS = make_trending_bars(("AAA",), generate_weekdays(date(2024, 1, 1), 70))


def make_sessions(spark, bars: list[tuple]) -> DataFrame:
    return sessions(
        create_local_df(
            spark, with_sequence_numbers(bars), to_ddl(INPUT_SCHEMAS["trusted_bars"])
        )
    )


def test_sessions_keep_latest_complete_bar_per_day(spark):
    morning, noon, evening = (datetime(2024, 1, 2, hour) for hour in (7, 12, 23))
    bars = [
        ("AAA", noon, *[1.0] * 5),
        (" aaa", noon, *[2.0] * 5),
        ("AAA", morning, *[3.0] * 5),
    ]
    bars += [("AAA", evening, None, *[4.0] * 4), (" ", evening, *[5.0] * 5)]
    assert_rows(make_sessions(spark, bars), [("AAA", date(2024, 1, 2), *[2.0] * 5)])


def test_rolling_indicators_match_pandas(spark):
    actual = pd.DataFrame(
        row.asDict()
        for row in with_indicators(make_sessions(spark, TRENDING_BARS))
        .orderBy(2)
        .collect()
    )
    returns = actual.close.pct_change()
    expected = {
        **{
            f"return_{window}d": actual.close.pct_change(window)
            for window in (1, 3, 5, 10, 20)
        },
        **{
            f"ma_{window}": actual.close.rolling(window).mean()
            for window in (5, 20, 50)
        },
        **{
            f"volume_ma_{window}": actual.volume.rolling(window).mean()
            for window in (5, 20)
        },
        **{
            f"volatility_{window}d": returns.rolling(window).std() for window in (5, 20)
        },
        "drawdown_20d": actual.close / actual.close.rolling(20).max() - 1,
    }
    for name, values in expected.items():
        np.testing.assert_allclose(
            actual[name], values, rtol=1e-10, atol=1e-12, err_msg=name
        )


def test_indicators_handle_flat_bars_and_division_by_zero(spark):
    zero_volume_bars = [(*bar[:-1], 0.0) for bar in make_flat_bars("AAA", [10] * 21)]
    latest = latest_indicators(make_sessions(spark, zero_volume_bars)).first()
    assert (latest.volatility_20d, latest.body_ratio, latest.close_position) == (
        0,
        0,
        0.5,
    )
    assert (
        latest.volatility_change,
        latest.volume_change_1d,
        latest.volume_ratio_5_20,
        latest.ma_50,
    ) == (None,) * 4


def test_indicators_have_no_lookahead_bias(spark):
    actual_df = with_indicators(make_sessions(spark, TRENDING_BARS)).where(
        f"trading_date <= '{TRENDING_BARS[59][1].date()}'"
    )
    assert_rows(
        actual_df,
        with_indicators(make_sessions(spark, TRENDING_BARS[:60])).collect(),
        tolerance=0,
    )


def test_indicators_and_outcomes_share_one_shuffle(spark):
    sessions_df = make_sessions(spark, TRENDING_BARS)
    assert (
        get_physical_plan(with_outcomes(with_indicators(sessions_df))).count(
            ") Exchange"
        )
        == get_physical_plan(sessions_df).count(") Exchange") + 1
    )


def test_outcome_horizon_counts_sessions_not_calendar_days(spark):
    timestamps = [datetime(2024, 1, day) for day in (1, 2, 4, 8, 9, 15)]
    bars = [
        ("AAA", ts, *[float(close)] * 5)
        for ts, close in zip(timestamps, (10, 11, 12, 13, 14, 22), strict=True)
    ]
    labelled_df = with_outcomes(make_sessions(spark, bars)).dropna()
    actual_df = labelled_df.select(
        "trading_date",
        "target_date",
        "target_return",
        "target_signal",
        "risk_drop_label",
    )
    assert_rows(actual_df, [(date(2024, 1, 1), date(2024, 1, 15), 1.2, "BUY", 0)])


def test_return_cap_applies_after_outcomes_are_computed(spark):
    outcomes_df = with_outcomes(
        make_sessions(spark, make_flat_bars("AAA", [10, 11, 30])), horizon=1
    )
    assert column(
        filter_trainable_rows(outcomes_df, ["close"]), "target_return"
    ) == pytest.approx([0.1])
    with pytest.raises(ValueError, match="unheard_of"):
        filter_trainable_rows(outcomes_df, ["unheard_of"])


def test_outperformance_return_uses_future_close_as_denominator(spark):
    bars = make_flat_bars("AAA", [100, 110, 50]) + make_flat_bars("BBB", [100, 100])
    labelled_df = with_outperformance(
        with_outcomes(make_sessions(spark, bars), horizon=1)
    )
    expected = [("AAA", 1 / 11, 1), ("BBB", 0.0, 0), ("AAA", -1.2, 0)]
    assert_rows(labelled_df.select("symbol", "future_return", "label"), expected)


def test_join_based_sector_encoding_matches_inline_encoding(spark, odd_data):
    listings_df = read_table(spark, odd_data, "company_listings")
    inline_encoder = SectorCodes(listings_df)
    join_encoder = SectorCodes(listings_df, few=2)
    assert_rows(join_encoder.table(), inline_encoder.table().collect())
    assert_rows(
        join_encoder.encode(companies(listings_df)),
        inline_encoder.encode(companies(listings_df)).collect(),
    )
