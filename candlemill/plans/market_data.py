"""Data access layer for the prices, companies and features used by models and dashboards."""

from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, to_date

from candlemill.operators import indicators, sessions, symbols
from candlemill.operators.labels import HORIZON, with_outcomes
from candlemill.operators.ranking import filter_latest_date
from candlemill.operators.splits import Period
from candlemill.schemas import FEATURE_TABLE_SCHEMA, SESSION_KEY
from candlemill.sources.buckets import Buckets
from candlemill.sources.scratch import cleanup_unused_shuffles, materialize
from candlemill.sources.side_tables import SideTable, MonthPartitionedTable
from candlemill.sources.tables import read_table
from candlemill.sources.warehouse import Warehouse

PRICES_TABLE = "warehouse/prices"
SYMBOLS_TABLE = "warehouse/symbols"
FEATURES_TABLE = "warehouse/features"

# Price and feature columns read by the daily views.
DAY_PRICE_COLUMNS = (*SESSION_KEY, "close", "volume")
DAY_FEATURE_COLUMNS = (*DAY_PRICE_COLUMNS, "return_5d", "volatility_20d")

PRICES_BY_DAY = MonthPartitionedTable(
    "warehouse/day_prices", PRICES_TABLE, DAY_PRICE_COLUMNS
)
FEATURES_BY_DAY = MonthPartitionedTable(
    "warehouse/day_features", FEATURES_TABLE, DAY_FEATURE_COLUMNS
)
NEWEST_FEATURES = SideTable(
    "warehouse/newest_features", FEATURES_TABLE, tuple(FEATURE_TABLE_SCHEMA)
)

# Broadcast per-symbol start dates for up to this many symbols. Above that, only the earliest date prunes the scan.
MAX_BROADCAST_SYMBOLS = 1_000_000


class MarketData:
    """Reads tables from the warehouse if they exist (e.g. after a nightly run), or derives them from the inputs.

    Derived features include the sector code only when ``with_sector`` is set, so jobs that do not need it skip
    reading the listings.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ):
        self.data_dir = data_dir
        self.warehouse = Warehouse(spark, warehouse_dir)

    @cached_property
    def prices(self) -> DataFrame:
        """All bars that have a symbol and a timestamp, with ``trading_date`` added."""
        if self.warehouse.exists(PRICES_TABLE):
            return self.warehouse.read(PRICES_TABLE).withColumn(
                "trading_date", to_date("date")
            )
        return sessions.to_price_rows(self._bars)

    @cached_property
    def companies(self) -> DataFrame:
        """The name and sector of each listed symbol."""
        return (
            self.dimension
            if self.warehouse.exists(SYMBOLS_TABLE)
            else symbols.companies(self._listings)
        )

    @cached_property
    def dimension(self) -> DataFrame:
        """The company dimension, including sector codes."""
        if self.warehouse.exists(SYMBOLS_TABLE):
            return self.warehouse.read(SYMBOLS_TABLE)
        return symbols.build_symbol_dimension(self._listings)

    @property
    def session_keys(self) -> DataFrame:
        """Rows covering every session's symbol and date. Keys are not deduplicated, so this costs only a scan."""
        return (
            sessions.filter_complete_bars(self._bars)
            if self._stored_features is None
            else self._stored_features
        )

    @cached_property
    def buckets(self) -> Buckets:
        """The bucketing spec shared by session scratch tables, which avoids shuffles between them."""
        if stored_spec := self.warehouse.last_note(FEATURES_TABLE).get("buckets"):
            return Buckets(*stored_spec)
        df = self._bars if self._stored_features is None else self._stored_features
        return Buckets.holding(
            df.count(),
            SESSION_KEY,
            self.warehouse.spark.sparkContext.defaultParallelism,
        )

    def input(self, name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_table(self.warehouse.spark, self.data_dir, name)

    def stored_or(self, table: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Read a warehouse table, or call ``fallback`` if it does not exist."""
        return (
            self.warehouse.read(table) if self.warehouse.exists(table) else fallback()
        )

    def latest_prices(self, days: int) -> DataFrame:
        """Return ``DAY_PRICE_COLUMNS`` for at least the latest ``days`` trading days.

        For a loaded table, the date range comes from its metadata.
        """
        if not PRICES_BY_DAY.is_current(self.warehouse):
            return self.prices.select(*DAY_PRICE_COLUMNS)
        latest_dates = self.warehouse.last_note(PRICES_TABLE)["measures"]["days"][
            -days:
        ]
        if not latest_dates:
            return PRICES_BY_DAY.read(self.warehouse)
        return PRICES_BY_DAY.between(self.warehouse, latest_dates[0], latest_dates[-1])

    def prices_on(self, day: date | None = None) -> DataFrame:
        """Return ``DAY_PRICE_COLUMNS`` for ``day`` (default: latest)."""
        if PRICES_BY_DAY.is_current(self.warehouse):
            return (
                PRICES_BY_DAY.between(self.warehouse, str(day), str(day))
                if day
                else self.latest_prices(1)
            )
        prices = self.prices.select(*DAY_PRICE_COLUMNS)
        return (
            prices.filter(col("trading_date") == day)
            if day
            else filter_latest_date(prices, "trading_date")
        )

    def features(self, with_sector: bool = False, reread: bool = False) -> DataFrame:
        """Return the feature table. Indicators that the caller does not use are not computed.

        Set ``reread`` if derived features will be read more than once. This materializes their sessions bucketed by
        symbol, which takes a tenth of the space of the features and avoids a shuffle on each pass.
        """
        if self._stored_features is not None:
            return self._stored_features
        sessions_df = sessions.sessions(self._bars)
        sessions_df = (
            materialize(sessions_df, buckets=self.buckets) if reread else sessions_df
        )
        return indicators.build_features(
            sessions_df, self.dimension if with_sector else None
        )

    def outcomes(
        self, with_sector: bool = False, horizon: int = HORIZON, reread: bool = False
    ) -> DataFrame:
        """Return the feature rows with their outcomes ``horizon`` sessions ahead."""
        return with_outcomes(self.features(with_sector, reread), horizon)

    def outcomes_by_period(
        self, with_sector: bool = False, horizon: int = HORIZON
    ) -> Callable[..., DataFrame]:
        """Return a function that computes ``outcomes`` for a period (default: all dates) without needing a cache.

        Only the sessions are materialized, bucketed by symbol. Each period's indicators are computed from just the
        sessions it requires.
        """
        if self._stored_features is not None:
            outcomes = self.outcomes(with_sector, horizon)
            return lambda period=None: period.of(outcomes) if period else outcomes
        sessions_df = materialize(sessions.sessions(self._bars), buckets=self.buckets)
        sector_codes = (
            materialize(self.dimension.select("symbol", "encode_sector"))
            if with_sector
            else None
        )
        # The bars' shuffle files are several times larger than the materialized sessions and are never read again.
        cleanup_unused_shuffles(self.warehouse.spark)

        def compute_outcomes(period: Period | None = None) -> DataFrame:
            if period is None:
                return with_outcomes(
                    indicators.build_features(sessions_df, sector_codes), horizon
                )
            padded_df = sessions.get_sessions_with_padding(
                sessions_df,
                period.start,
                period.end,
                indicators.LOOKBACK_SESSIONS - 1,
                horizon,
            )
            return period.of(
                with_outcomes(
                    indicators.build_features(padded_df, sector_codes), horizon
                )
            )

        return compute_outcomes

    def newest_features(
        self, with_sector: bool = False, day: date | None = None
    ) -> DataFrame:
        """Return the latest feature row for each symbol regardless of age, as of ``day`` if given."""
        if self._stored_features is None:
            latest_df = indicators.latest_indicators(
                self._recent_sessions(day, indicators.LOOKBACK_SESSIONS)
            )
            return indicators.with_sector_code(
                latest_df, self.dimension if with_sector else None
            ).select(*FEATURE_TABLE_SCHEMA)
        if day is None and NEWEST_FEATURES.is_current(self.warehouse):
            return NEWEST_FEATURES.read(self.warehouse)
        return sessions.get_latest_sessions(
            _filter_as_of(self._stored_features, day), 1
        ).drop("age")

    def indicators_on(
        self, day: date | None = None, lookback: int = indicators.LOOKBACK_SESSIONS
    ) -> DataFrame:
        """Return ``DAY_FEATURE_COLUMNS`` for ``day`` (default: latest).

        When derived from the inputs, indicators that need more than ``lookback`` sessions are null.
        """
        if day and FEATURES_BY_DAY.is_current(self.warehouse):
            df = FEATURES_BY_DAY.between(self.warehouse, str(day), str(day))
        elif not day and NEWEST_FEATURES.is_current(self.warehouse):
            df = filter_latest_date(
                NEWEST_FEATURES.read(self.warehouse), "trading_date"
            )
        elif (stored_df := self._stored_features) is not None:
            df = (
                stored_df.filter(col("trading_date") == day)
                if day
                else filter_latest_date(stored_df, "trading_date")
            )
        else:
            df = indicators.latest_indicators(
                self._recent_sessions(day, lookback, trading_only=True), lookback
            )
        return df.select(*DAY_FEATURE_COLUMNS)

    def _recent_sessions(
        self, day: date | None, session_count: int, trading_only: bool = False
    ) -> DataFrame:
        """Return at least the last ``session_count`` sessions per symbol as of ``day``.

        With ``trading_only``, include only symbols that traded on the last day. A first pass over a few columns finds
        each symbol's start date, so older bars are filtered out before the shuffle.
        """
        bars = _filter_as_of(sessions.filter_complete_bars(self._bars), day)
        date_ranges = materialize(sessions.get_recent_date_ranges(bars, session_count))
        if trading_only:
            date_ranges = (
                date_ranges.filter(col("last_day") == day)
                if day
                else filter_latest_date(date_ranges, "last_day")
            )
        symbol_count, earliest_date = date_ranges.agg(
            count("*"), F.min("first_day").cast("string")
        ).first()
        recent_bars = bars.filter(
            col("date") >= lit(earliest_date).cast("timestamp_ntz")
        )
        if symbol_count <= MAX_BROADCAST_SYMBOLS:
            return sessions.sessions(
                recent_bars.join(broadcast(date_ranges), "symbol").filter(
                    "trading_date >= first_day"
                )
            )
        return sessions.sessions(recent_bars).join(date_ranges, "symbol", "left_semi")

    @cached_property
    def _stored_features(self) -> DataFrame | None:
        is_stored = self.warehouse.exists(FEATURES_TABLE)
        return (
            self.warehouse.read(FEATURES_TABLE).select(*FEATURE_TABLE_SCHEMA)
            if is_stored
            else None
        )

    @cached_property
    def _bars(self) -> DataFrame:
        return self.input("trusted_bars")

    @cached_property
    def _listings(self) -> DataFrame:
        return self.input("company_listings")


def _filter_as_of(df: DataFrame, day: date | None) -> DataFrame:
    return df.filter(col("trading_date") <= day) if day else df
