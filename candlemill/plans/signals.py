"""Metrics, backtests and marts for SELL, HOLD and BUY signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.models.specs import SIGNAL_MODEL
from candlemill.operators import class_metrics, signal_tables
from candlemill.operators.backtest import (
    Strategy,
    TopKBacktest,
    summarize_best_signal_backtest,
    backtest_best_buy_signal,
)
from candlemill.operators.browse import profile_table
from candlemill.operators.insights import build_signal_insights
from candlemill.operators.metric_tables import unpivot_metrics
from candlemill.operators.sequences import TEST_START, VALIDATION_START
from candlemill.operators.symbols import join_dimension
from candlemill.plans.market_data import MarketData
from candlemill.plans.marts import MartPublisher
from candlemill.session import run_concurrently
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import read_table
from candlemill.sources.warehouse import Warehouse

DEFAULT_STRATEGY = Strategy(top_k=5, min_volume=100_000, min_close=10.0, min_score=0.35)
STRATEGY_GRID = DEFAULT_STRATEGY.grid(
    top_k=(5, 10, 20),
    min_volume=(50_000, 100_000, 200_000),
    min_close=(5.0, 10.0),
    min_score=(0.35, 0.45, 0.55, 0.6, 0.65),
)


class SignalMarts(MartPublisher):
    """Publisher for marts built from signals and their actual outcomes."""

    def trading_signals(self, dimension: DataFrame) -> DataFrame:
        """Publish each raw and confidence-adjusted signal with its sector and outcome."""
        return self.publish(
            "trading",
            signal_tables.build_trading_signal_rows(self._with_sectors(dimension)),
        )

    def sector_summary(self, dimension: DataFrame) -> DataFrame:
        """Publish adjusted signal counts per date and sector."""
        return self.publish(
            "sector_summary",
            signal_tables.count_by_sector(self._with_sectors(dimension)),
        )

    def accuracy(self) -> DataFrame:
        """Publish whether each signal was correct, by target date."""
        return self.publish(
            "accuracy", signal_tables.build_signal_accuracy_rows(self.predictions)
        )

    def backtest(self, strategy: Strategy = DEFAULT_STRATEGY) -> DataFrame:
        """Publish daily backtest results for one strategy."""
        return self.publish(
            "backtest_daily", build_buy_backtest(self.predictions, strategy).daily()
        )

    def sweep(self) -> DataFrame:
        """Publish overall backtest metrics for each strategy in ``STRATEGY_GRID``."""
        return self.publish(
            "backtest_sweep",
            build_buy_backtest(self.predictions, *STRATEGY_GRID).metrics(),
        )

    def best_buy(self) -> DataFrame:
        """Publish and return the backtest of each day's strongest adjusted BUY signal. Also publish its summary."""
        buy_signals = self.predictions.filter(
            "adjusted_signal = 'BUY' AND target_close IS NOT NULL"
        )
        daily_backtest = self.publish(
            "best_buy_daily", backtest_best_buy_signal(buy_signals)
        )
        self.publish(
            "best_buy_summary",
            summarize_best_signal_backtest(daily_backtest, buy_signals),
        )
        return daily_backtest

    def quality(self) -> DataFrame:
        """Publish the scorecard, confusion matrices and classification report, and return the scorecard."""
        confusion_counts = materialize(
            class_metrics.compute_confusion_counts(self.predictions)
        ).coalesce(1)
        scorecard, *_ = run_concurrently(
            self.warehouse.spark,
            lambda: self.publish(
                "scorecard", class_metrics.compute_signal_metrics(confusion_counts)
            ),
            lambda: self.publish(
                "confusion_matrix", class_metrics.confusion_matrix(confusion_counts)
            ),
            lambda: self.publish(
                "class_report", class_metrics.class_report(confusion_counts)
            ),
        )
        return scorecard

    def metrics(self, scorecard: DataFrame) -> DataFrame:
        """Publish the scorecard and backtest metrics as one long-format table."""
        metric_groups = {
            f"test_{kind}": scorecard.filter(col("signal_kind") == kind).drop(
                "signal_kind"
            )
            for kind in class_metrics.SIGNAL_KINDS
        }
        metric_groups["backtest"] = (
            build_buy_backtest(self.predictions, DEFAULT_STRATEGY)
            .metrics()
            .withColumns(DEFAULT_STRATEGY.cost_columns())
        )
        return self.publish("metrics", unpivot_metrics(metric_groups))

    def insights(self, scorecard: DataFrame, daily_backtest: DataFrame) -> DataFrame:
        """Publish the daily signal insights."""
        return self.publish(
            "insights",
            build_signal_insights(self.predictions, scorecard, daily_backtest),
        )

    def all(self, dimension: DataFrame) -> None:
        """Publish all marts downstream of a training run."""
        spark = self.warehouse.spark
        scorecard, daily_backtest, *_ = run_concurrently(
            spark, self.quality, self.backtest, self.sweep, self.accuracy
        )
        run_concurrently(
            spark,
            lambda: self.metrics(scorecard),
            lambda: self.insights(scorecard, daily_backtest),
            lambda: self.trading_signals(dimension),
            lambda: self.sector_summary(dimension),
        )

    def _with_sectors(self, dimension: DataFrame) -> DataFrame:
        return join_dimension(
            self.predictions.drop("encode_sector"), dimension, "encode_sector", "sector"
        )


def build_buy_backtest(
    signals: DataFrame, *strategies: Strategy, min_margin: float = 0.0
) -> TopKBacktest:
    """Build a top-k backtest of raw BUY signals, ranked by buy probability.

    A signal qualifies only if its buy probability exceeds its sell probability by at least ``min_margin``.
    """
    buy_condition = f"predicted_signal = 'BUY' AND buy_sell_margin >= {min_margin}"
    return TopKBacktest(signals, "buy_probability", strategies, buy_condition)


def signal_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, macro averages, BUY/SELL precision and the majority baseline for raw and adjusted signals."""
    return class_metrics.compute_signal_metrics(
        class_metrics.compute_confusion_counts(_load_signals(spark, data_dir))
    )


def signal_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrices for raw and adjusted signals."""
    return class_metrics.confusion_matrix(
        class_metrics.compute_confusion_counts(_load_signals(spark, data_dir))
    )


def signal_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and per-class precision, recall and F1, with macro and weighted averages."""
    return class_metrics.class_report(
        class_metrics.compute_confusion_counts(_load_signals(spark, data_dir))
    )


def signal_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate confidence thresholds from 50% to 75% on the validation year and flag the best one."""
    trading_date = col("trading_date")
    return class_metrics.sweep_confidence_thresholds(
        _load_signals(spark, data_dir).filter(
            (trading_date >= VALIDATION_START) & (trading_date < TEST_START)
        )
    )


def trading_signal_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish raw and adjusted signals derived from class probabilities, with sector and outcome."""
    return _build_marts(spark, data_dir, warehouse_dir).trading_signals(
        MarketData(spark, data_dir, warehouse_dir).dimension
    )


def signal_sector_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the number of adjusted SELL, HOLD and BUY signals per date and sector."""
    return _build_marts(spark, data_dir, warehouse_dir).sector_summary(
        MarketData(spark, data_dir, warehouse_dir).dimension
    )


def signal_accuracy_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish whether each signal was correct, by target date."""
    return _build_marts(spark, data_dir, warehouse_dir).accuracy()


def backtest_signals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Publish the daily backtest of the top five BUY signals, with eligibility thresholds, costs and a benchmark."""
    return _build_marts(spark, data_dir, warehouse_dir).backtest(strategy)


def backtest_signals_sweep(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish return, hit rate and Sharpe ratio for 90 parameter combinations of the signal backtest, best first."""
    return _build_marts(spark, data_dir, warehouse_dir).sweep()


def backtest_best_buy(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily results and a summary for buying only each day's strongest adjusted BUY signal."""
    return _build_marts(spark, data_dir, warehouse_dir).best_buy()


def signal_metrics_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the raw signal, adjusted signal and backtest metrics as one long-format table."""
    return _build_marts(spark, data_dir, warehouse_dir).metrics(
        signal_metrics(spark, data_dir)
    )


def signal_watchlist(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Return the latest day's top BUY and SELL candidates and the all-time strongest adjusted BUY and SELL signals."""
    return signal_tables.build_watchlists(_load_signals(spark, data_dir), length)


def signal_insights(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the daily insights: BUY count, top BUY and SELL candidates, accuracy and net backtest return."""
    marts = _build_marts(spark, data_dir, warehouse_dir)
    scorecard = class_metrics.compute_signal_metrics(
        class_metrics.compute_confusion_counts(marts.predictions)
    )
    return marts.insights(
        scorecard, build_buy_backtest(marts.predictions, DEFAULT_STRATEGY).daily()
    )


def signal_mart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full trading signal mart: most frequent labels, date ranges and numeric ranges."""
    label_columns = ("adjusted_signal", "predicted_signal", "target_signal")
    date_columns = ("trading_date", "target_date")
    numeric_columns = (
        "target_return",
        "signal_confidence",
        "buy_probability",
        "sell_probability",
        "close",
        "volume",
    )
    return profile_table(
        _load_signals(spark, data_dir).select(
            *label_columns, *date_columns, *numeric_columns
        )
    )


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_tables.with_signal_outcomes(
        signal_tables.with_signals(read_table(spark, data_dir, "signal_scores"))
    )


def _build_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> SignalMarts:
    return SignalMarts(
        _load_signals(spark, data_dir),
        Warehouse(spark, warehouse_dir),
        SIGNAL_MODEL.name,
    )


JOBS = (
    signal_metrics,
    signal_confusion_matrix,
    signal_class_report,
    signal_threshold_sweep,
    trading_signal_mart,
    signal_sector_summary,
    signal_accuracy_mart,
    backtest_signals,
    backtest_signals_sweep,
    backtest_best_buy,
    signal_metrics_mart,
    signal_watchlist,
    signal_insights,
    signal_mart_profile,
)
