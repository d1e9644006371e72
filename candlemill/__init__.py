"""Daily market data pipelines on Spark: ingestion, data repair, indicators, models, backtests and data marts."""

__version__ = "0.1.0"
