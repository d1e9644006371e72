"""Column groups and declared table schemas. A schema is an ordered mapping of column names to Spark SQL types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

Schema = Mapping[str, str]

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
RAW_COLUMNS = ("time", *VALUE_COLUMNS, "symbol")
SESSION_KEY = ("symbol", "trading_date")
PROBABILITY_COLUMNS = ("sell_probability", "hold_probability", "buy_probability")

# The technical indicators, in the column order of the feature table.
INDICATOR_COLUMNS = (
    "return_1d",
    "return_3d",
    "return_5d",
    "return_10d",
    "return_20d",
    "ma_5",
    "ma_20",
    "ma_50",
    "price_vs_ma20",
    "ma5_vs_ma20",
    "volatility_5d",
    "volatility_20d",
    "volatility_change",
    "rolling_max_20d",
    "drawdown_20d",
    "volume_ma_5",
    "volume_ma_20",
    "volume_ratio_5_20",
    "volume_change_1d",
    "daily_range",
    "body_ratio",
    "close_position",
)

_VALUE_SCHEMA = dict.fromkeys(VALUE_COLUMNS, "double")
_SCORED_SESSION_SCHEMA = {
    "trading_date": "date",
    "symbol": "string",
    "close": "double",
    "volume": "double",
    "target_date": "date",
    "target_close": "double",
}

RAW_BARS_SCHEMA = {"ingest_seq": "bigint", **dict.fromkeys(RAW_COLUMNS, "string")}
PRICE_TABLE_SCHEMA = {"symbol": "string", "date": "timestamp_ntz", **_VALUE_SCHEMA}
FEATURE_TABLE_SCHEMA = {
    "trading_date": "date",
    "symbol": "string",
    "encode_sector": "int",
    **_VALUE_SCHEMA,
    **dict.fromkeys(INDICATOR_COLUMNS, "double"),
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "raw_bars": RAW_BARS_SCHEMA,
    "backfill_bars": RAW_BARS_SCHEMA,
    "trusted_bars": {"row_seq": "bigint", **PRICE_TABLE_SCHEMA},
    "daily_lines": {
        "line_seq": "bigint",
        "file_name": "string",
        "header": "string",
        "line": "string",
    },
    "company_listings": {
        "row_seq": "bigint",
        "symbol": "string",
        "company_name": "string",
        "short_name": "string",
        "sector": "string",
        "listed_date": "string",
    },
    "quote_payloads": {
        "payload_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "forecast_scores": {
        **_SCORED_SESSION_SCHEMA,
        "predicted_close": "double",
        "predicted_return_5d": "double",
    },
    "signal_scores": {
        **_SCORED_SESSION_SCHEMA,
        **dict.fromkeys(PROBABILITY_COLUMNS, "double"),
    },
    "outperform_scores": {
        "symbol": "string",
        "trading_date": "date",
        "close": "double",
        "label": "int",
        "outperform_probability": "double",
    },
    "risk_scores": {
        "prediction_date": "date",
        "symbol": "string",
        "model_name": "string",
        "risk_probability": "double",
        "created_at": "timestamp_ntz",
    },
    "upload_files": {
        "file_id": "bigint",
        "layer": "string",
        "table_name": "string",
        "file_name": "string",
        "content": "string",
    },
    "metric_reports": {
        "report_id": "bigint",
        "model_run_id": "string",
        "model_name": "string",
        "metric_group": "string",
        "created_at": "timestamp_ntz",
        "body": "string",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def find_missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    return [name for name in columns if name not in existing_columns]


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str = "the input"
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing."""
    if missing_columns := find_missing_columns(df, columns):
        raise ValueError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(
    df: DataFrame,
    schema: Schema,
    source_name: str = "the input",
    fill_absent: bool = False,
) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns raise, or are null-filled if ``fill_absent`` is set."""
    if not fill_absent:
        require_columns(df, schema, source_name)
    if df.dtypes == list(schema.items()):
        return df
    missing_columns = find_missing_columns(df, schema)
    return df.select(
        *(
            (lit(None) if name in missing_columns else col(name))
            .cast(data_type)
            .alias(name)
            for name, data_type in schema.items()
        )
    )
