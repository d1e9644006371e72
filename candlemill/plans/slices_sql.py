"""DuckDB SQL equivalent of the ``slices`` job with its default arguments."""

from candlemill.plans.price_forecasts_sql import PRICE_FORECAST_MART
from candlemill.plans.risk_sql import RISK_ALERT_MART
from candlemill.plans.shared_sql import build_profile_query

_IN_PERIOD = "prediction_date BETWEEN '2025-02-03' AND '2025-03-31'"
_RISK_NUMERIC_COLUMNS = (
    "risk_probability",
    "return_5d",
    "close",
    "volume",
    "open",
    "high",
)
_FORECAST_NUMERIC_COLUMNS = (
    "predicted_return",
    "actual_return",
    "real_close",
    "predicted_close",
    "direction_correct",
)


def _described(
    slice_name: str, label_columns: list[str], score_column: str, *numeric_columns: str
) -> str:
    return f"""SELECT '{slice_name}' AS slice_name, * FROM (
    SELECT 'symbol' AS column_name, unnest(['rows', 'distinct']) AS statistic, NULL::VARCHAR AS value_text,
        unnest([count(*), count(DISTINCT symbol)])::DOUBLE AS value_number
    FROM {slice_name}
    UNION ALL {build_profile_query(slice_name, label_columns, ["prediction_date", "target_date"], [score_column, *numeric_columns])}
    UNION ALL (SELECT '{score_column}', 'top_symbol', symbol, {score_column} FROM {slice_name} ORDER BY {score_column} DESC, symbol LIMIT 1))"""


MART_SLICE_INSIGHTS = f"""WITH risk AS (FROM ({RISK_ALERT_MART}) WHERE {_IN_PERIOD}),
    risk_symbol AS (FROM risk WHERE symbol = 'DSKW00'),
    forecast AS (FROM ({PRICE_FORECAST_MART}) WHERE {_IN_PERIOD})
{_described("risk", ["risk_label"], *_RISK_NUMERIC_COLUMNS)}
UNION ALL {_described("risk_symbol", ["risk_label"], *_RISK_NUMERIC_COLUMNS)}
UNION ALL {_described("forecast", [], *_FORECAST_NUMERIC_COLUMNS)}"""
