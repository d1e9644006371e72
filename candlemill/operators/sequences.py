"""Feature preparation for sequence models: relative prices, robust scaling and sliding windows of sessions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from candlemill.functions.formulas import to_column_map, sql_double
from candlemill.functions.signals import return_from_close
from candlemill.operators.quantiles import QUARTILES, exact_quantiles
from candlemill.operators.sessions import SESSION_WINDOW_SPEC, trailing_window_sql
from candlemill.sources.literals import create_local_df

WINDOW_SESSIONS = 30
VALIDATION_START = date(2024, 1, 1)
TEST_START = date(2025, 1, 1)

# Input features for one time step, in order.
STEP_INPUTS = (
    "open_rel",
    "high_rel",
    "low_rel",
    "close_rel",
    "log_volume",
    "return_1d",
    "return_3d",
    "return_5d",
    "return_10d",
    "return_20d",
    "price_vs_ma20",
    "ma5_vs_ma20",
    "volume_ratio_5_20",
    "volume_change_1d",
    "volatility_5d",
    "volatility_20d",
    "volatility_change",
    "drawdown_20d",
    "daily_range",
    "body_ratio",
    "close_position",
)

# Feature names of a window flattened for tree models, oldest session first.
WINDOW_INPUTS = tuple(
    f"{name}_{lag}_back"
    for lag in reversed(range(WINDOW_SESSIONS))
    for name in STEP_INPUTS
)


def with_relative_prices(features_df: DataFrame) -> DataFrame:
    """Add log volume and prices relative to the close, which are comparable across symbols."""
    relative_price_exprs = {
        f"{price_col}_rel": return_from_close(price_col)
        for price_col in ("open", "high", "low")
    }
    feature_exprs = {
        **relative_price_exprs,
        "close_rel": "double(0)",
        "log_volume": "log1p(if(volume < 0, 0, volume))",
    }
    return features_df.withColumns(to_column_map(feature_exprs))


@dataclass(frozen=True)
class RobustScaling:
    """Scales each feature using its median and interquartile range (IQR). An IQR of zero is treated as one."""

    centres_and_ranges: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(
        cls, train: DataFrame, inputs: Sequence[str] = STEP_INPUTS
    ) -> "RobustScaling":
        """Fit on the exact quartiles of ``train``, which should be stored or cached. Empty input gives an empty scaler."""
        unpivoted_df = train.unpivot([], list(inputs), "input", "value")
        quartiles = exact_quantiles(unpivoted_df, "input", "value", QUARTILES)
        return cls(
            {
                name: (median, (q3 - q1) or 1.0)
                for name, (q1, median, q3) in sorted(quartiles.items())
            }
        )

    @classmethod
    def from_table(cls, params_df: DataFrame) -> "RobustScaling":
        """Restore a scaler from the output of ``to_table``."""
        return cls({row.input: (row.median, row.range) for row in params_df.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as one row per feature, to be stored with the model."""
        rows = [(name, *params) for name, params in self.centres_and_ranges.items()]
        return create_local_df(spark, rows, "input string, median double, range double")

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale the feature columns, or return an empty DataFrame if the scaler was fitted on no data."""
        scaled_exprs = {
            name: f"({name} - {sql_double(median)}) / {sql_double(iqr)}"
            for name, (median, iqr) in self.centres_and_ranges.items()
        }
        return (
            df.withColumns(to_column_map(scaled_exprs)) if scaled_exprs else df.limit(0)
        )


def with_sliding_windows(
    df: DataFrame,
    inputs: Sequence[str] = STEP_INPUTS,
    window_size: int = WINDOW_SESSIONS,
) -> DataFrame:
    """Replace the feature columns with an ``inputs`` array of the symbol's last ``window_size`` steps, oldest first.

    Rows with an incomplete window are dropped. A window may include rows from the previous split.
    """
    steps_df = df.withColumn("step", array(*inputs).cast("array<float>")).drop(*inputs)
    # Number the steps separately so Spark can prune the collect_list when only the keys are selected.
    numbered_df = steps_df.withColumn(
        "step_no", expr(f"row_number() OVER ({SESSION_WINDOW_SPEC})")
    )
    windows_df = numbered_df.withColumn(
        "inputs", expr(f"collect_list(step) OVER {trailing_window_sql(window_size)}")
    )
    return windows_df.filter(f"step_no >= {window_size}").drop("step", "step_no")
