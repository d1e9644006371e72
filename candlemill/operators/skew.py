"""Joins and per-key aggregations that keep partitions balanced when keys are skewed.

Hot keys are detected from a sample, which only affects partitioning. Every row is still processed, and the
results match those of a plain join or window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from candlemill.functions.formulas import Formulas, to_column_map, to_aliased_columns

SKEW_SAMPLE_FRACTION = 0.01

# A key is hot if its row count exceeds both the average shuffle partition size and the threshold below. Salting
# a join is nearly free, while aggregating separately takes another pass over the input.
MIN_ROWS_TO_SALT = 1_000
MIN_ROWS_TO_AGGREGATE_SEPARATELY = 20_000
MAX_SALTS = 4096

# Salt buckets can hash to the same partition, so each is limited to a fraction of the average partition size.
_SALTS_PER_TASK = 2

# Any key beyond this limit has under 0.1% of the rows and is treated as a regular key.
MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the key values with too many rows for one task, and the number of salt buckets per key."""

    hashes: Sequence[int]
    salts: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def includes(self, key: Sequence[str]) -> Column:
        """Return a predicate that is true for rows whose ``key`` is hot."""
        return expr(
            f"{_hash_sql(key)} IN ({', '.join(map(str, self.hashes))})"
            if self
            else "false"
        )


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for ``find_hot_keys``. Call this before any expensive parsing of the keys."""
    return df.sample(SKEW_SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    sample_df: DataFrame,
    *keys: Sequence[str],
    min_rows: int = MIN_ROWS_TO_AGGREGATE_SEPARATELY,
    row_count: str | None = None,
) -> list[HotKeys]:
    """Find the hot values for each of ``keys`` in a single scan of the key columns of ``sample_for_skew`` output.

    If ``row_count`` is given, ``sample_df`` holds pre-aggregated counts per key instead of a sample.
    """
    # The constant hash counts all rows, so the total sorts first.
    hashes_sql = ", ".join([*map(_hash_sql, keys), "0L"])
    row_weight = row_count or round(1 / SKEW_SAMPLE_FRACTION)
    key_counts = (
        sample_df.selectExpr(
            f"posexplode(array({hashes_sql})) AS (key_no, key_hash)",
            f"{row_weight} AS n",
        )
        .groupBy("key_no", "key_hash")
        .agg(expr("sum(n) AS rows"))
        .filter(col("rows") > min_rows)
        .orderBy(desc("rows"))
        .take(MAX_HOT_KEYS * len(keys) + 1)
    )
    num_partitions = int(
        sample_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = max(
        min_rows, key_counts[0].rows / num_partitions if key_counts else 0
    )

    def build_hot_keys(key_index: int) -> HotKeys:
        hot_counts = [
            row
            for row in key_counts
            if row.key_no == key_index and row.rows > skew_threshold
        ]
        num_salts = (
            math.ceil(
                _SALTS_PER_TASK
                * hot_counts[0].rows
                * num_partitions
                / key_counts[0].rows
            )
            if hot_counts
            else 1
        )
        return HotKeys([row.key_hash for row in hot_counts], min(num_salts, MAX_SALTS))

    return [build_hot_keys(key_index) for key_index in range(len(keys))]


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Perform a ``left`` or ``inner`` join, salting the hot keys of ``left_df`` across several partitions.

    Matching rows of ``right_df`` are replicated for each salt. Spark's size threshold decides whether to broadcast
    it instead. Pass ``hot`` if it is known from a cheaper DataFrame than ``left_df``. ``spread_by`` names columns
    that distinguish rows with the same key; if empty, ``left_df`` must meet the ``scan_position`` precondition.
    """
    if hot is None:
        (hot,) = find_hot_keys(sample_for_skew(left_df), key, min_rows=MIN_ROWS_TO_SALT)
    if not hot:
        return left_df.join(right_df, list(key), how)
    num_salts = when(hot.includes(key), hot.salts).otherwise(1)
    # The salt must be deterministic so that a retried task sends each row to the same partition.
    salted_df = left_df.withColumn(
        "_salt", pmod(F.hash(*spread_by or [scan_position()]), num_salts)
    )
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def scan_position() -> Column:
    """Return a row ID that is unique even for exact duplicates.

    The rows must not have been shuffled since they were read, or their order can change when a task is retried.
    """
    return monotonically_increasing_id()


def with_key_aggregates(
    df: DataFrame, key: Sequence[str], agg_exprs: Formulas, hot: HotKeys
) -> DataFrame:
    """Add per-key aggregates to every row, using null-safe key equality.

    All rows go through one shuffle and a window. Hot keys are salted in that shuffle and get their values from a
    second pass, which uses map-side aggregation and broadcasts one row per hot key. If there are hot keys, ``df``
    must meet the ``scan_position`` precondition.
    """

    def build_window_aggs(*partition_cols: str) -> dict[str, Column]:
        return {
            name: agg.over(Window.partitionBy(*partition_cols))
            for name, agg in to_column_map(agg_exprs).items()
        }

    if not hot:
        return df.withColumns(build_window_aggs(*key))
    keyed_df = df.withColumn("_hot_key", when(hot.includes(key), struct(*key)))
    hot_aggs_df = (
        keyed_df.dropna(subset="_hot_key")
        .groupBy("_hot_key")
        .agg(struct(*to_aliased_columns(agg_exprs)).alias("_totals"))
    )
    salt = when(hot.includes(key), pmod(F.hash(scan_position()), lit(MAX_SALTS)))
    windowed_df = keyed_df.withColumn("_salt", salt).withColumns(
        build_window_aggs(*key, "_salt")
    )
    result_exprs = {
        name: f"if(_hot_key IS NULL, {name}, _totals.{name})" for name in agg_exprs
    }
    result_df = windowed_df.join(
        broadcast(hot_aggs_df), "_hot_key", "left"
    ).withColumns(to_column_map(result_exprs))
    return result_df.select(*df.columns, *agg_exprs)


def _hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"
