"""Ranking operators: deduplication, top-N selection and distributed running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from candlemill.functions.formulas import ColumnOrName, to_aliased_columns
from candlemill.operators.skew import (
    MIN_ROWS_TO_SALT,
    find_hot_keys,
    salted_join,
    sample_for_skew,
)
from candlemill.sources.scratch import materialize

SortOrder = Sequence[ColumnOrName]


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``limit`` rows per input partition.
    """
    _require_positive(limit)
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(f"{rank_col} <= {limit}")


def get_top_n_rows(
    df: DataFrame, order_by: SortOrder, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows overall, numbered from 1. Only those rows are moved to a single partition."""
    _require_positive(limit)
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def deduplicate_keep_last(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the row with the highest ``order_by`` values."""
    return get_top_n_per_group(
        df, key_cols, [desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def filter_latest_date(df: DataFrame, date_col: str) -> DataFrame:
    """Return the rows with the latest date in ``date_col``."""
    return df.filter(col(date_col) == df.agg(F.max(date_col)).scalar())


def with_running_totals(
    df: DataFrame,
    order_by: Column,
    count_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_total`` for each of ``count_cols``.

    A plain window would put a whole group in one partition. Instead, the rows are range-partitioned by the sort
    order, and each partition is summed independently and offset by the totals of the preceding partitions.
    ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize the result to give both branches the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*range_key)
        .agg(*to_aliased_columns({name: f"sum({name})" for name in count_cols}))
        .select(
            *range_key,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_so_far")
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(running_window)
        for name in count_cols
    }
    return (
        partitioned_df.join(offsets_df, range_key)
        .withColumns(running_totals)
        .drop("_range")
    )


def with_row_numbers(
    df: DataFrame, unique_col: str, output_col: str = "position"
) -> DataFrame:
    """Add 1-based row numbers ordered by ``unique_col``, without moving all rows to a single partition."""
    numbered_df = with_running_totals(
        df.withColumn("_one", lit(1)), asc(unique_col), ["_one"]
    )
    return numbered_df.select(*df.columns, col("_one_so_far").alias(output_col))


def with_mean_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``<name>_rank`` for each of ``value_cols``: the 1-based rank within the group, averaged over ties.

    Distinct values are ranked using ``with_running_totals``, so neither a group nor a large tie ends up in a single
    partition. ``spread_by`` names the columns used to salt tied rows. Group and value columns must not be null.
    """
    join_keys = [[*group_cols, name] for name in value_cols]
    ranked_df = df
    for name, join_key, hot_keys in zip(
        value_cols,
        join_keys,
        find_hot_keys(sample_for_skew(df), *join_keys, min_rows=MIN_ROWS_TO_SALT),
        strict=True,
    ):
        tie_counts_df = with_running_totals(
            df.groupBy(*join_key).agg(count("*").alias("_ties")),
            asc(name),
            ["_ties"],
            group_cols,
        )
        ranks_df = tie_counts_df.selectExpr(
            *join_key, f"_ties_so_far - (_ties - 1) / 2 AS {name}_rank"
        )
        ranked_df = salted_join(
            ranked_df, ranks_df, join_key, "inner", hot_keys, spread_by
        )
    return ranked_df


def _require_positive(limit: int) -> None:
    if limit < 1:
        raise ValueError(f"the row limit must be positive, not {limit}")
