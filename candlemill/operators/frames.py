"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from candlemill.functions.formulas import to_aliased_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_named_lists(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each row's source in ``list_name``."""
    return union_all(
        df.select(lit(name).alias("list_name"), "*") for name, df in dfs_by_name.items()
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, for conditions on expensive columns such as parsed values.

    Spark pushes an ordinary filter below the projection, which repeats the parsing for every column reference.
    A generator that emits zero or one row gives the same result as ``df.where(condition)`` and is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(CASE WHEN {condition} THEN array(true) END) AS _kept"
    ).drop("_kept")


def parse_distinct(df: DataFrame, **parse_exprs: Column) -> DataFrame:
    """Parse the named columns once per distinct combination of raw values rather than once per row.

    As in ``filter_without_pushdown``, a generator prevents Spark from pushing the parsing down to the scan.
    """
    return (
        df.select(*parse_exprs)
        .distinct()
        .select(inline(array(struct(*to_aliased_columns(parse_exprs)))))
    )
