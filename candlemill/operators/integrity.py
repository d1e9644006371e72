"""Referential integrity checks for symbol foreign keys, which the warehouse declares but does not enforce."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, try_divide

from candlemill.functions.formulas import to_aliased_columns
from candlemill.operators.frames import union_all
from candlemill.sources.literals import create_local_df


def count_symbol_references(
    tables: Mapping[str, DataFrame], dimension: DataFrame
) -> DataFrame:
    """Count rows per ``table_name`` and symbol, setting ``is_orphan`` if the dimension has no exact match.

    Rows are aggregated before the join, so a skewed symbol contributes only one row per table.
    """
    symbols = union_all(
        df.select(lit(name).alias("table_name"), "symbol")
        for name, df in tables.items()
    )
    counts = symbols.groupBy("table_name", "symbol").agg(count("*").alias("row_count"))
    listed_symbols = (
        dimension.select("symbol").distinct().withColumn("is_listed", lit(True))
    )
    return counts.join(listed_symbols, "symbol", "left").selectExpr(
        *counts.columns, "is_listed IS NULL AS is_orphan"
    )


def orphan_symbols(references: DataFrame) -> DataFrame:
    """Return the ``count_symbol_references`` rows whose symbol is missing from the dimension."""
    return references.filter("is_orphan").drop("is_orphan")


def summarize_referential_integrity(
    references: DataFrame, table_names: Iterable[str]
) -> DataFrame:
    """Count total and orphan rows and symbols per table. Empty tables get zero counts and a null ``orphan_ratio``."""
    tables = create_local_df(
        references.sparkSession, [(name,) for name in table_names], "table_name string"
    )
    agg_exprs = {
        "total_rows": "zeroifnull(sum(row_count))",
        "orphan_rows": "zeroifnull(sum(row_count) FILTER (WHERE is_orphan))",
        "total_symbols": "count(row_count)",
        "orphan_symbols": "count_if(is_orphan)",
    }
    summary = (
        union_all([references, tables])
        .groupBy("table_name")
        .agg(*to_aliased_columns(agg_exprs))
    )
    return summary.withColumn("orphan_ratio", try_divide("orphan_rows", "total_rows"))
