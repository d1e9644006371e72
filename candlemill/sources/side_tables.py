"""Materialized projections of a table, optimized for queries that its own layout serves poorly.

Prices and features are stored by symbol, so a single-day query would scan every file. Their side tables are
partitioned by month and sorted by date instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, year

from candlemill.sources.warehouse import Warehouse


def new_version_metadata() -> dict[str, str]:
    """Create commit metadata with a unique version ID, shared by a table and its side tables to mark them in sync."""
    return {"edition": uuid4().hex}


@dataclass(frozen=True)
class SideTable:
    """A projection of ``columns`` from the source table named by ``of``, covering some or all of its rows."""

    name: str
    of: str
    columns: Sequence[str]

    def replace(
        self, warehouse: Warehouse, rows: DataFrame, edition: dict[str, str]
    ) -> None:
        """Overwrite the side table. ``edition`` identifies the current or pending source table version of ``rows``."""
        warehouse.replace(self.name, rows.select(*self.columns), note=edition)

    def is_current(self, warehouse: Warehouse) -> bool:
        """Return whether the side table and its source both exist and were last committed with the same version ID."""
        source_version = warehouse.last_note(self.of).get("edition")
        return source_version is not None and source_version == warehouse.last_note(
            self.name
        ).get("edition")

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the entire side table."""
        return warehouse.read(self.name).select(*self.columns)


class MonthPartitionedTable(SideTable):
    """A side table partitioned by the month of ``trading_date``."""

    def replace(
        self, warehouse: Warehouse, rows: DataFrame, edition: dict[str, str]
    ) -> None:
        """Overwrite the side table, rebalancing so that Spark splits large months across tasks."""
        with_month_df = rows.select(
            *self.columns, _month_partition_key(col("trading_date")).alias("month")
        )
        sorted_df = with_month_df.hint("rebalance", "month").sortWithinPartitions(
            "month", "trading_date"
        )
        warehouse.replace(self.name, sorted_df, partition_by=["month"], note=edition)

    def between(
        self, warehouse: Warehouse, start_date: str, end_date: str
    ) -> DataFrame:
        """Read the rows between two ISO dates, inclusive, using partition pruning on ``month``."""
        start, end = (lit(iso_date).cast("date") for iso_date in (start_date, end_date))
        pruned_df = warehouse.read(self.name).filter(
            col("month").between(_month_partition_key(start), _month_partition_key(end))
        )
        return pruned_df.filter(col("trading_date").between(start, end)).select(
            *self.columns
        )


def _month_partition_key(date_col: Column) -> Column:
    return year(date_col) * 100 + month(date_col)
