"""Shared helpers for naming and publishing model marts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlemill.functions.formulas import ColumnOrName
from candlemill.sources.warehouse import Warehouse


def mart_table_name(model_name: str, mart_name: str) -> str:
    """Return the warehouse table name for one of a model's marts."""
    return f"mart/{model_name}_{mart_name}"


@dataclass(frozen=True)
class MartPublisher:
    """Publishes the marts for one set of predictions as ``mart/<model_name>_<mart_name>``, tagged with the same run.

    Each subclass method overwrites a mart and returns it. The predictions may come from a newly trained model or
    from a stored score table.
    """

    predictions: DataFrame
    warehouse: Warehouse
    model_name: str

    def publish(
        self, mart_name: str, df: DataFrame, order_by: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Overwrite one of this model's marts."""
        return self.warehouse.publish(
            mart_table_name(self.model_name, mart_name), df, self.model_name, order_by
        )

    def report(self, mart_name: str, summary: DataFrame) -> None:
        """Save a one-row mart summary as a warehouse report."""
        self.warehouse.report_row(f"{self.model_name}_{mart_name}", summary)
