"""Long-format tables with one row per metric, so that all models share one schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    format_string,
    inline_outer,
    map_entries,
    map_values,
    raise_error,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from candlemill.functions.formulas import (
    to_aliased_columns,
    rows_of,
    sql_name,
    to_sql_literals,
)
from candlemill.functions.json_text import read_json, blank_string_literals
from candlemill.operators.frames import union_all


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten each report body that is a JSON object into one row per top-level field.

    Numbers and booleans go to ``metric_value``, strings to ``metric_text``, arrays and objects to ``metric_json``.
    Bodies have no size limit, but one that is nested too deeply to serialize raises an error.
    """
    id_columns = ("report_id", "model_run_id", "model_name", "metric_group")
    nesting_error = raise_error(
        format_string("report %d is nested too deeply", "report_id")
    )
    is_object = read_json("body", "struct<>").isNotNull()
    values = coalesce(
        read_json("body", "map<string, string>"), when(is_object, nesting_error)
    )
    shapes = read_json(blank_string_literals("body"), "map<string, string>")
    entries = arrays_zip(
        map_entries(values).alias("member"), map_values(shapes).alias("shape")
    )
    metric_exprs = {
        "metric_name": "member.key",
        "metric_value": "CASE shape WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE try_cast(shape AS double) END",
        "metric_text": "if(shape = '', member.value, NULL)",
        "metric_json": "if(left(shape, 1) IN ('[', '{'), member.value, NULL)",
    }
    exploded = reports.select(*id_columns, inline_outer(entries)).filter(
        "member IS NOT NULL"
    )
    return exploded.select(*id_columns, *to_aliased_columns(metric_exprs))


def unpivot_metrics(metrics_by_group: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot single-row metric tables into ``metric_group``, ``metric_name``, ``metric_value`` and ``metric_text``.

    Columns that are not numeric, boolean or string, such as matrices, are skipped.
    """

    def build_metric_exprs(group: str, field: StructField) -> dict[str, str]:
        is_string = isinstance(field.dataType, StringType)
        return {
            "metric_group": to_sql_literals(group),
            "metric_name": to_sql_literals(field.name),
            "metric_value": f"double({'NULL' if is_string else sql_name(field.name)})",
            "metric_text": f"string({sql_name(field.name) if is_string else 'NULL'})",
        }

    scalar_types = NumericType | BooleanType | StringType
    return union_all(
        df.select(
            rows_of(
                build_metric_exprs(group, field)
                for field in df.schema
                if isinstance(field.dataType, scalar_types)
            )
        )
        for group, df in metrics_by_group.items()
    )
