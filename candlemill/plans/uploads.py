"""Load pending CSV files and JSON reports into the staging, warehouse, mart and audit layers."""

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when, xxhash64

from candlemill.functions.cells import trim_whitespace
from candlemill.functions.csv_text import identifier_names
from candlemill.functions.json_text import member_names
from candlemill.operators import uploads
from candlemill.operators.frames import filter_without_pushdown
from candlemill.operators.metric_tables import flatten_reports
from candlemill.plans.manifest import TableLoad, manifest_table, write_manifest
from candlemill.schemas import Schema, conform_to_schema, to_ddl
from candlemill.session import run_concurrently
from candlemill.sources.literals import create_local_df
from candlemill.sources.scratch import materialize, scratch_scope
from candlemill.sources.tables import read_table, read_uploads
from candlemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("staging", "warehouse", "mart", "audit")

# Each table is keyed by symbol and a date column. Tables not listed here use ``trading_date``.
DATE_KEY_COLUMNS = {"symbol_history": "date", "risk_report": "prediction_date"}

SYMBOL_QUOTES_TABLE = "staging/symbol_quotes"
LOG_ROWS_TABLE = "audit/log_rows"
REPORTED_METRICS_TABLE = "mart/reported_metrics"
RISK_REPORTS_TABLE = "mart/risk_report_history"
MISSING_RISK_REPORTS_TABLE = "audit/risk_reports_not_found"

RISK_REPORT_SCHEMA = {
    "file_id": "bigint",
    "row_index": "bigint",
    "prediction_date": "date",
    "symbol": "string",
    "model_name": "string",
    "risk_probability": "double",
    "prediction_correct": "bigint",
    "alert_count": "bigint",
}
RISK_REPORT_VIEW_SCHEMA = {
    **RISK_REPORT_SCHEMA,
    "accuracy_pct": "double",
    "col_5d_return": "double",
}


def publish_layers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    layers: Sequence[str] = LAYERS,
    append: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Load pending files for the selected layers into their target tables and return the manifest.

    Audit tables store each record as JSON. Other tables get normalized column names, inferred types and a sort key.
    A table that cannot be loaded is reported as failed and does not stop the other loads. A dry run returns the same
    manifest as a real run without writing to the warehouse.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers: {', '.join(sorted(unknown_layers))}")
    warehouse = Warehouse(spark, warehouse_dir)
    files = read_uploads(spark, data_dir).filter(col("layer").isin(*layers))

    def normalize_column_names(names: Column) -> Column:
        return when(col("layer") == "audit", member_names(names)).otherwise(
            identifier_names(names)
        )

    # Split the files into lines once and partition by target, so each table reads only its own partition.
    lines = uploads.file_lines(files, normalize_column_names).withColumn(
        "target", xxhash64("layer", "table_name")
    )
    with scratch_scope():
        load_results = _load_tables(
            materialize(lines, partition_by=["target"]), warehouse, append, dry_run
        )
    return (
        manifest_table(spark, load_results)
        if dry_run
        else write_manifest(warehouse, load_results)
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized column names and inferred types for each target table, based on all of its files."""
    return uploads.infer_types(uploads.file_lines(read_uploads(spark, data_dir))).drop(
        "place"
    )


def stage_symbol_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the per-symbol quotes staging table with typed records and file lineage, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    files = read_uploads(spark, data_dir).filter(col("table_name") == "symbol_history")
    quotes_df = uploads.symbol_history(files).withColumn(
        "ingested_at", warehouse.run.timestamp
    )
    sort_key = ["symbol", "trading_date", "source_file", "row_index"]
    with scratch_scope():
        # Materialize before sorting to avoid parsing every line twice.
        return warehouse.replace(
            SYMBOL_QUOTES_TABLE, materialize(quotes_df), sort_key
        ).drop("ingested_at")


def audit_log_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive log files with any schema as JSON records in a single audit table, and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    files = read_uploads(spark, data_dir).filter(col("layer") == "audit")
    audit_df = uploads.build_audit_rows(
        uploads.file_lines(files, member_names, in_file_order=True)
    )
    stored_df = warehouse.replace(
        LOG_ROWS_TABLE, audit_df.withColumn("created_at", warehouse.run.timestamp)
    )
    return stored_df.drop("created_at")


def append_risk_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append risk report files to the history table with schema evolution, and return it.

    Undeclared columns are added as doubles. Previously loaded files are skipped, but new content under an
    existing file name counts as a new file. Missing files are recorded in the audit layer.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    files = read_uploads(spark, data_dir).filter(col("table_name") == "risk_report")
    if warehouse.exists(RISK_REPORTS_TABLE):
        files = files.join(
            warehouse.read(RISK_REPORTS_TABLE).select("file_id").distinct(),
            "file_id",
            "left_anti",
        )
    else:
        warehouse.replace(
            RISK_REPORTS_TABLE, create_local_df(spark, [], to_ddl(RISK_REPORT_SCHEMA))
        )

    def append_records() -> None:
        extra_columns = [
            name
            for name in uploads.column_names(files)
            if name not in RISK_REPORT_SCHEMA
        ]
        schema = {**RISK_REPORT_SCHEMA, **dict.fromkeys(extra_columns, "double")}
        records = uploads.parse_typed_records(
            uploads.file_lines(files), schema, keep=("file_id", "row_index")
        )
        trimmed_df = records.withColumns(
            {name: trim_whitespace(name) for name in ("symbol", "model_name")}
        )
        warehouse.append(
            RISK_REPORTS_TABLE,
            filter_without_pushdown(trimmed_df, "prediction_date IS NOT NULL"),
        )

    def report_missing_files() -> None:
        missing_files = files.filter(col("content").isNull()).select(
            "file_id", "file_name"
        )
        stored_df = warehouse.replace(MISSING_RISK_REPORTS_TABLE, missing_files)
        warehouse.report("append_risk_reports", {"files_not_found": stored_df.count()})

    run_concurrently(spark, append_records, report_missing_files)
    return conform_to_schema(
        warehouse.read(RISK_REPORTS_TABLE), RISK_REPORT_VIEW_SCHEMA, fill_absent=True
    )


def flatten_metric_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten the stored JSON metric reports of all models into one long-format table, and return it."""
    metrics_df = flatten_reports(read_table(spark, data_dir, "metric_reports"))
    sort_key = ["model_name", "metric_name", "model_run_id", "report_id"]
    with scratch_scope():
        # Materialize before sorting to avoid parsing every report twice.
        return Warehouse(spark, warehouse_dir).replace(
            REPORTED_METRICS_TABLE, materialize(metrics_df), sort_key
        )


def _load_tables(
    lines: DataFrame, warehouse: Warehouse, append: bool, dry_run: bool
) -> list[TableLoad]:
    """Load all target tables in ``lines`` concurrently. Only table and column metadata is collected to the driver."""
    targets, column_metadata = run_concurrently(
        warehouse.spark,
        lines.filter(~uploads.is_record())
        .groupBy("layer", "table_name", "target")
        .agg(count("names"))
        .collect,
        uploads.infer_types(lines.filter("layer != 'audit'"), ("target",)).collect,
    )
    column_metadata.sort(key=lambda row: (row.place, row.column_name))

    def load_table(layer: str, name: str, target_id: int, file_count: int) -> TableLoad:
        if not file_count:
            return TableLoad(layer, name, status="missing")
        schema = {
            row.column_name: uploads.STORED_TYPES[row.column_type]
            for row in column_metadata
            if row.target == target_id
        }
        try:
            df, sort_key = _prepare_table_rows(
                lines.filter(col("target") == target_id),
                layer,
                name,
                schema,
                warehouse,
                append,
            )
            if not dry_run:
                df = (warehouse.append if append else warehouse.replace)(
                    f"{layer}/{name}", df, sort_key
                )
            return TableLoad(
                layer, name, file_count, df.count(), key=sort_key, columns=df.columns
            )
        except Exception as error:
            log.error("could not load %s/%s: %s", layer, name, error)
            return TableLoad(
                layer, name, file_count, status="failed", error_message=str(error)
            )

    return run_concurrently(
        warehouse.spark, *(partial(load_table, *target) for target in sorted(targets))
    )


def _prepare_table_rows(
    lines: DataFrame,
    layer: str,
    name: str,
    inferred_schema: Schema,
    warehouse: Warehouse,
    append: bool,
) -> tuple[DataFrame, Sequence[str]]:
    """Return the DataFrame to write to a target table, along with its sort key."""
    if not re.fullmatch(r"\w[\w .-]*", name):
        raise ValueError(f"{name!r} cannot be the name of a table")
    if layer == "audit":
        return (
            uploads.build_audit_rows(lines).withColumn(
                "created_at", warehouse.run.timestamp
            ),
            uploads.FILE_ORDER,
        )

    sort_key = ("symbol", DATE_KEY_COLUMNS.get(name, "trading_date"))
    if missing_columns := [
        column for column in sort_key if column not in inferred_schema
    ]:
        raise ValueError(f"no file has the key columns: {', '.join(missing_columns)}")
    table = f"{layer}/{name}"
    existing_schema = (
        dict(warehouse.read(table).dtypes) if append and warehouse.exists(table) else {}
    )
    schema = {
        column: existing_schema.get(column, data_type)
        for column, data_type in inferred_schema.items()
    }
    df = uploads.parse_typed_records(
        lines,
        schema,
        keep=("source_file", "file_checksum") if layer == "staging" else (),
    )
    if layer == "staging":
        lineage_columns = (
            {} if "source_system" in schema else {"source_system": lit(layer)}
        )
        df = df.withColumns({**lineage_columns, "ingested_at": warehouse.run.timestamp})
    return filter_without_pushdown(df, f"{sort_key[1]} IS NOT NULL"), sort_key


JOBS = (
    publish_layers,
    infer_column_types,
    stage_symbol_history,
    audit_log_rows,
    append_risk_reports,
    flatten_metric_reports,
)
