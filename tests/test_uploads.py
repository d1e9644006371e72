"""Tests for loading CSV files and JSON reports into the warehouse layers."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from candlemill.operators.uploads import file_lines
from candlemill.plans import uploads
from candlemill.sources.csv_files import read_upload_folder
from tests.samples import REPORT_BODIES, UPLOADS, with_sequence_numbers
from tests.support import assert_rows, column, read_in_file_order, settings

EXPECTED_MANIFEST = [
    ("audit", "clean_log", 1, 3, "success"),
    ("audit", "check_log", 1, 0, "success"),
    ("mart", "alert_report", 0, 0, "missing"),
    ("mart", "desk_report", 1, 0, "failed"),
    ("mart", "risk_report", 2, 3, "success"),
    ("staging", "symbol_history", 3, 5, "success"),
    ("warehouse", "price_extract", 1, 1, "success"),
]


def reference_metrics(report_id: int, body: str | None) -> list[tuple]:
    try:
        report = json.loads(body or "")
    except json.JSONDecodeError:
        return []
    return [
        (
            report_id,
            name,
            float(value) if isinstance(value, int | float) else None,
            value if isinstance(value, str) else None,
            (
                json.dumps(value, sort_keys=True)
                if isinstance(value, list | dict)
                else None
            ),
        )
        for name, value in (report.items() if isinstance(report, dict) else ())
    ]


def test_dry_run_returns_manifest_without_writing(spark, odd_data, warehouse):
    assert_rows(
        uploads.publish_layers(spark, odd_data, warehouse.root, dry_run=True).drop(
            "error_message"
        ),
        EXPECTED_MANIFEST,
    )
    assert not Path(warehouse.root).exists()


def test_publish_appends_only_selected_layers_from_upload_folder(
    spark, data, warehouse
):
    for layer, table, file_name, content in UPLOADS:
        if content:
            data.write(f"upload_files.csv/{layer}/{table}/{file_name}", content)
    for _ in range(2):
        uploads.publish_layers(
            spark, data.path, warehouse.root, layers=["staging"], append=True
        )
    assert warehouse.read("staging/symbol_history").count() == 10
    assert not warehouse.tables("mart")
    with pytest.raises(ValueError, match="unknown layers: attic"):
        uploads.publish_layers(spark, data.path, layers=["attic"])


def test_rejects_path_traversal_in_table_name(spark, data, warehouse):
    data.add("upload_files", [(0, "audit", "../../elsewhere", "log.csv", "a\n1")])
    assert (
        uploads.publish_layers(spark, data.path, warehouse.root).first().status
        == "failed"
    )


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (uploads.audit_log_rows, uploads.LOG_ROWS_TABLE, ("source_file", "row_index")),
        (
            uploads.stage_symbol_history,
            uploads.SYMBOL_QUOTES_TABLE,
            ("symbol", "trading_date", "source_file"),
        ),
    ],
)
def test_tables_are_stored_in_key_order(spark, data, warehouse, job, table, key):
    content = "\n".join(
        ["symbol,date", *(f"S{i % 7},2024-01-{28 - i % 20:02d}" for i in range(3000))]
    )
    data.add(
        "upload_files",
        with_sequence_numbers(
            [("audit", "symbol_history", f"{name}.csv", content) for name in "bca"]
        ),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        job(spark, data.path, warehouse.root)
    keys = read_in_file_order(warehouse.read(table), *key)
    assert len(keys) == 9000 and keys == sorted(keys)


def test_risk_report_append_evolves_schema_and_preserves_existing_rows(
    spark, data, warehouse
):
    old_file, new_file, missing_file = (
        file for file in with_sequence_numbers(UPLOADS) if file[2] == "risk_report"
    )
    existing_rows = uploads.append_risk_reports(
        spark, data.add("upload_files", [old_file]).path, warehouse.root
    ).collect()
    updated_df = uploads.append_risk_reports(
        spark, data.add("upload_files", [new_file, missing_file]).path, warehouse.root
    )

    assert_rows(
        updated_df,
        [
            *existing_rows,
            (new_file[0], 0, date(2024, 1, 3), "", "", None, None, 100, 9.0, -1.0),
        ],
    )
    assert column(warehouse.read(uploads.RISK_REPORTS_TABLE), "beta") == [
        None,
        None,
        2.0,
    ]
    assert warehouse.last_report("append_risk_reports")["files_not_found"] == 1


def test_new_content_with_same_file_name_is_appended_once(spark, data, warehouse):
    for day in (2, 3, 3):
        data.write(
            "upload_files.csv/mart/risk_report/latest.csv",
            f"prediction_date,symbol\n2024-01-0{day},AAA",
        )
        reports_df = uploads.append_risk_reports(spark, data.path, warehouse.root)
    assert column(reports_df, "prediction_date") == [date(2024, 1, 2), date(2024, 1, 3)]


def test_chunked_read_of_large_file_matches_whole_file_read(spark, data):
    records = (f'S{i},"{i},x"' if i % 50 else "" for i in range(25_000))
    data.write(
        "files/mart/desk report/big [1].csv",
        "\r\n".join(["\ufeffSymbol,Note", *records]),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 65_536}):
        whole_file_df, chunked_df = (
            read_upload_folder(spark, f"{data.path}/files", limit)
            for limit in (1 << 20, 100)
        )
    # The file spans seven input splits, each of which is read as one chunk.
    assert (
        whole_file_df.count(),
        chunked_df.count(),
        len(set(column(chunked_df, "file_id"))),
    ) == (1, 7, 1)
    whole_file_df, chunked_df = map(file_lines, (whole_file_df, chunked_df))
    assert (
        chunked_df.orderBy("row_index").collect()
        == whole_file_df.orderBy("row_index").collect()
    )


def test_flatten_preserves_all_fields_of_very_large_reports(spark, data):
    long_array = f"[{'1,' * 10_999_999}1]"
    long_text = "a" * 21_000_000
    bodies = [
        f'{{"long": {long_array}, "mae": 1.5}}',
        f'{{"long": "{long_text}", "mae": {{"x": 1, "x": 2}}}}',
    ]
    data.add(
        "metric_reports",
        with_sequence_numbers(
            [("run", "price", "test", None, body) for body in bodies]
        ),
    )
    flattened_df = uploads.flatten_metric_reports(spark, data.path)
    actual_df = flattened_df.selectExpr(
        "report_id", "metric_value", "length(metric_text)", "length(metric_json)"
    )
    expected = [
        (0, None, None, len(long_array)),
        (0, 1.5, None, None),
        (1, None, len(long_text), None),
        (1, None, None, 13),
    ]
    assert_rows(actual_df, expected)


def test_deeply_nested_report_raises_error_with_report_id(spark, data):
    data.add(
        "metric_reports",
        [(7, "run", "price", "test", None, f'{{"deep": {"[" * 2000}{"]" * 2000}}}')],
    )
    with pytest.raises(PySparkException, match="report 7 is nested too deeply"):
        uploads.flatten_metric_reports(spark, data.path)


def test_flattened_reports_match_reference_json_parser(spark, odd_data):
    actual = [
        (
            row.report_id,
            *row[4:7],
            row.metric_json and json.dumps(json.loads(row.metric_json), sort_keys=True),
        )
        for row in uploads.flatten_metric_reports(spark, odd_data).collect()
    ]
    assert_rows(
        actual,
        [
            row
            for report in enumerate(REPORT_BODIES)
            for row in reference_metrics(*report)
        ],
        tolerance=0,
    )
