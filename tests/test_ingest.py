"""Tests for merging daily files, backfilling gaps and collecting quotes. The crawler data is synthetic."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from candlemill.sources.csv_files import read_csv_lines
from candlemill.sources.tables import read_table
from tests.samples import DAILY_HEADER
from tests.support import column, settings

STORED_ROWS = [(40, "2024-01-02 07:00:00", "1", "1", "1", "oops", "1", " aaa")]

DAILY_FILES = {
    "bars_10_1.csv": [
        DAILY_HEADER,
        "2024-01-10,1,1,1,1,1,AAA,",
        "2024-01-10,2,2,2,2,n/a,aaa,",
        "2024-01-10,1,1,1",
    ],
    "bars_2_1.csv": [
        DAILY_HEADER,
        "2024-01-02,3,3,3,3,3,NEW,",
        "2024-01-10,3,3,3,3,3,NEW,",
    ],
    "bars_3_1.csv": [
        "\ufeffsymbol, trading_date ,volume,close,low,high,open",
        "null,2024-01-03,5,4,3,2,1",
    ],
    "bars_4_1.csv": [
        "target_date,symbol,status,message",
        "2024-01-04,ALL,no_data,closed",
    ],
    "bars_5_1.csv": ["time,close,symbol", "2024-01-05,1,AAA"],
}
EXPECTED_MERGED_ROWS = [
    ("AAA", datetime(2024, 1, 10), 2.0, 2.0, 2.0, 2.0, None, "bars_10_1.csv"),
    ("NULL", datetime(2024, 1, 3), 1.0, 2.0, 3.0, 4.0, 5.0, "bars_3_1.csv"),
]


@pytest.fixture
def crawl(data) -> str:
    for file_name, lines in DAILY_FILES.items():
        data.write(f"daily_lines.csv/{file_name}", "\r\n".join(lines))
    return data.add("raw_bars", STORED_ROWS).path


def test_csv_split_across_partitions_preserves_header_and_line_order(spark, data):
    lines = [f"{i},padding" for i in range(3000)]
    data.write("lines/a.csv", "\n".join(["first,header", *lines[:2990]]))
    data.write("lines/b.csv", "\n".join(["second,header", *lines[2990:]]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        lines_df = read_csv_lines(spark, f"{data.path}/lines")
    headers = ["first,header"] * 2990 + ["second,header"] * 10
    assert lines_df.orderBy("line_seq").select("header", "line").collect() == list(
        zip(headers, lines, strict=True)
    )


def test_read_table_reports_missing_tables_and_columns(spark, data):
    with pytest.raises(FileNotFoundError, match="raw_bars"):
        read_table(spark, data.path, "raw_bars")
    with pytest.raises(ValueError, match="lacks required columns: low, volume"):
        read_table(
            spark,
            data.write("raw_bars.csv", "time,open,high,close,symbol\n").path,
            "raw_bars",
        )
