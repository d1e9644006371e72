"""Tests for parsing text as numbers, timestamps, CSV cells and JSON. All malformed values are synthetic."""

import csv
import io
import json
from datetime import datetime
from itertools import product
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import lit

from candlemill.functions import cells, csv_text, json_text
from candlemill.functions.formulas import sql_double, sql_name, to_sql_literals
from candlemill.sources.literals import create_local_df
from tests.samples import EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS
from tests.support import plain_number, settings


def evaluate_expression(spark, texts, expression: Column) -> list:
    """Evaluate the expression over a ``text`` column holding ``texts`` and return the results in input order."""
    df = create_local_df(spark, enumerate(texts), "place int, text string").repartition(
        2
    )
    return [value for _, value in sorted(df.select("place", expression).collect())]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_double_accepts_only_finite_decimals(spark, ansi):
    short_texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("019.-edfxp \x0b", repeat=length)
    ]
    texts = [*EDGE_CASE_NUMBERS, *short_texts]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, texts, cells.parse_double("text")) == list(
            map(plain_number, texts)
        )


def test_parse_timestamp_accepts_valid_dates_with_optional_time(spark):
    parsed = dict(
        zip(
            EDGE_CASE_TIMESTAMPS,
            evaluate_expression(
                spark, EDGE_CASE_TIMESTAMPS, cells.parse_timestamp("text")
            ),
            strict=True,
        )
    )
    assert {text: value for text, value in parsed.items() if value} == {
        "2024-01-05T07:00:00": datetime(2024, 1, 5, 7),
        " 2024-01-08 07:00:00\r\n": datetime(2024, 1, 8, 7),
        "2024-01-09": datetime(2024, 1, 9),
        "2024-02-29": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "1500-03-01 07:00:00": datetime(1500, 3, 1, 7),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "2024-09-29 02:30:00": datetime(2024, 9, 29, 2, 30),
    }


def test_parse_integer_accepts_boolean_strings_and_whole_numbers(spark):
    expected = {
        " Yes ": 1,
        "FALSE": 0,
        "3.0": 3,
        "1e2": 100,
        "\t-7 ": -7,
        "9007199254740993": 9007199254740993,
    }
    expected |= dict.fromkeys(["2.5", "y", "", None, "1e30", "1e999", "9" * 30])
    assert evaluate_expression(spark, expected, cells.parse_integer("text")) == list(
        expected.values()
    )


def test_is_missing_matches_only_exact_null_markers(spark):
    expected = dict.fromkeys([None, "", "NULL", "NaN", "nan", "None"], True)
    expected |= dict.fromkeys([" ", "null", "NAN"], False)
    assert evaluate_expression(spark, expected, cells.is_missing("text")) == list(
        expected.values()
    )


def test_rejects_unsupported_data_type():
    with pytest.raises(ValueError, match="decimal"):
        cells.parse_as_type("text", "decimal")


def test_split_cells_round_trips_csv_records(spark):
    rng = Random(5)
    records = [
        ["".join(rng.choices('a,"\\ é$', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        evaluate_expression(
            spark, buffer.getvalue().splitlines(), csv_text.split_cells("text")
        )
        == records
    )


def test_parses_long_and_unterminated_quoted_cells(spark):
    lines = ['a,"' + 'x"",' * 50_000 + '"', 'a,"cut, off']
    assert evaluate_expression(spark, lines, csv_text.split_cells("text")) == [
        ["a", 'x",' * 50_000],
        ["a", "cut, off"],
    ]


def test_normalizes_header_names_to_unique_identifiers(spark):
    header = "\ufeff Accuracy % ,5d Return,Volumn,volume,,?!,Giá,VOLUME"
    (names,) = evaluate_expression(
        spark, [header], csv_text.identifier_names(csv_text.parse_header_names("text"))
    )
    assert names == [
        "accuracy_pct",
        "col_5d_return",
        "volume",
        "volume_2",
        "column",
        "column_2",
        "gi",
        "volume_3",
    ]


def test_to_json_object_matches_json_dumps(spark):
    names = json_text.member_names(lit(['"Q"', "[b]", "empty", "absent"]))
    (actual,) = evaluate_expression(
        spark,
        ['"say ""hi""\\",[é\t],'],
        json_text.to_json_object(names, csv_text.split_cells("text")),
    )
    expected = {'"q"': 'say "hi"\\', "[b]": "[é\t]", "empty": None, "absent": None}
    assert actual == json.dumps(expected, ensure_ascii=False, separators=(",", ":"))


def test_sql_quoting_preserves_literals_and_identifiers(spark):
    text, name = "it's a \\ path", "odd `name`.x"
    row = (
        spark.range(1)
        .selectExpr(
            f"{to_sql_literals(text)} AS {sql_name(name)}",
            f"{sql_double(0.1 + 0.2)} AS sum",
        )
        .first()
    )
    assert row.asDict() == {name: text, "sum": 0.1 + 0.2}
