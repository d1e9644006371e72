"""Parse and serialize JSON stored in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    from_json,
    get,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
)

from candlemill.functions.formulas import ColumnOrName

_NO_LIMIT = str(2**31 - 1)

# Accept only standard JSON, and lift the parser's size and depth limits so valid input is not reported as malformed.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), _NO_LIMIT),
}

_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def read_json(text: ColumnOrName, data_type: str) -> Column:
    """Parse JSON as ``data_type``, returning null if it is malformed or does not match the schema.

    Any value nested fewer than 1,000 levels deep can be read as a string.

    Spark's parser stops after the first value, so it accepts ``{"a": 1} junk``. The input is therefore wrapped in an
    array, which makes trailing content a syntax error.
    """
    wrapped = concat(lit('{"list":['), text, lit(',null],"ended":true}'))
    parsed = from_json(
        wrapped,
        f"list array<{data_type}>, ended boolean, unparsed string",
        _PARSER_OPTIONS,
    )

    def unwrap(root: Column) -> Column:
        return when(
            root["ended"] & isnull(root["unparsed"]) & (size(root["list"]) == 2),
            root["list"][0],
        )

    # Bind the parsed struct through a single-element array to avoid reparsing the JSON on every reference.
    return transform(array(parsed), unwrap)[0]


def blank_string_literals(text: ColumnOrName) -> Column:
    """Empty every JSON string literal, so a value read as text is empty if and only if it was a string."""
    return regexp_replace(text, _STRING_LITERAL_PATTERN, '""')


def to_json_string(text: Column) -> Column:
    """Serialize a string as a JSON string literal, or as ``null`` if it is null."""
    return btrim(to_json(array(text)), lit("[]"))


def member_names(names: ColumnOrName) -> Column:
    """Lowercase and quote header names for use as keys in ``to_json_object``."""
    return transform(names, lambda name: to_json_string(lower(name)))


def to_json_object(quoted_names: ColumnOrName, cells: ColumnOrName) -> Column:
    """Serialize cells as a compact JSON object, using keys produced by ``member_names``.

    Key order and duplicate keys are preserved. Empty or absent cells become ``null``.
    """

    def format_member(name: Column, index: Column) -> Column:
        return concat(
            name, lit(":"), to_json_string(nullif(get(cells, index), lit("")))
        )

    return concat(
        lit("{"), array_join(transform(quoted_names, format_member), ","), lit("}")
    )
