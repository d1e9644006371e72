"""Parse CSV stored in string columns.

Spark's CSV reader and ``from_csv`` apply a single schema by position. Crawled and uploaded files each have their own
header, so this module splits each line into a ``cells`` array and looks up values through the header's ``names``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    contains,
    expr,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from candlemill.functions.cells import WHITESPACE
from candlemill.functions.formulas import ColumnOrName, to_sql_literals

BYTE_ORDER_MARK = "\ufeff"

# Known header misspellings and their corrections.
HEADER_CORRECTIONS = {"volumn": "volume"}

# The closing quote is optional because a truncated line may end inside a quoted cell.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'\G,((?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,]*+)'


def split_lines(content: ColumnOrName) -> Column:
    """Split file content into lines. Only the first and last lines can be empty."""
    return split(content, r"[\r\n]++")


def extract_header_line(content: ColumnOrName) -> Column:
    """Extract the first line of the file content."""
    return regexp_extract(content, r"\A[^\r\n]*+", 0)


def split_cells(line: ColumnOrName) -> Column:
    """Split a line into unquoted cells. Quotes inside a quoted cell are escaped by doubling; backslashes are literal."""
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN), 1)
    return when(contains(line, lit('"')), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def parse_header_names(header: ColumnOrName) -> Column:
    """Split a header line into trimmed column names, stripping any byte-order mark."""
    cells = split_cells(ltrim(header, lit(BYTE_ORDER_MARK)))
    return transform(cells, lambda name: btrim(name, lit(WHITESPACE)))


def lower_names(names: ColumnOrName) -> Column:
    """Lowercase header names and correct known misspellings."""
    return transform(names, lambda name: _correct_header_name(lower(name)))


def identifier_names(names: ColumnOrName) -> Column:
    """Normalize header names to snake_case: ``Accuracy %`` becomes ``accuracy_pct`` and ``5d`` becomes ``col_5d``.

    Duplicate names are suffixed with ``_2``, ``_3`` and so on after the first occurrence.
    """
    snake_cased = transform(names, _to_snake_case)
    cleaned = transform(
        snake_cased,
        lambda name: when(name == "", "column").otherwise(_correct_header_name(name)),
    )
    # Bind the cleaned names through a single-element array so that suffixing does not recompute them per column.
    return transform(array(cleaned), _suffix_duplicate_names)[0]


def has_header_name(*aliases: str) -> Column:
    """Check whether the header contains any of ``aliases``."""
    return expr(f"arrays_overlap(names, array({to_sql_literals(*aliases)}))")


def get_cell_by_name(*aliases: str) -> Column:
    """Return the cell for the first of ``aliases`` found in the header, or null if it is empty or absent."""
    *preferred, fallback = (
        f"array_position(names, {to_sql_literals(name)})" for name in aliases
    )
    positions = ", ".join(
        [*(f"nullifzero({position})" for position in preferred), fallback]
    )
    return expr(f"nullif(get(cells, int(coalesce({positions})) - 1), '')")


def _unquote(cell: Column) -> Column:
    inner = regexp_replace(cell, rf'\A"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def _correct_header_name(name: Column) -> Column:
    return coalesce(
        *(
            when(name == typo, correction)
            for typo, correction in HEADER_CORRECTIONS.items()
        ),
        name,
    )


def _to_snake_case(name: Column) -> Column:
    sanitized = regexp_replace(
        replace(lower(name), lit("%"), lit("pct")), "[^a-z0-9]+", "_"
    )
    return regexp_replace(btrim(sanitized, lit("_")), r"\A(?=\d)", "col_")


def _suffix_duplicate_names(names: Column) -> Column:
    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice(names, 1, index + 1), lambda other: other == name)
        )
        return when(
            occurrence > 1, concat_ws("_", name, occurrence.cast("string"))
        ).otherwise(name)

    return transform(names, add_suffix)
