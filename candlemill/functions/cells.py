"""Parse string columns into symbols, numbers and timestamps. Unparseable values become null and never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from candlemill.functions.formulas import sql_name, to_sql_literals

WHITESPACE = " \t\r\n"

# Case-sensitive placeholders that exported files use for missing values.
MISSING_MARKERS = ("", "NULL", "NaN", "nan", "None")

# Spark's casts also accept ``18d``, ``0x1p3``, ``inf`` or a bare year, so validate the format before casting.
_PADDING_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+{_PADDING_PATTERN}\z"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?+\d++{_PADDING_PATTERN}\z"
_TIMESTAMP_PATTERN = rf"\A{_PADDING_PATTERN}(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?+{_PADDING_PATTERN}\z"


def trim_whitespace(column: str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return expr(_trim_sql(column))


def trim_to_null(column: str, *placeholders: str) -> Column:
    """Trim the value, returning null if the result is empty or one of ``placeholders``."""
    return expr(
        f"if({_trim_sql(column)} IN ({to_sql_literals('', *placeholders)}), NULL, {_trim_sql(column)})"
    )


def is_missing(*columns: str) -> Column:
    """Check whether any of the columns is null or exactly matches a missing-value marker. Never returns null."""
    return expr(" OR ".join(map(_is_missing_sql, columns)))


def normalize_missing(column: str) -> Column:
    """Replace missing values with an empty string so they compare equal. Other values are unchanged."""
    return expr(f"if({_is_missing_sql(column)}, '', {sql_name(column)})")


def normalize_symbol(column: str = "symbol") -> Column:
    """Trim and uppercase the symbol."""
    return expr(f"upper({_trim_sql(column)})")


def parse_symbol(column: str = "symbol") -> Column:
    """Return the normalized symbol, or null if the value is missing."""
    return expr(f"if({_is_missing_sql(column)}, NULL, upper({_trim_sql(column)}))")


def parse_double(column: str) -> Column:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    # Infinity * 0 is NaN, which nanvl maps to null. Spark evaluates the common subexpression once and generates less
    # code for this form than for comparisons with infinity, which matters in stages that parse many numeric columns.
    return expr(
        f"nanvl({_parse_double_sql(column)} * 0 + {_parse_double_sql(column)}, NULL)"
    )


def parse_integer(column: str) -> Column:
    """Parse a whole number such as ``3`` or ``3.0`` as a bigint, mapping true/yes to 1 and false/no to 0."""
    normalized_sql = f"lower({_trim_sql(column)})"
    return expr(
        f"""CASE WHEN {sql_name(column)} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({sql_name(column)} AS bigint)
            WHEN {normalized_sql} IN ('true', 'yes') THEN 1
            WHEN {normalized_sql} IN ('false', 'no') THEN 0
            WHEN {_parse_double_sql(column)} % 1 = 0 THEN try_cast({_parse_double_sql(column)} AS bigint) END"""
    )


def parse_timestamp(column: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date with an optional ``HH:mm:ss`` time as a ``timestamp_ntz``."""
    col_sql = sql_name(column)
    return expr(
        f"CASE WHEN {col_sql} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({col_sql} AS timestamp_ntz) END"
    )


def parse_as_type(column: str, data_type: str) -> Column:
    """Parse a string column as the given Spark SQL type."""
    match data_type:
        case "string":
            return col(column)
        case "double":
            return parse_double(column)
        case "bigint" | "int":
            return parse_integer(column).try_cast(data_type)
        case "boolean":
            return parse_integer(column) != 0
        case "timestamp_ntz" | "date":
            return parse_timestamp(column).cast(data_type)
    raise ValueError(f"cannot read text cells as {data_type}")


def _trim_sql(column: str) -> str:
    return f"btrim({sql_name(column)}, '{WHITESPACE}')"


def _is_missing_sql(column: str) -> str:
    return (
        f"coalesce({sql_name(column)} IN ({to_sql_literals(*MISSING_MARKERS)}), true)"
    )


def _parse_double_sql(column: str) -> str:
    col_sql = sql_name(column)
    # The cast is only too lenient about how a value starts and ends, so most values can skip the expensive regex.
    fast_path = f"{col_sql} >= '1' AND contains('0123456789', substring({col_sql}, -1))"
    return f"CASE WHEN ({fast_path}) OR {col_sql} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({col_sql} AS double) END"
