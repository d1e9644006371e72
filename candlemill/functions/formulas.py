"""Formulas written as SQL.

The operators state their measures as SQL rather than as chains of ``Column`` calls. A formula then reads like its
definition, and reaches the JVM in one call instead of one per operator. Whatever may divide by zero or fail to parse
uses the ``try_`` functions, so results do not depend on the session's ANSI mode.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str
Formulas = Mapping[str, Column | str]


def to_column_map(definitions: Formulas) -> dict[str, Column]:
    """SQL formulas or columns by name, for ``withColumns``."""
    return {
        name: expr(value) if isinstance(value, str) else value
        for name, value in definitions.items()
    }


def to_aliased_columns(definitions: Formulas) -> list[Column]:
    """SQL formulas or columns under their names, for ``select`` and ``agg``."""
    return [
        (
            expr(f"{value} AS {sql_name(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in definitions.items()
    ]


def rows_of(records: Iterable[Mapping[str, str]]) -> Column:
    """A generator that turns each row, or each group, into these rows of SQL formulas."""
    cells = (
        ", ".join(f"{value} AS {sql_name(name)}" for name, value in record.items())
        for record in records
    )
    structs = ", ".join(f"struct({row})" for row in cells)
    return expr(f"inline(array({structs}))")


def sql_name(name: str) -> str:
    """A column name quoted for use in a formula."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literals(*texts: str) -> str:
    """Text literals, separated by commas."""
    return ", ".join(
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in texts
    )


def sql_double(value: float | None) -> str:
    """A double literal with all its digits. SQL would read a bare ``0.1`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"
