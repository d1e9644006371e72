"""Seeded fault injection into clean bars, for testing data quality rules at scale against known ground truth."""

from pyspark.sql import DataFrame

from candlemill.functions.bar_rules import JUNK_SYMBOLS
from candlemill.functions.formulas import to_column_map, sql_double, to_sql_literals
from candlemill.schemas import PRICE_TABLE_SCHEMA, VALUE_COLUMNS

FAULT_RATE = 0.07

# Each fault type's fraction of the overall fault rate.
DUPLICATE_FRACTION = 0.15
FAULT_FRACTIONS = {
    "blanked": 0.25,
    "outlier": 0.20,
    "swapped": 0.15,
    "junk_symbol": 0.10,
    "negated": 0.15,
}


def inject_faults(
    bars: DataFrame, seed: int = 42, fault_rate: float = FAULT_RATE
) -> DataFrame:
    """Return all bars with duplicates and faults injected. Each fault type has a flag column, and faults may overlap.

    Random draws hash the seed and ``row_seq``, so results are deterministic across partitionings and task retries.
    """

    def uniform_sql(salt: str, key_columns: str = "row_seq, is_copy") -> str:
        """Build SQL for a uniform value in [0, 1). Different salts give independent values."""
        return f"(shiftrightunsigned(xxhash64('{seed}:{salt}', {key_columns}), 11) / {sql_double(1 << 53)})"

    fault_exprs = {
        "blanked": {
            name: f"if({uniform_sql(f'blank {name}')} < 1 / 3, NULL, {name})"
            for name in VALUE_COLUMNS
        },
        "outlier": {
            "close": f"close * (3 + 7 * {uniform_sql('close factor')})",
            "volume": f"volume * (20 + floor(80 * {uniform_sql('volume factor')}))",
        },
        "swapped": {"high": "low", "low": "high"},
        "junk_symbol": {
            "symbol": f"elt(1 + int({uniform_sql('junk')} * {len(JUNK_SYMBOLS)}), {to_sql_literals(*JUNK_SYMBOLS)})"
        },
        "negated": {"open": "-open", "volume": "-volume"},
    }
    is_duplicated = f"{uniform_sql('copy', 'row_seq')} < {sql_double(fault_rate * DUPLICATE_FRACTION)}"
    flag_exprs = {
        flag: f"{uniform_sql(flag)} < {sql_double(fault_rate * fraction)}"
        for flag, fraction in FAULT_FRACTIONS.items()
    }
    dirty_bars = bars.selectExpr(
        "*",
        f"explode(if({is_duplicated}, array(false, true), array(false))) AS is_copy",
    )
    dirty_bars = dirty_bars.withColumns(to_column_map(flag_exprs))
    for flag, updates in fault_exprs.items():
        dirty_bars = dirty_bars.withColumns(
            to_column_map(
                {
                    name: f"if({flag}, {value}, {name})"
                    for name, value in updates.items()
                }
            )
        )
    return dirty_bars.select("row_seq", "is_copy", *PRICE_TABLE_SCHEMA, *flag_exprs)
