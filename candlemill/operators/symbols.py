"""The company dimension: one row per symbol, with an integer code for its sector."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    md5,
    row_number,
)

from candlemill.functions.cells import parse_timestamp, normalize_symbol, trim_to_null
from candlemill.operators.ranking import deduplicate_keep_last, with_row_numbers
from candlemill.operators.skew import salted_join
from candlemill.sources.literals import create_local_df

# Placeholder strings that listings use for a missing sector. Matching is case-sensitive.
SECTOR_PLACEHOLDERS = ("nan", "NaN", "None", "<NA>")

UNKNOWN_SECTOR = "UNKNOWN"

# Markets have a few dozen sectors. Up to this many are inlined in the query plan; larger sets are encoded by a join.
FEW_SECTORS = 500


class SectorCodes:
    """Encodes sectors as 0-based integers in order of first appearance, so new listings never change existing codes."""

    def __init__(self, listings_df: DataFrame, few: int = FEW_SECTORS):
        self._first_seen = (
            listings_df.groupBy(_normalized_sector())
            .agg(F.min("row_seq").alias("first_seq"))
            .dropna()
        )
        sector_names = [
            row.sector for row in self._first_seen.orderBy("first_seq").take(few + 1)
        ]
        self._names = sector_names if len(sector_names) <= few else None

    def table(self) -> DataFrame:
        """Return the lookup table from ``sector`` to ``encode_sector``."""
        if self._names is None:
            return with_row_numbers(self._first_seen, "first_seq").selectExpr(
                "sector", "int(position - 1) AS encode_sector"
            )
        codes = [(name, code) for code, name in enumerate(self._names)]
        return create_local_df(
            self._first_seen.sparkSession, codes, "sector string, encode_sector int"
        )

    def encode(self, companies_df: DataFrame) -> DataFrame:
        """Build the dimension by adding sector codes to the output of ``companies``."""
        if self._names is None:
            encoded_df = salted_join(
                companies_df, self.table(), ["sector"], spread_by=["symbol"]
            )
        else:
            position = array_position(
                lit(self._names).cast("array<string>"), col("sector")
            )
            encoded_df = companies_df.withColumn(
                "encode_sector", (position - 1).cast("int")
            )
        return encoded_df.select(
            "symbol", "company_name", "sector", "encode_sector", "listed_date"
        )


def companies(listings_df: DataFrame) -> DataFrame:
    """Return the latest listing for each symbol, even if an earlier one was more complete."""
    normalized_df = listings_df.withColumn("symbol", normalize_symbol()).filter(
        "symbol != ''"
    )
    return deduplicate_keep_last(normalized_df, ["symbol"], ["row_seq"]).select(
        "symbol",
        coalesce(
            trim_to_null("company_name"), trim_to_null("short_name"), "symbol"
        ).alias("company_name"),
        _normalized_sector(),
        parse_timestamp("listed_date").alias("listed_date"),
    )


def build_symbol_dimension(listings_df: DataFrame) -> DataFrame:
    """Return the latest listing for each symbol with its sector code."""
    return SectorCodes(listings_df).encode(companies(listings_df))


def join_dimension(df: DataFrame, dimension_df: DataFrame, *columns: str) -> DataFrame:
    """Left join dimension columns on symbol; they are null for unlisted symbols.

    Intended for input with at most one row per symbol and day, so the join key is not skewed. The dimension grows
    with the market, so Spark's size threshold decides whether to broadcast it.
    """
    return df.join(dimension_df.select("symbol", *columns), "symbol", "left")


def sector_or_unknown() -> Column:
    """Return the sector column with nulls replaced by ``UNKNOWN_SECTOR``."""
    return coalesce("sector", lit(UNKNOWN_SECTOR)).alias("sector")


def sample_symbols(dimension_df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Return a uniform sample that depends only on the seed and the set of symbols, numbered in symbol order."""
    sample_df = dimension_df.orderBy(
        md5(concat(lit(f"{seed}:"), "symbol")), "symbol"
    ).limit(sample_size)
    return sample_df.select(
        row_number().over(Window.orderBy("symbol")).alias("position"), "*"
    )


def _normalized_sector() -> Column:
    return trim_to_null("sector", *SECTOR_PLACEHOLDERS).alias("sector")
