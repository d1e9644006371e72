"""Parse quotes from the stored JSON responses of a quote service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    posexplode_outer,
    struct,
    transform,
    when,
)

from candlemill.functions.cells import parse_as_type
from candlemill.functions.json_text import read_json

SUCCESS_CODE = "SUCCESS"

# Quote item fields as (JSON field, data type, output column).
ITEM_FIELDS = (
    ("stockSymbol", "string", "symbol"),
    ("openPrice", "double", "open"),
    ("highest", "double", "high"),
    ("lowest", "double", "low"),
    ("stockVol", "bigint", "volume"),
    ("matchedPrice", "double", "close"),
)
QUOTE_VALUE_COLUMNS = ("open", "high", "low", "volume", "close")

# Read fields as strings first, so that a value of the wrong type becomes null without affecting the others.
ITEM_SCHEMA = f"struct<{', '.join(f'{field}: string' for field, _, _ in ITEM_FIELDS)}>"


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse each payload into quote ``items``, or set ``skip_reason`` if it has none."""

    def parse_body(data_type: str) -> Column:
        return read_json("body", f"struct<code: string, data: {data_type}>")

    # Only bodies that do not match the schema are parsed again: item by item or, failing that, without their data.
    items = transform(
        parse_body("array<string>")["data"], lambda item: read_json(item, ITEM_SCHEMA)
    )
    response = coalesce(
        parse_body(f"array<{ITEM_SCHEMA}>"),
        parse_body("string").withField("data", items),
    )
    is_object = read_json("body", "struct<code: string>").isNotNull()
    parse_error_reason = when(is_object, "nested_too_deeply").otherwise(
        "not_a_json_object"
    )
    no_items_reason = f"""CASE WHEN answer.code IS DISTINCT FROM '{SUCCESS_CODE}' THEN 'unsuccessful'
        WHEN zeroifnull(array_size(answer.data)) = 0 THEN 'no_data' END"""
    return (
        payloads.withColumn("answer", response)
        .withColumn(
            "skip_reason",
            when(isnull("answer"), parse_error_reason).otherwise(expr(no_items_reason)),
        )
        .selectExpr(
            "payload_id",
            "fetched_at",
            "skip_reason",
            "if(skip_reason IS NULL, answer.data, NULL) AS items",
        )
    )


def explode_quotes(responses: DataFrame) -> DataFrame:
    """Return one row per item that has a symbol, dated by fetch date. Prices stay in the service's unit."""
    items = responses.select(
        "payload_id",
        "fetched_at",
        posexplode_outer("items").alias("item_index", "item"),
    )
    flattened = items.select("*", "item.*")
    return flattened.select(
        "payload_id",
        "item_index",
        "fetched_at",
        col("fetched_at").cast("date").alias("date"),
        *(
            parse_as_type(field, data_type).alias(name)
            for field, data_type, name in ITEM_FIELDS
        ),
    ).filter(col("symbol") != "")


def get_latest_quote_per_day(quotes: DataFrame) -> DataFrame:
    """Return the latest quote and total ``quote_count`` per symbol and day.

    The result can be unioned with newer quotes and passed back in for incremental updates.
    """
    fields = ("fetched_at", "payload_id", "item_index", *QUOTE_VALUE_COLUMNS)
    daily = quotes.groupBy("symbol", "date").agg(
        F.max(struct(*fields)).alias("last"), F.sum("quote_count").alias("quote_count")
    )
    return daily.select("symbol", "date", "last.*", "quote_count")
