"""A reproducible random order of a corpus, cut into shards, by a two-pass external shuffle.

The first pass scatters the records by a seeded hash into buckets that each fit in memory. The second gives each
bucket a Fisher-Yates shuffle. The buckets end to end are a uniformly random permutation of all records. Unless many are
repeated, they cross the network once. Only DataFrame functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    count,
    explode,
    expr,
    lead,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from candlemill.llm.tables import document_bytes, stage, stage_result
from candlemill.operators.ranking import with_running_totals
from candlemill.operators.skew import scan_position

BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 50_000

# What a record takes besides its text.
RECORD_OVERHEAD_BYTES = 8

# A record is moved at most about log(n) times in a bucket of n. That one is moved more often than this has a chance
# below 1e-20 in a bucket of a million, and raises an error.
_MAX_MOVES = 64


def record_size() -> Column:
    """The bytes that a document counts for."""
    return length(document_bytes()).cast("long") + RECORD_OVERHEAD_BYTES


def shuffle_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id", "text"),
    bucket_bytes: int = BUCKET_BYTES,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, both counted from 0. Shards differ by at most one row.

    The order depends only on the parameters and the ``identity`` columns, which may be null, and not on how the input
    is partitioned. Rows of one identity are interchangeable. They are numbered, and each draws a place of its own.
    """
    if shards < 1:
        raise ValueError(f"the number of shards must be positive, not {shards}")
    records = docs.drop("shard", "slot").select(
        xxhash64(lit(seed), *identity).alias("draw"),
        record_size().alias("size"),
        struct("*").alias("record"),
    )
    draws = stage(records.select("draw", "size"))
    repeated = stage(draws.groupBy("draw").count().filter("count > 1").select("draw"))
    if not repeated.isEmpty():
        records = draws = stage_result(lambda: _rehash_duplicates(records, repeated))
    total_rows, total_bytes = draws.agg(count("*"), zeroifnull(F.sum("size"))).first()
    buckets = max(
        shards,
        math.ceil(total_bytes / bucket_bytes),
        math.ceil(total_rows / bucket_rows),
    )
    bucket = pmod("draw", lit(buckets)).cast("int").alias("bucket")
    scattered = records.select("draw", "record", bucket)
    counts = draws.groupBy(bucket).agg(count("*").alias("rows"))

    ranges = stage_result(
        lambda: with_running_totals(stage(counts), asc("bucket"), ["rows"])
    )
    ranges = ranges.selectExpr("bucket", "rows", "rows_so_far - rows AS rows_before")
    orders = with_fisher_yates_permutation(
        ranges.repartitionById(buckets, "bucket"), seed
    )
    arrived = scattered.repartitionById(buckets, "bucket")
    numbered = arrived.withColumn(
        "step", row_number().over(Window.partitionBy("bucket").orderBy("draw")) - 1
    )
    # Both sides lie in the same partitions, where the hashed side is a single row.
    placed = numbered.join(orders.hint("shuffle_hash"), "bucket")
    return (
        placed.selectExpr("record", "rows_before + places[step] AS place")
        .withColumn("shard", expr(f"int(place * {shards} DIV {max(total_rows, 1)}L)"))
        .withColumn(
            "slot", expr(f"place - (shard * {total_rows}L + {shards - 1}) DIV {shards}")
        )
        .select("record.*", "shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(
    docs: DataFrame, shards: int, path: str | None = None, seed: int = 0
) -> DataFrame:
    """Write ``shuffle_into_shards`` as one Parquet folder per shard, each file in slot order, and read it back.

    ``path`` must not exist yet. Without one the files go to scratch space.
    """
    shuffled = shuffle_into_shards(docs, shards, seed)
    if path is None:
        return stage(shuffled, partition_by=["shard"])
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def with_fisher_yates_permutation(buckets: DataFrame, seed: int) -> DataFrame:
    """Add to each ``bucket`` of ``rows`` items the ``places`` at which a Fisher-Yates shuffle leaves them.

    Step ``i`` of the shuffle swaps the item at ``i`` with the one at ``swap_partner``, from 0 to ``i``. Arrays cannot
    be changed in place here, so each item is followed instead: its own step puts it at the partner, and from then on
    any later step that picks its place carries it to that step's place.
    """
    steps = buckets.withColumn("step", explode(expr("sequence(0, int(rows) - 1)")))
    steps = steps.withColumn("partner", swap_index(seed))
    touches = steps.withColumn(
        "place", explode(array_distinct(array("step", "partner")))
    )
    touches = touches.withColumn(
        "next", lead("step").over(Window.partitionBy("bucket", "place").orderBy("step"))
    )
    moves = touches.groupBy(*buckets.columns).agg(
        expr(
            "sort_array(collect_list(struct(step, place, next)) FILTER (WHERE place = partner)) AS landings"
        ),
        expr(
            "sort_array(collect_list(struct(step, next)) FILTER (WHERE place = step)).next AS onward"
        ),
    )
    last_stop = f"""aggregate(
        sequence(1, {_MAX_MOVES}), landing.next, (place, move) -> coalesce(onward[place], place),
        place -> if(onward[place] IS NULL, place, raise_error('a record moved too often; try another seed')))"""
    places = f"transform(landings, landing -> if(landing.next IS NULL, landing.place, {last_stop}))"
    return moves.select(*buckets.columns, expr(places).alias("places"))


def swap_index(seed: int) -> Column:
    """The place from 0 to ``step`` that this step of the ``bucket`` swaps with."""
    return pmod(xxhash64(lit(seed), "bucket", "step"), col("step") + 1).cast("int")


def _rehash_duplicates(records: DataFrame, repeated: DataFrame) -> DataFrame:
    """Give the second and later records of each ``repeated`` draw a new one, by their number among the copies.

    The numbers have no gaps, so the new draws are the same in any layout. They are counted within stretches of the
    input, so that no task gets all copies of a record.
    """
    stored = stage(records.withColumn("position", scan_position()))
    places = stored.selectExpr(
        "draw", "position", f"position DIV {BUCKET_ROWS} AS stretch"
    )
    stretches = (
        places.groupBy("draw", "stretch").count().join(repeated, "draw", "left_semi")
    )
    before = F.sum("count").over(Window.partitionBy("draw").orderBy("stretch")) - col(
        "count"
    )
    within = (
        row_number().over(Window.partitionBy("draw", "stretch").orderBy("position")) - 1
    )
    copies = places.join(stretches.withColumn("before", before), ["draw", "stretch"])
    numbers = stage(
        copies.select("position", (col("before") + within).alias("copy")).filter(
            "copy > 0"
        )
    )
    own_draw = "if(copy IS NULL, draw, xxhash64(draw, copy)) AS draw"
    return stored.join(numbers, "position", "left").selectExpr(
        own_draw, "size", "record"
    )
