"""Resample sources to target mixture weights by entropy balancing.

Each document gets a sampling rate: its expected number of copies in the mix. The rates stay as close to 1 as possible
in relative entropy, subject to each source meeting its target word count. The dual problem has one Lagrange multiplier
per source, its *tilt*, and gives the rate ``min(cap, exp(tilt * size))``. A downsampled source therefore drops its
long documents first, and an upsampled source repeats them first, which affects the fewest documents.

Documents with the same source and size are interchangeable in the dual, so its sums run over a histogram and a hot
source costs no more than any other. No table of sources is ever collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from candlemill.llm.tables import document_bytes, stage, stage_result
from candlemill.llm.tasks import ColumnBatch, map_groups, values, with_computed_columns
from candlemill.llm.texts import TextBuffer
from candlemill.operators.ranking import with_row_numbers

MAX_COPIES = 3

# Newton's method stops when every source is within half a word or this relative tolerance of its target.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100

# Documents with the same source and size are hashed into this many stripes, which are ranked independently.
_NUM_STRIPES = 1024


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words in ``text``, or 0 for a null text."""

    def count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            {"size": np.diff(TextBuffer(chunk["text"]).words().offsets)}
            for chunk in chunks
        )

    return with_computed_columns(
        docs, {"text": document_bytes()}, count_words, "size long"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = docs.select(
        _source_as_string().alias("source"), _source_key().alias("key")
    ).distinct()
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    return with_row_numbers(sources, "key").select(
        "source", get(lit(list(cycle)), cycle_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and ``copies`` to rows with ``doc_id``, ``source`` and ``size``.

    The total size is allocated to sources in proportion to their ``weight`` in ``weights``. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources. Rates are then rounded
    to copy counts so that each source's word count stays near its target; a hash of the seed and ``doc_id`` breaks
    ties between documents of equal size.

    A null source is treated like any other, and a null size as 0. Sources without a positive weight get no copies.
    Empty documents add no words and get one copy, unless their source's target is 0. Duplicate rows count separately.
    """
    if max_copies < 1:
        raise ValueError(f"max_copies must be positive, not {max_copies}")
    sampling_hash = xxhash64(lit(seed), "doc_id")
    records = docs.drop("source_size", "target", "rate", "copies").select(
        _source_key().alias("key"),
        zeroifnull(col("size").cast("long")).alias("size"),
        pmod(sampling_hash, lit(_NUM_STRIPES)).alias("stripe"),
        sampling_hash.alias("draw"),
        struct("*").alias("record"),
    )
    quotas = stage_result(lambda: _compute_quotas(records, weights, max_copies))
    stripe_keys = ["key", "size", "stripe"]
    rank = col("docs_before") + row_number().over(
        Window.partitionBy(*stripe_keys).orderBy("draw")
    )
    copies = expr("all_copies DIV docs") + (
        rank <= col("all_copies") % col("docs")
    ).cast("long")
    return records.join(quotas, stripe_keys).select(
        "record.*", "source_size", "target", "rate", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """Return each document, with all its columns, once per copy assigned by ``plan_mix``."""
    docs_with_sizes = with_word_counts(
        docs.select("doc_id", "source", "text", struct("*").alias("document"))
    ).drop("text")
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        plan_mix(docs_with_sizes, weights, max_copies, seed)
        .withColumn("repeat", repeats)
        .select("document.*")
    )


def _compute_quotas(
    records: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Return each stripe's rank offset ``docs_before``, with ``docs`` and ``all_copies`` for its source and size."""
    stripe_counts = stage(
        records.groupBy("key", "size", "stripe").agg(count("*").alias("docs"))
    )
    histogram = stage(
        stripe_counts.groupBy("key", "size").agg(F.sum("docs").alias("docs"))
    )
    tilts = _solve_tilts(
        histogram, _with_targets(histogram, weights, max_copies), max_copies
    )
    histogram_with_rates = histogram.join(tilts, "key").select(
        *histogram.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )

    def round_rates(
        chunk: pa.RecordBatch, source_offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        sizes, doc_counts, rates = (
            values(chunk, name) for name in ("size", "docs", "rate")
        )
        source_slices = map(slice, source_offsets, source_offsets[1:])
        copies = np.concatenate(
            [
                _round_copy_counts(
                    sizes[rows], doc_counts[rows], rates[rows], max_copies
                )
                for rows in source_slices
            ]
        )
        yield chunk.append_column("all_copies", pa.array(copies))

    # A source of n words has at most sqrt(2n) distinct sizes, so its histogram is small.
    schema = "key string, size long, docs long, source_size long, target double, rate double, all_copies long"
    preceding_window = (
        Window.partitionBy("key", "size")
        .orderBy("stripe")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stripe_offsets = stripe_counts.select(
        "key",
        "size",
        "stripe",
        zeroifnull(F.sum("docs").over(preceding_window)).alias("docs_before"),
    )
    return stripe_offsets.join(
        map_groups(histogram_with_rates, ["key"], round_rates, schema), ["key", "size"]
    )


def _with_targets(
    histogram: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = histogram.groupBy("key").agg(
        expr("sum(docs * size) AS source_size"),
        expr(
            "double(float(try_divide(sum(docs * pow(size, 2)), sum(docs * size)))) AS typical_size"
        ),
        expr("min(nullif(size, 0)) AS least_size"),
    )
    sources = stage(
        sources.join(weights, "key", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    max_words = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight > max_words
        remaining_words = F.sum(
            col("source_size") - when(is_capped, max_words).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            )
        words_per_weight = next_words_per_weight


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for the ``tilt`` at which each source's expected word count meets its target.

    Each Newton step is one aggregation, which sums the dual's gradient and its diagonal Hessian. Steps are taken on
    the log of the word count, which is nearly linear in the tilt. A step that would leave the interval bracketing the
    solution falls back to bisection.
    """
    state = sources.selectExpr(
        "key",
        "source_size",
        "target",
        "zeroifnull(ln(try_divide(target, source_size)) / typical_size) AS tilt",
        "least(ln(try_divide(target, source_size)), 0) / least_size AS low",
        f"ln({max_copies}) / least_size AS high",
    )
    for _ in range(MAX_NEWTON_STEPS):
        histogram_with_rates = histogram.join(state, "key").withColumn(
            "rate", _sampling_rate(max_copies)
        )
        sums = histogram_with_rates.groupBy(*state.columns).agg(
            expr("sum(docs * size * rate) AS words"),
            expr(
                f"sum(if(rate < {max_copies}, docs * pow(size, 2) * rate, 0)) AS curvature"
            ),
        )
        has_converged = F.abs(col("words") - col("target")) <= greatest(
            col("target") * TOLERANCE, lit(0.5)
        )
        evaluated_state = stage(sums.withColumn("met", has_converged))
        if evaluated_state.filter("NOT met").isEmpty():
            return evaluated_state
        bracketed_state = evaluated_state.withColumns(
            {
                "low": expr("if(words < target, tilt, low)"),
                "high": expr("if(words > target, tilt, high)"),
                # Round to single precision to mask summation-order differences, so reruns take the same steps.
                "step": expr(
                    "double(float(tilt + try_divide(ln(try_divide(target, words)) * words, curvature)))"
                ),
            }
        )
        next_tilt = expr(
            "CASE WHEN met THEN tilt WHEN step > low AND step < high THEN step ELSE (low + high) / 2 END"
        )
        state = bracketed_state.withColumn("tilt", next_tilt).select(*state.columns)
    raise RuntimeError(
        f"the mix did not meet its targets in {MAX_NEWTON_STEPS} Newton steps"
    )


def _sampling_rate(max_copies: int) -> Column:
    """Return the exponentially tilted rate. Zero and fully capped targets are the limiting cases of infinite tilt."""
    exponent = col("tilt") * col("size")
    is_saturated = (col("target") >= col("source_size") * max_copies) & (
        col("size") > 0
    )
    is_capped = is_saturated | (exponent >= math.log(max_copies))
    return (
        when(col("target") == 0, 0.0)
        .when(is_capped, float(max_copies))
        .otherwise(exp(exponent))
    )


def _round_copy_counts(
    sizes: np.ndarray, doc_counts: np.ndarray, rates: np.ndarray, max_copies: int
) -> np.ndarray:
    """Round one source's copy counts per size, carrying the rounding error from longer to shorter documents."""
    copies = np.rint(doc_counts * rates).astype(np.int64)
    residual_words = 0.0
    for row in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        residual_words += doc_counts[row] * rates[row] * sizes[row]
        copies[row] = min(
            max(round(residual_words / sizes[row]), 0), max_copies * doc_counts[row]
        )
        residual_words -= copies[row] * sizes[row]
    return copies


def _source_as_string() -> Column:
    return col("source").cast("string")


def _source_key() -> Column:
    """Return a non-null string key for the source that sorts the null source last."""
    return coalesce(concat(lit("="), _source_as_string()), lit("null"))
