"""Conversion of feature rows to MLlib's input format."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from candlemill.functions.formulas import to_column_map
from candlemill.models.specs import ModelSpec
from candlemill.operators.indicators import get_derivable_ratios
from candlemill.operators.labels import filter_trainable_rows
from candlemill.schemas import SESSION_KEY
from candlemill.sources.scratch import cached

FEATURES = "features"

# Session columns kept with each prediction, so that it can be evaluated and backtested later.
PREDICTION_CONTEXT = ("encode_sector", "close", "volume", "target_date", "target_close")

# Every partition sends its own statistics on every pass of a fit, so partitions are kept large.
VALUES_PER_PARTITION = 30_000_000
MIN_PARTITIONS = 8

MAX_CONCURRENT_FITS = 4


def to_feature_vector(inputs: Sequence[str] | Column) -> Column:
    """Assemble the named feature columns, or an array column, into a dense vector."""
    feature_array = inputs if isinstance(inputs, Column) else array(*inputs)
    return array_to_vector(feature_array.cast("array<double>")).alias(FEATURES)


def class_label(label: Column, class_count: int) -> Column:
    """Build a classifier's ``label``. Its metadata ensures that classes unseen in training still get a probability."""
    return label.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": class_count}}
    )


def cached_examples(
    spec: ModelSpec,
    labelled_df: DataFrame,
    context: Sequence[str] = PREDICTION_CONTEXT,
    is_materialized: bool = False,
) -> AbstractContextManager[DataFrame]:
    """Return a context manager over the trainable feature rows, converted with ``to_examples``.

    They are cached for the duration of the ``with`` block, since splitting, fitting and scoring all read them. If
    ``labelled_df`` is already materialized, it is rescanned on each use to avoid storing a second copy.
    """
    examples = build_trainable_examples(spec, labelled_df, context)
    return nullcontext(examples) if is_materialized else cached(examples)


def build_trainable_examples(
    spec: ModelSpec, labelled_df: DataFrame, context: Sequence[str] = PREDICTION_CONTEXT
) -> DataFrame:
    """Return the same rows as ``cached_examples`` without caching, so every action recomputes them."""
    return to_examples(
        spec,
        filter_trainable_rows(labelled_df, spec.inputs, spec.max_abs_return),
        spec.inputs,
        context,
    )


def to_examples(
    spec: ModelSpec,
    df: DataFrame,
    inputs: Sequence[str] | Column,
    context: Sequence[str],
) -> DataFrame:
    """Select the session key, ``context`` columns, target and feature vector from complete rows."""
    return df.select(
        *dict.fromkeys((*SESSION_KEY, *context, spec.target)), to_feature_vector(inputs)
    )


def partitions_for(row_count: int, feature_count: int = 30) -> int:
    """Return the partition count for a fit with the given numbers of rows and features."""
    return max(
        MIN_PARTITIONS, math.ceil(row_count * feature_count / VALUES_PER_PARTITION)
    )


def get_fit_parallelism(spark: SparkSession, row_count: int, feature_count: int) -> int:
    """Return the number of fits of the given size to run concurrently.

    Each keeps its own shuffled and binned copy of its rows on the executors. Once one fit has a full partition for
    every core, a second would only use more disk.
    """
    cluster_capacity = spark.sparkContext.defaultParallelism * VALUES_PER_PARTITION
    return max(
        1,
        min(MAX_CONCURRENT_FITS, cluster_capacity // max(1, row_count * feature_count)),
    )


def repartition_deterministically(
    examples: DataFrame, row_count: int, inputs: Sequence[str], *columns: Column
) -> DataFrame:
    """Repartition and sort the feature vectors and ``columns`` so their layout depends only on keys and data size.

    MLlib samples by partition and row position, so this makes a fit independent of storage layout, cluster size
    and task retries.

    Ratios derived from other features compress poorly and would make up a third of the shuffle. A ratio that its
    formula reproduces exactly is set to null before the shuffle and recomputed afterwards.
    """
    partition_count = partitions_for(row_count, len(inputs))
    ratios = get_derivable_ratios(inputs)
    df = examples.select(*SESSION_KEY, FEATURES, *columns)
    passthrough_columns = df.columns[len(SESSION_KEY) + 1 :]
    if ratios:
        array_df = df.withColumn(FEATURES, vector_to_array(col(FEATURES)))
        df = array_df.withColumns(
            {name: col(FEATURES)[index] for index, name in enumerate(inputs)}
        ).drop(FEATURES)
        df = df.withColumns(
            to_column_map(
                {name: f"nullif({name}, {sql})" for name, sql in ratios.items()}
            )
        )
    df = df.repartition(partition_count, *SESSION_KEY).sortWithinPartitions(
        *SESSION_KEY
    )
    if ratios:
        df = df.withColumns(
            to_column_map(
                {name: f"coalesce({name}, {sql})" for name, sql in ratios.items()}
            )
        )
    return df.select(
        to_feature_vector(inputs) if ratios else FEATURES, *passthrough_columns
    )
