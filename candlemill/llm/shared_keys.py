"""Find the hashed keys of each document that also occur elsewhere in the corpus.

Deduplication uses this as a prefilter to skip text that cannot have a duplicate. False positives are possible and only
cost time later; there are no false negatives. Keys are shuffled as 32-bit tags, packed in one row per batch and bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from candlemill.llm.arrays import (
    to_list_array,
    list_lengths,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
    run_lengths,
)
from candlemill.llm.tasks import ColumnBatch, map_chunks

# The number of keys that a task sorts at a time, on either side of the shuffle.
KEYS_PER_BATCH = 500_000

# To avoid hot keys, a key with more owners than this in one batch is treated as shared even within a single group.
MAX_PRIVATE_OWNERS = 64

_PACKED_SCHEMA = "bucket long, tag array<int>, owner array<long>, group array<long>, known array<boolean>"


class KeyOccurrences(NamedTuple):
    """Parallel arrays of key occurrences: the 64-bit hash, its owner id, and the owner's group id."""

    key: np.ndarray
    owner: np.ndarray
    group: np.ndarray


def find_shared_keys(
    df: DataFrame,
    key_fn: Callable[[pa.RecordBatch], KeyOccurrences],
    expected_keys: float,
) -> DataFrame:
    """Return each ``owner`` of keys also found in another group, with their tags in ``shared`` for ``is_shared``."""
    num_buckets = max(1, math.ceil(expected_keys / KEYS_PER_BATCH))

    def partition_keys(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            _pack_into_buckets(batch, num_buckets)
            for batch in _batch_keys(map(key_fn, chunks))
        )

    packed = map_chunks(df, partition_keys, _PACKED_SCHEMA)
    shared_tags = packed.groupBy("bucket").applyInArrow(
        _find_shared_in_bucket, "owner long, tag int"
    )
    return (
        shared_tags.repartition("owner")
        .groupBy("owner")
        .agg(collect_list("tag").alias("shared"))
    )


def is_shared(
    shared_tags: pa.ListArray, row_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return whether each key's tag is in the ``shared_tags`` list of its row."""
    tags = shared_tags.flatten().to_numpy().view(np.uint32)
    lookup = np.sort(lengths_to_parent_indices(list_lengths(shared_tags)) << 32 | tags)
    probes = row_indices << 32 | extract_tags(keys).view(np.uint32)
    return np.append(lookup, -1)[np.searchsorted(lookup, probes)] == probes


def extract_tags(keys: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each key. The high 32 bits determine its bucket."""
    return keys.astype(np.uint32).view(np.int32)


def _batch_keys(chunks: Iterable[KeyOccurrences]) -> Iterator[KeyOccurrences]:
    """Concatenate consecutive chunks into batches of at least ``KEYS_PER_BATCH`` keys. The last may be smaller."""
    buffer, num_keys = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_keys += len(chunk.key)
        if num_keys >= KEYS_PER_BATCH:
            yield KeyOccurrences(*map(np.concatenate, zip(*buffer)))
            buffer, num_keys = [], 0
    if num_keys:
        yield KeyOccurrences(*map(np.concatenate, zip(*buffer)))


def _pack_into_buckets(batch: KeyOccurrences, num_buckets: int) -> ColumnBatch:
    """Hash-partition a batch of keys into one row per bucket.

    For a key already known to be shared, only one occurrence goes to the key's bucket. The others need no lookup and
    are bucketed by owner, so even a key found in a third of all documents causes no skew.
    """
    order = np.lexsort((batch.owner, batch.key))
    order = order[run_start_mask(batch.key[order], batch.owner[order])]
    key, owner, group = (column[order] for column in batch)
    is_start = run_start_mask(key)
    owner_counts = run_lengths(is_start)
    known_shared = np.repeat(
        _has_multiple_groups(group, is_start) | (owner_counts > MAX_PRIVATE_OWNERS),
        owner_counts,
    )
    bucket = (np.where(known_shared & ~is_start, mix64(owner), key) >> 32) % num_buckets
    # Sort by owner within each bucket, since runs of the same owner compress well in the shuffle.
    order = np.argsort(bucket << 32 | owner.astype(np.uint32))
    is_bucket_start = run_start_mask(bucket[order])
    offsets = lengths_to_offsets(run_lengths(is_bucket_start))
    columns = {
        "tag": extract_tags(key),
        "owner": owner,
        "group": group,
        "known": known_shared,
    }
    list_columns = {
        name: to_list_array(offsets, column[order]) for name, column in columns.items()
    }
    return {"bucket": bucket[order][is_bucket_start], **list_columns}


def _find_shared_in_bucket(packed: pa.Table) -> pa.Table:
    tag, owner, group, known = (
        packed[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("tag", "owner", "group", "known")
    )
    order = np.argsort(tag)
    is_start = run_start_mask(tag[order])
    shared = _has_multiple_groups(group[order], is_start) | np.logical_or.reduceat(
        known[order], np.flatnonzero(is_start)
    )
    shared_indices = np.sort(order[np.repeat(shared, run_lengths(is_start))])
    occurrences = pa.table({"owner": owner[shared_indices], "tag": tag[shared_indices]})
    return occurrences.group_by(["owner", "tag"], use_threads=False).aggregate([])


def _has_multiple_groups(group: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return np.logical_or.reduceat(
        run_start_mask(group) & ~is_start, np.flatnonzero(is_start)
    )
