"""Exact substring deduplication across documents, using bucket-pointer refinement to sort suffixes.

A *window* is a substring of ``min_bytes`` bytes. Shuffling every suffix would move many times the size of the corpus,
so only suffixes that could match are sorted:

1. Each window selects one of its q-grams as its *anchor* based on content alone, so equal windows have equal anchors.
   Adjacent windows usually select the same anchor and are shuffled together as one text *fragment*.
2. Anchors that occur in only one document are filtered out with their windows, which prunes most of the corpus.
3. The remaining fragments are deduplicated and bucketed by anchor, and the suffixes in each bucket are sorted up to
   the window length. This identifies the document in which each window first occurs.
4. Windows with a shared anchor are removed from every document except the one in which they first occur.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    length,
    lit,
    sequence,
    size,
    struct,
    when,
)

from candlemill.llm.arrays import (
    GOLDEN_GAMMA,
    duplicate_run_mask,
    to_list_array,
    list_lengths,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from candlemill.llm.shared_keys import (
    KeyOccurrences,
    is_shared,
    find_shared_keys,
    extract_tags,
)
from candlemill.llm.tables import document_bytes, document_id, stage, stage_result
from candlemill.llm.tasks import (
    ColumnBatch,
    map_chunks,
    map_groups,
    values,
    with_computed_columns,
)
from candlemill.llm.texts import TextBuffer, to_binary_array
from candlemill.operators.frames import union_all
from candlemill.operators.skew import salted_join

MIN_BYTES = 50

# To limit skew, an anchor with more distinct fragments than this is split: its windows are bucketed by their own hash.
MAX_BUCKET_FRAGMENTS = 2_000

# The initial suffix sort uses a prefix of this many bytes, which fits in one machine word.
_INITIAL_DEPTH = 8
# Sorting this many fragments at a time keeps the pointers in the CPU cache.
_FRAGMENTS_PER_BATCH = 2048
# Anchors are selected by hashing substrings of this length, in blocks whose positions fit in 16 bits.
_SEED_BYTES = 7
_BLOCK_SIZE = 1 << 15
# A fragment's window bitmask must fit in one long.
_MAX_FRAGMENT_WINDOWS = 62

_RESULT_SCHEMA = (
    "removed_spans array<struct<start: long, stop: long>>, kept_bytes binary"
)


class Fragments(NamedTuple):
    """Runs of windows sharing an anchor, as parallel arrays: text index, start offset, window count and anchor hash."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    max_bucket_fragments: int = MAX_BUCKET_FRAGMENTS,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes`` to documents with ``doc_id`` and ``text`` columns.

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs in a document with a smaller id.
    Matches are evaluated against the original input, not the deduplicated text. The spans are the maximal removed
    byte ranges; with ``whole_characters`` they are expanded so that the remaining text is valid UTF-8.

    Repeats within a document are kept, and null text is treated as empty. Rows with the same id are not deduplicated
    against each other. Rows with a null id have no ordering, so they are left intact and do not affect other rows.
    """
    if not _INITIAL_DEPTH <= min_bytes <= _BLOCK_SIZE:
        raise ValueError(
            f"min_bytes must be from {_INITIAL_DEPTH} to {_BLOCK_SIZE}, not {min_bytes}"
        )
    texts = docs.select(document_id(), document_bytes()).filter("doc_id IS NOT NULL")
    duplicate_ids = _find_duplicate_ids(texts)
    first_occurrences = stage_result(
        lambda: _find_first_occurrences(
            texts, duplicate_ids, min_bytes, max_bucket_fragments
        )
    )

    def remove_spans(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (
            _remove_repeated_spans(chunk, min_bytes, whole_characters)
            for chunk in chunks
        )

    records = docs.drop("removed_spans", "kept_bytes").select(
        document_id(), struct("*").alias("record")
    )
    inputs = {
        "text": col("record.text").cast("binary"),
        "shared": col("shared"),
        "firsts": col("firsts"),
    }
    # Rows with a null id bypass the join: they have no matches and would all be shuffled to a single task.
    joined = _with_owner_key(
        records.filter("doc_id IS NOT NULL"), "record.text", duplicate_ids
    ).join(first_occurrences, "owner", "left")
    annotated = with_computed_columns(
        union_all([joined, records.filter("doc_id IS NULL")]),
        inputs,
        remove_spans,
        _RESULT_SCHEMA,
    )
    return annotated.select("record.*", "removed_spans", "kept_bytes")


def drop_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` and drop documents that become empty as a result.

    Characters that partially overlap a passage are removed entirely. Null texts and other columns are unchanged,
    except that ``n_chars``, if present, is recomputed for modified documents.
    """
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("document")
    )
    annotated = find_repeated_passages(packed, min_bytes, whole_characters=True)
    is_unchanged = size("removed_spans") == 0
    text = when(col("text").isNotNull(), col("kept_bytes").cast("string"))
    document = col("document").withField("text", text)
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars",
            when(is_unchanged, col("document.n_chars")).otherwise(length(text)),
        )
    return (
        annotated.filter(is_unchanged | (length("kept_bytes") > 0))
        .withColumn("document", document)
        .select("document.*")
    )


def compute_bucket_pointers(texts: TextBuffer, depth: int) -> np.ndarray:
    """Return a bucket pointer for the suffix at each byte position.

    Two suffixes of at least ``depth`` bytes have the same pointer if their first ``depth`` bytes are equal.

    Suffixes are initially bucketed by their first q-gram, and each points to the start of its bucket in the suffix
    array. Buckets with multiple suffixes are then sorted by the pointers at an offset, and split. Each refinement
    reads the pointers updated by the previous one, so it can double the depth. Singleton buckets are skipped.
    """
    suffix_lengths = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(
        len(texts.data)
    )
    pointers = np.zeros(len(suffix_lengths), np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= _INITIAL_DEPTH)
    sort_keys = texts.limbs[suffixes].byteswap()
    sorted_depth = _INITIAL_DEPTH
    while True:
        order = np.argsort(sort_keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(sort_keys[order])
        pointers[suffixes] += _run_start_indices(is_bucket_start) - _run_start_indices(
            run_start_mask(pointers[suffixes])
        )
        if sorted_depth == depth:
            return pointers
        offset = min(sorted_depth, depth - sorted_depth)
        sorted_depth += offset
        suffixes = suffixes[
            duplicate_run_mask(is_bucket_start)
            & (suffix_lengths[suffixes] >= sorted_depth)
        ]
        sort_keys = pointers[suffixes] * len(pointers) + pointers[suffixes + offset]


def split_anchored_fragments(texts: TextBuffer, window: int) -> Fragments:
    """Split each text into fragments, which are runs of consecutive windows that share an anchor.

    The anchor starts at the offset of the window's minimum seed hash, modulo half the number of seeds. This scheme,
    known as mod-sampling, changes the anchor less often than selecting the smallest q-gram does.
    """
    num_seeds = window - _SEED_BYTES + 1
    num_offsets = _num_anchor_offsets(window)
    anchor_positions = np.empty(max(0, len(texts.data) - window + 1), np.uint32)
    for block_start in range(0, len(anchor_positions), _BLOCK_SIZE):
        num_windows = min(_BLOCK_SIZE, len(anchor_positions) - block_start)
        positions = np.arange(num_windows + num_seeds - 1, dtype=np.uint32)
        hashes = (
            texts.limbs[block_start : block_start + len(positions)]
            << (64 - 8 * _SEED_BYTES)
        ) * GOLDEN_GAMMA >> 48
        min_positions = (
            _sliding_minimum(hashes.astype(np.uint32) << 16 | positions, num_seeds)
            & 0xFFFF
        )
        anchor_positions[block_start : block_start + num_windows] = (
            block_start
            + min_positions
            - (min_positions - positions[:num_windows]) // num_offsets * num_offsets
        )

    is_start = run_start_mask(anchor_positions)
    window_stops = texts.offsets[1:] - window + 1
    boundaries = np.concatenate([texts.offsets, window_stops])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(is_start))
    text_indices = texts.text_at(starts)
    in_bounds = starts < window_stops[text_indices]
    anchor_starts = anchor_positions[starts[in_bounds]].astype(np.int64)
    hashes = texts.hashes(
        anchor_starts, np.full(len(anchor_starts), window - num_offsets + 1)
    )
    return Fragments(
        text_indices[in_bounds], starts[in_bounds], window_counts[in_bounds], hashes
    )


def _find_duplicate_ids(texts: DataFrame) -> DataFrame | None:
    """Return the ids that appear in more than one row, or None if all ids are unique."""
    duplicate_ids = stage(
        texts.groupBy("doc_id").agg((count("*") > 1).alias("reused")).filter("reused")
    )
    return None if duplicate_ids.isEmpty() else duplicate_ids


def _with_owner_key(
    df: DataFrame, text_col: str, duplicate_ids: DataFrame | None
) -> DataFrame:
    """Add the ``owner`` key used to aggregate a row's results, so that no collected list spans more than one text.

    The key is the document id, which shuffles less data than a hash. Duplicate ids use a hash of the id and text.
    """
    if duplicate_ids is None:
        return df.withColumn("owner", col("doc_id"))
    owner_key = expr(f"if(reused, xxhash64(doc_id, binary({text_col})), doc_id)")
    return (
        salted_join(df, duplicate_ids, ["doc_id"], spread_by=[text_col])
        .withColumn("owner", owner_key)
        .drop("reused")
    )


def _find_first_occurrences(
    texts: DataFrame,
    duplicate_ids: DataFrame | None,
    window: int,
    max_bucket_fragments: int,
) -> DataFrame:
    """Return the ``shared`` anchors and first occurrences for each owner key.

    ``firsts`` lists fragment hashes, each with a bitmask of the windows that appear in no earlier document.
    """
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    keyed_texts = _with_owner_key(texts, "text", duplicate_ids)
    anchors = stage(
        find_shared_keys(
            keyed_texts,
            partial(_extract_anchor_keys, window=window),
            1.5 * total_bytes / _num_anchor_offsets(window),
        )
    )
    texts_with_anchors = keyed_texts.join(anchors, "owner")

    def extract_fragments(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (_build_fragment_rows(chunk, window) for chunk in chunks)

    occurrences = map_chunks(
        texts_with_anchors,
        extract_fragments,
        "anchor int, fragment binary, doc_id long",
    )
    fragments = stage(
        occurrences.groupBy("anchor", "fragment").agg(F.min("doc_id").alias("doc_id"))
    )
    first_occurrences = map_groups(
        _assign_buckets(fragments, window, max_bucket_fragments),
        ["bucket"],
        partial(_find_first_windows_in_buckets, window=window),
        "doc_id long, fragment long, windows long",
    )
    by_owner = (
        _map_ids_to_owners(first_occurrences, texts_with_anchors, duplicate_ids, window)
        .repartition("owner")
        .groupBy("owner")
    )
    return anchors.join(
        by_owner.agg(collect_list(struct("fragment", "windows")).alias("firsts")),
        "owner",
        "left",
    )


def _map_ids_to_owners(
    first_occurrences: DataFrame,
    texts_with_anchors: DataFrame,
    duplicate_ids: DataFrame | None,
    window: int,
) -> DataFrame:
    """Replace ``doc_id`` with the ``owner`` key. A duplicate id maps to each of its texts containing the fragment."""
    if duplicate_ids is None:
        return first_occurrences.withColumnRenamed("doc_id", "owner")

    def extract_owners(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return (_build_fragment_owner_rows(chunk, window) for chunk in chunks)

    fragment_owners = map_chunks(
        texts_with_anchors.filter("owner != doc_id"),
        extract_owners,
        "doc_id long, fragment long, owner long",
    )
    fragment_owners = stage(fragment_owners.distinct())
    first_occurrences = stage(first_occurrences)
    remapped = salted_join(
        fragment_owners,
        first_occurrences,
        ["doc_id", "fragment"],
        "inner",
        spread_by=["owner"],
    ).drop("doc_id")
    return remapped.unionByName(
        first_occurrences.join(duplicate_ids, "doc_id", "anti").withColumnRenamed(
            "doc_id", "owner"
        )
    )


def _assign_buckets(fragments: DataFrame, window: int, max_fragments: int) -> DataFrame:
    """Assign each fragment a ``bucket`` and an ``asked`` bitmask of the windows to evaluate in that bucket."""
    skew_flags = fragments.groupBy("anchor").agg(
        (count("*") > max_fragments).alias("crowded")
    )
    skewed_anchors = stage(skew_flags.filter("crowded"))
    window_offsets = when(col("crowded"), sequence(lit(0), length("fragment") - window))
    return (
        salted_join(fragments, skewed_anchors, ["anchor"], spread_by=["fragment"])
        .withColumn("shift", explode_outer(window_offsets))
        .selectExpr(
            f"if(shift IS NULL, anchor, hash(substring(fragment, shift + 1, {window}))) AS bucket",
            "coalesce(shiftleft(1L, shift), -1L) AS asked",
            "fragment",
            "doc_id",
        )
    )


def _extract_anchor_keys(chunk: pa.RecordBatch, window: int) -> KeyOccurrences:
    fragments = split_anchored_fragments(TextBuffer(chunk["text"]), window)
    return KeyOccurrences(
        fragments.anchor,
        values(chunk, "owner")[fragments.text],
        values(chunk, "doc_id")[fragments.text],
    )


def _filter_shared_fragments(
    texts: TextBuffer, shared_anchors: pa.ListArray, window: int
) -> Fragments:
    fragments = split_anchored_fragments(texts, window)
    shared_mask = is_shared(shared_anchors, fragments.text, fragments.anchor)
    return Fragments(*(column[shared_mask] for column in fragments))


def _build_fragment_rows(chunk: pa.RecordBatch, window: int) -> ColumnBatch:
    texts = TextBuffer(chunk["text"])
    fragments = _filter_shared_fragments(texts, chunk["shared"], window)
    return {
        "anchor": extract_tags(fragments.anchor),
        "fragment": texts.slices(fragments.start, fragments.windows + window - 1),
        "doc_id": values(chunk, "doc_id")[fragments.text],
    }


def _build_fragment_owner_rows(chunk: pa.RecordBatch, window: int) -> ColumnBatch:
    texts = TextBuffer(chunk["text"])
    fragments = _filter_shared_fragments(texts, chunk["shared"], window)
    return {
        "doc_id": values(chunk, "doc_id")[fragments.text],
        "fragment": texts.hashes(fragments.start, fragments.windows + window - 1).view(
            np.int64
        ),
        "owner": values(chunk, "owner")[fragments.text],
    }


def _find_first_windows_in_buckets(
    chunk: pa.RecordBatch, bucket_offsets: np.ndarray, window: int
) -> Iterator[ColumnBatch]:
    """Given complete buckets, yield each fragment's ``asked`` windows that appear in no document with a smaller id."""
    bucket_starts = bucket_offsets[:-1]
    batch_offsets = np.append(
        bucket_starts[run_start_mask(bucket_starts // _FRAGMENTS_PER_BATCH)], len(chunk)
    )
    for batch in (
        chunk[start:stop] for start, stop in zip(batch_offsets, batch_offsets[1:])
    ):
        texts = TextBuffer(batch["fragment"])
        doc_ids = values(batch, "doc_id")
        starts = texts.offsets[:-1]
        lengths = np.diff(texts.offsets)
        window_counts = lengths - window + 1
        buckets = compute_bucket_pointers(texts, window)[
            concat_ranges(starts, window_counts)
        ]
        window_doc_ids = np.repeat(doc_ids, window_counts)
        min_doc_ids = np.full(len(texts.data), doc_ids.max())
        np.minimum.at(min_doc_ids, buckets, window_doc_ids)
        bits = (min_doc_ids[buckets] == window_doc_ids).astype(
            np.int64
        ) << concat_ranges(0, window_counts)
        bitmasks = np.add.reduceat(
            bits, lengths_to_offsets(window_counts)[:-1]
        ) & values(batch, "asked")
        has_first_window = bitmasks != 0
        hashes = texts.hashes(starts[has_first_window], lengths[has_first_window]).view(
            np.int64
        )
        yield {
            "doc_id": doc_ids[has_first_window],
            "fragment": hashes,
            "windows": bitmasks[has_first_window],
        }


def _remove_repeated_spans(
    chunk: pa.RecordBatch, window: int, whole_characters: bool
) -> ColumnBatch:
    texts = TextBuffer(chunk["text"])
    fragments = _filter_shared_fragments(texts, chunk["shared"], window)
    hashes = texts.hashes(fragments.start, fragments.windows + window - 1)
    fragment_indices = lengths_to_parent_indices(fragments.windows)
    window_offsets = concat_ranges(0, fragments.windows)
    is_duplicate = (
        _first_window_bitmasks(chunk["firsts"], fragments.text, hashes)[
            fragment_indices
        ]
        >> window_offsets
    ) & 1 == 0
    starts = (fragments.start[fragment_indices] + window_offsets)[is_duplicate]
    text_indices, starts, stops = _merge_spans(
        fragments.text[fragment_indices[is_duplicate]], starts, starts + window
    )
    if whole_characters:
        text_indices, starts, stops = _merge_spans(
            text_indices,
            *_expand_to_char_boundaries(texts, text_indices, starts, stops),
        )

    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[text_indices], stops - texts.offsets[text_indices]],
        ["start", "stop"],
    )
    kept_offsets = texts.offsets - lengths_to_offsets(
        segment_sums(stops - starts, span_offsets)
    )
    kept_bytes = to_binary_array(
        kept_offsets, np.delete(texts.data, concat_ranges(starts, stops - starts))
    )
    return {
        "removed_spans": to_list_array(span_offsets, spans),
        "kept_bytes": kept_bytes,
    }


def _first_window_bitmasks(
    first_occurrences: pa.ListArray, row_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return, for each (row, fragment hash) pair, the bitwise OR of its window bitmasks in ``first_occurrences``."""
    entry_hashes, entry_bitmasks = (
        column.to_numpy() for column in first_occurrences.flatten().flatten()
    )
    entry_keys = entry_hashes.view(np.uint64) ^ mix64(
        lengths_to_parent_indices(list_lengths(first_occurrences))
    )
    unique_keys, key_indices = np.unique(
        np.concatenate([entry_keys, hashes ^ mix64(row_indices)]), return_inverse=True
    )
    bitmasks = np.zeros(len(unique_keys), np.int64)
    np.bitwise_or.at(bitmasks, key_indices[: len(entry_keys)], entry_bitmasks)
    return bitmasks[key_indices[len(entry_keys) :]]


def _merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each text. The spans must be sorted in ascending order."""
    is_start = run_start_mask(text_indices)
    is_start[1:] |= starts[1:] > stops[:-1]
    return text_indices[is_start], starts[is_start], stops[np.roll(is_start, -1)]


def _expand_to_char_boundaries(
    texts: TextBuffer, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries, moving past up to three continuation bytes at each end."""
    is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
    for _ in range(3):
        starts = starts - (
            is_continuation[starts] & (starts > texts.offsets[text_indices])
        )
        stops = stops + (
            is_continuation[stops] & (stops < texts.offsets[text_indices + 1])
        )
    return starts, stops


def _num_anchor_offsets(window: int) -> int:
    """Return the number of possible anchor offsets in a window, which is also the maximum windows per fragment."""
    return min((window - _SEED_BYTES + 1) // 2, _MAX_FRAGMENT_WINDOWS)


def _sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that each element belongs to."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)
