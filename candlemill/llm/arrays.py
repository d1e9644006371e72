"""NumPy helpers for ragged arrays: variable-length lists concatenated into one flat array."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any key differs from its previous value."""
    start_mask = np.zeros(len(keys[0]), bool)
    start_mask[:1] = True
    for key in keys:
        start_mask[1:] |= key[1:] != key[:-1]
    return start_mask


def run_lengths(start_mask: np.ndarray) -> np.ndarray:
    """Return the length of each run marked by ``start_mask``."""
    return np.diff(np.flatnonzero(start_mask), append=len(start_mask))


def argmax_by_group(group_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest-scoring element in each non-empty group."""
    order = np.lexsort((-scores, group_ids))
    return order[run_start_mask(group_ids[order])]


def duplicate_run_mask(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of all elements in runs of length two or more."""
    is_duplicate = ~start_mask
    is_duplicate[:-1] |= ~start_mask[1:]
    return is_duplicate


def window_hashes(item_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding past the end."""
    padded = np.concatenate([item_hashes, np.zeros(width - 1, np.uint64)])
    hashes = item_hashes.copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(item_hashes)]
    return hashes


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list in an Arrow array, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
