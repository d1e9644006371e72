"""Vectorised text operations on a few megabytes of text stored in one contiguous byte array.

A *word* is a maximal run of characters other than space and U+0009 to U+000D.
"""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

MAX_CACHE_ENTRIES = 1_000_000


class WordOffsets(NamedTuple):
    """The byte range of each word, and each text's offset into those ranges. The last offset is the word count."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class TextBuffer:
    """The UTF-8 bytes of an Arrow column. Text ``i`` starts at ``data[offsets[i]]``; nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def limbs(self) -> np.ndarray:
        """The eight bytes starting at each position, as a little-endian uint64. Values may cross text boundaries."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def words(self) -> WordOffsets:
        """Return the byte ranges of all words and the word offset of each text."""
        # Unsigned subtraction wraps around, so the second condition matches only bytes 9 to 13.
        is_whitespace = (self.data == 32) | (self.data - 9 < 5)
        is_boundary = np.zeros(len(is_whitespace) + 1, bool)
        is_boundary[1:-1] = is_whitespace[1:] != is_whitespace[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & ~is_whitespace)
        return WordOffsets(
            starts,
            np.flatnonzero(is_boundary[1:] & ~is_whitespace) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def strings(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract byte ranges as strings. Ranges must be sorted, non-overlapping and on character boundaries."""
        bounds = np.append(np.column_stack([starts, stops]), len(self.data))
        with_gaps = to_binary_array(bounds, self.data).view(pa.large_string())
        return with_gaps.take(np.arange(0, len(with_gaps), 2))

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract arbitrary byte ranges as a binary array."""
        return to_binary_array(
            lengths_to_offsets(lengths), self.data[concat_ranges(starts, lengths)]
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, deterministic across tasks. Ranges must not be empty."""
        limb_counts = (lengths + 7) >> 3
        byte_offsets = concat_ranges(0, limb_counts) << 3
        remaining_bytes = (np.repeat(lengths, limb_counts) - byte_offsets).view(
            np.uint64
        )
        limbs = self.limbs[np.repeat(starts, limb_counts) + byte_offsets] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(limbs + remaining_bytes * GOLDEN_GAMMA),
            lengths_to_offsets(limb_counts)[:-1],
        )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the number of code points in each string."""
    code_points = np.frombuffer(
        TextBuffer(column).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, pc.utf8_length(column).fill_null(0).to_numpy().astype(np.int64)


class StringMemoizer:
    """Applies an expensive function once per distinct string and caches the results across calls.

    When the cache exceeds its capacity, it keeps the older half, since frequent strings appear early in natural text.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity: int = MAX_CACHE_ENTRIES
    ):
        self._compute = func
        self._capacity = capacity
        self._strings = pa.array([], pa.large_string())
        self._results = func(self._strings)

    def __call__(self, strings: pa.Array) -> pa.Array:
        if len(self._strings) > self._capacity:
            self._strings, self._results = (
                self._strings[: self._capacity // 2],
                self._results[: self._capacity // 2],
            )
        encoded = strings.dictionary_encode()
        matches = (
            pc.index_in(self._strings, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._strings) + np.arange(len(cache_misses))
        new_strings = encoded.dictionary.take(cache_misses)
        self._strings = pa.concat_arrays([self._strings, new_strings])
        self._results = pa.concat_arrays([self._results, self._compute(new_strings)])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])
